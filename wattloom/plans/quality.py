"""Data quality metrics for raw readings: value ranges, gaps and imputation error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import all_not_null
from wattloom.functions.times import MINUTE, floor_to_minute, seconds_bitmap_agg
from wattloom.operators.filters import measured, drop_null_keys
from wattloom.operators.ordering import SeriesOrder, max_before
from wattloom.operators.windows import LATE, repartition_with_window_status
from wattloom.schemas import SENSOR_KEYS, TIME, VALUE
from wattloom.session import materialize
from wattloom.sources.tables import load


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, minimum, maximum and mean of each sensor's raw values."""
    readings = load(spark, data_dir, "readings").where(F.col("sensor_id").isNotNull())
    return readings.groupBy(*SENSOR_KEYS).agg(
        F.count("*").alias("n_readings"),
        F.count(VALUE).alias("n_values"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
        F.avg(VALUE).alias("mean_value"),
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's runs of missing seconds and count the seconds per-minute imputation can fill."""
    minutes = materialize(
        drop_null_keys(load(spark, data_dir, "readings"))
        .groupBy(*SENSOR_KEYS, floor_to_minute(TIME).alias("minute"))
        .agg(seconds_bitmap_agg(TIME).alias("seen"))
    )
    minute = F.col("minute")
    seen_bits = F.col("seen")
    second = F.col("second")
    minutes = SeriesOrder(minutes, SENSOR_KEYS, ["minute"]).scan(
        minutes, seen_before=max_before(minute + _highest_bit(seen_bits))
    )
    # A gap can only end immediately before an observed second whose predecessor is missing.
    run_start_bits = seen_bits.bitwiseAND(F.bitwise_not(F.shiftleft(seen_bits, 1)))
    earlier_bits = seen_bits.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), second) - 1
    )
    previous_time = F.coalesce(minute + _highest_bit(earlier_bits), "seen_before")
    gaps = (
        minutes.withColumn("second", F.explode(F.sequence(F.lit(0), F.lit(MINUTE - 1))))
        .where(F.getbit(run_start_bits, second) == 1)
        .select(
            *SENSOR_KEYS,
            (previous_time + 1).alias("gap_start"),
            (minute + second - 1).alias("gap_end")
        )
        .withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)
        .where(F.col("n_missing") > 0)
    )
    minute_start_diff = floor_to_minute(F.col("gap_end") + 1) - floor_to_minute(
        F.col("gap_start") - 1
    )
    empty_minute_seconds = F.greatest(minute_start_diff - MINUTE, F.lit(0))
    return gaps.withColumn("n_fillable", F.col("n_missing") - empty_minute_seconds)


def _highest_bit(bits: Column) -> Column:
    return F.when(bits != 0, F.length(F.bin(bits)) - 1)


def mean_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of mean imputation against true values that arrived too late to be stored."""
    readings = repartition_with_window_status(
        measured(load(spark, data_dir, "readings"))
    )
    minutes = readings.each(_get_fills_and_late_values).union()
    abs_error = F.abs(F.col("fill") - F.col("truth"))
    return (
        minutes.where(all_not_null("fill"))
        .withColumn("truth", F.explode("recovered"))
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.count("*").alias("n_recovered"),
            F.avg(abs_error).alias("mean_error"),
            F.max(abs_error).alias("max_error"),
        )
    )


def _get_fills_and_late_values(readings: DataFrame) -> DataFrame:
    """Return each minute's ``fill`` value and the late values for its imputed seconds (``recovered``)."""
    is_late = F.col("status") == LATE
    arrival_seq = F.col("arrival_seq")
    per_second = readings.groupBy(*SENSOR_KEYS, "window_start", TIME).agg(
        F.max_by(VALUE, F.when(~is_late, arrival_seq)).alias("stored"),
        F.max_by(VALUE, F.when(is_late, arrival_seq)).alias("late"),
    )
    return per_second.groupBy(*SENSOR_KEYS, "window_start").agg(
        F.avg("stored").alias("fill"),
        F.collect_list(F.when(F.col("stored").isNull(), F.col("late"))).alias(
            "recovered"
        ),
    )
