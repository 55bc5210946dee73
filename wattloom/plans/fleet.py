"""Fleet-wide reports: energy, delay, coverage, traffic and routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions import names
from wattloom.functions.columns import floor_to_multiple
from wattloom.functions.times import DAY, HOUR, truncate_timestamp
from wattloom.operators.cleaning import deduplicate_per_second
from wattloom.operators.filters import measured, drop_null_keys
from wattloom.operators.ordering import SeriesOrder, running_sum, series_sum
from wattloom.schemas import CREATION_TIME, SENSOR_KEYS, TIME, VALUE
from wattloom.sources.tables import load

# Quantile rank error is at most 1 / QUANTILE_ACCURACY; distinct count error is about 0.8%.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14
CHATTY_PERCENT = 1


def hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy use and peak load per sensor and hour, after deduplicating by second."""
    actuals = measured(load(spark, data_dir, "actual_values"))
    deduplicated = deduplicate_per_second(actuals, "actual_id", [VALUE])
    earliest_peak_key = F.struct(VALUE, -F.unix_seconds(TIME))
    return deduplicated.groupBy(
        *SENSOR_KEYS, truncate_timestamp(TIME, HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_seconds"),
        (F.sum(VALUE) / HOUR).alias("energy_wh"),
        F.avg(VALUE).alias("mean_watts"),
        F.max(VALUE).alias("peak_watts"),
        F.max_by(TIME, earliest_peak_key).alias("peak_at"),
    )


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored message delays per device and hour, with exact percentiles."""
    group_keys = ["device", "hour_start"]
    delay = F.col("delay")
    n_delays = F.col("n_delays")
    # Compute percentiles from cumulative counts per distinct delay to avoid collecting a list.
    delays = (
        load(spark, data_dir, "actual_values")
        .where(F.col(TIME).isNotNull())
        .select(
            "device",
            truncate_timestamp(TIME, HOUR).alias("hour_start"),
            F.zeroifnull("message_delay").alias("delay"),
            "message_delay",
        )
    )
    order = SeriesOrder(delays, group_keys, ["delay"])
    delays = delays.groupBy(*group_keys, "delay").agg(
        F.count("*").alias("n_rows"), F.count("message_delay").alias("n_delays")
    )
    cumulative = order.scan(
        delays, up_to=running_sum(n_delays), total=series_sum(n_delays)
    )

    def percentile(percent: int):
        return F.min(
            F.when(
                (n_delays > 0) & (100 * cumulative.up_to >= percent * cumulative.total),
                delay,
            )
        )

    return cumulative.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(n_delays).alias("n_delays"),
        percentile(0).alias("min_delay"),
        F.try_divide(F.sum(delay * n_delays), F.sum(n_delays)).alias("mean_delay"),
        percentile(50).alias("p50_delay"),
        percentile(95).alias("p95_delay"),
        percentile(100).alias("max_delay"),
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's p50, p95 and p99 transport delay using mergeable sketches."""
    percentiles = (50, 95, 99)
    delay = F.col("arrival_ms") - F.col(CREATION_TIME)
    estimates = F.percentile_approx(
        delay, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        load(spark, data_dir, "readings")
        .where(F.col(CREATION_TIME).isNotNull())
        .groupBy("device")
        .agg(
            F.count("*").alias("n_delays"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            *(
                estimates[index].alias(f"p{p}_delay")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors and sensor-seconds per hour and per day using HyperLogLog."""
    distinct_keys = {
        "approx_sensors": SENSOR_KEYS,
        "approx_sensor_seconds": (*SENSOR_KEYS, TIME),
    }
    hourly_sketches = (
        drop_null_keys(load(spark, data_dir, "readings"))
        .groupBy(floor_to_multiple(TIME, HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_readings"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    # Merge hourly sketches into daily sketches so the readings are scanned only once.
    periods = F.create_map(
        F.lit("hour"), "hour", F.lit("day"), floor_to_multiple("hour", DAY)
    )
    return (
        hourly_sketches.select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", F.timestamp_seconds("start").alias("period_start"))
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that send at least 1% of all readings.

    Counts are exact. Partial aggregation limits the shuffle to one row per sensor per partition.
    """
    counts = (
        load(spark, data_dir, "readings")
        .where(F.col("sensor_id").isNotNull())
        .groupBy(*SENSOR_KEYS)
        .agg(F.count("*").alias("approx_readings"))
    )
    with_total = counts.withColumn(
        "total_readings", counts.select(F.sum("approx_readings")).scalar()
    )
    return with_total.where(
        100 * F.col("approx_readings") >= CHATTY_PERCENT * F.col("total_readings")
    )


def device_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device's topics and tables, flagging table name collisions between devices."""
    readings = load(spark, data_dir, "readings").select(
        "device", F.lit(True).alias("is_reading")
    )
    actuals = load(spark, data_dir, "actual_values").select("device", F.lit(False))
    devices = (
        readings.union(actuals)
        .groupBy("device")
        .agg(
            F.count_if("is_reading").alias("n_readings"),
            F.count_if(~F.col("is_reading")).alias("n_actuals"),
        )
        .withColumn("actuals_table", names.table_name("device", names.ACTUALS_SUFFIX))
    )
    collision_flags = devices.groupBy("actuals_table").agg(
        (F.count("*") > 1).alias("shares_tables")
    )
    return devices.join(collision_flags, "actuals_table").select(
        "device",
        names.topic_name("device").alias("source_topic"),
        names.topic_name("device", names.SINK_SUFFIX).alias("sink_topic"),
        names.topic_name("device", names.MODEL_SUFFIX).alias("model_topic"),
        "actuals_table",
        names.table_name("device", names.FORECASTS_SUFFIX).alias("forecasts_table"),
        "shares_tables",
        "n_readings",
        "n_actuals",
    )
