"""Data quality checks for meter files before replay or training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.csv_text import BATCH_CSV, DEVICE_CSV, CsvLayout
from wattloom.functions.times import MINUTE, floor_to_minute, seconds_bitmap_agg
from wattloom.operators.decoding import REASON, decode_lines, good_lines
from wattloom.operators.ordering import SeriesOrder, max_before
from wattloom.schemas import TIME
from wattloom.sources.tables import load

BYTE_ORDER_MARK = "\ufeff"


def validate_files(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each file's header and count its valid and invalid data lines."""
    is_valid_header = F.col("line_text").isin(
        layout.header, BYTE_ORDER_MARK + layout.header
    )
    headers = lines.where(F.col("line_no") == 1).withColumn(
        "header_ok", is_valid_header
    )
    is_invalid = F.col(REASON).isNotNull()
    return (
        decode_lines(lines, layout)
        .unionByName(headers, allowMissingColumns=True)
        .groupBy(F.lit(layout.name).alias("layout"), "device")
        .agg(
            F.count("*").alias("n_lines"),
            (F.count_if("header_ok") > 0).alias("header_ok"),
            F.count_if(~is_invalid & (F.col("line_no") != 1)).alias("n_good"),
            F.count_if(is_invalid).alias("n_bad"),
            F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
        )
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and invalid line counts for every device and batch file."""
    device_files = validate_files(load(spark, data_dir, "device_csv_lines"), DEVICE_CSV)
    batch_files = validate_files(load(spark, data_dir, "batch_csv_lines"), BATCH_CSV)
    return device_files.unionByName(batch_files)


def gaps_per_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, minimum and maximum missing seconds per minute for each device file."""
    minute_gaps = (
        good_lines(load(spark, data_dir, "device_csv_lines"), DEVICE_CSV)
        .groupBy("device", floor_to_minute(TIME))
        .agg(
            F.count("*").alias("n_lines"),
            (MINUTE - F.bit_count(seconds_bitmap_agg(TIME))).alias("gaps"),
        )
    )
    return minute_gaps.groupBy("device").agg(
        F.sum("n_lines").alias("n_records"),
        F.count("*").alias("n_minutes"),
        F.avg("gaps").alias("avg_gaps"),
        F.min("gaps").alias("min_gaps"),
        F.max("gaps").alias("max_gaps"),
    )


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order records per device file, as replay and initial training depend on order."""
    lines = load(spark, data_dir, "device_csv_lines")
    with_prior_times = SeriesOrder(lines, ["device"], ["line_no"]).scan(
        good_lines(lines, DEVICE_CSV),
        latest=max_before(TIME),
        previous=max_before(F.struct("line_no", TIME)),
    )
    seconds_behind = F.greatest(F.col("latest") - F.col(TIME), F.lit(0))
    return with_prior_times.groupBy("device").agg(
        F.count("*").alias("n_records"),
        F.count_if(seconds_behind > 0).alias("n_behind"),
        F.max(seconds_behind).alias("max_seconds_behind"),
        (F.count_if(F.col(TIME) < F.col("previous")[TIME]) + 1).alias("n_runs"),
    )
