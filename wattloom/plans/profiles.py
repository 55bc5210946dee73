"""Generate synthetic meter series by scaling measured loads."""

from collections.abc import Mapping
from decimal import MAX_PREC, ROUND_HALF_EVEN, Context, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.csv_text import BATCH_CSV, DEVICE_CSV
from wattloom.functions.times import parse_utc_seconds, format_utc_seconds
from wattloom.operators.cleaning import by_minute, deduplicate_per_second
from wattloom.operators.decoding import good_lines
from wattloom.operators.joins import join_lookup
from wattloom.operators.ordering import Transform
from wattloom.operators.series import number_valid_lines
from wattloom.schemas import TIME, VALUE
from wattloom.session import materialize, new_scratch_path, staged
from wattloom.sinks.device_csv import BATCH_FILE, DEVICE_FILE, DeviceCsvExport, by_file
from wattloom.sources.tables import load

# Scale factors by load profile ID for device and batch files, and the minimum load for all profiles.
DEVICE_PROFILES = {2: "0.87", 3: "1.06", 4: "0.94", 5: "1.13"}
BATCH_PROFILES = {2: "0.89", 3: "1.05", 4: "0.96", 5: "1.11"}
FLOOR_WATTS = 50.0
TILED_SECONDS = 2400

_SHORT_NUMBER_PATTERN = r"\A[+-]?\d{0,14}(\.\d{0,20})?\z"


def build_profile_scaler(
    lines: DataFrame, profiles: Mapping[int, str]
) -> tuple[DataFrame, Transform]:
    """Return the prepared lines and a transform that computes their ``watts`` per ``profile_id``.

    The source text is parsed and multiplied as a decimal, because floating-point error would change
    half-even rounding ties. The rare values that do not fit Spark's decimal type are scaled in
    Python, once per distinct value, and joined here. The transform does not shuffle, so apply it last.
    """
    ids = F.lit(list(profiles))
    scales = [F.lit(Decimal(scale)) for scale in profiles.values()]
    exploded_profiles = F.explode(F.map_from_arrays(ids, F.array(*scales))).alias(
        "profile_id", "scale"
    )
    watts = F.bround(F.col("as_written") * F.col("scale"), 1).cast("double")
    needs_fallback = ~F.col("value_text").rlike(_SHORT_NUMBER_PATTERN)
    with staged(
        lines.select("value_text").where(needs_fallback).distinct()
    ) as fallback_values:
        if not fallback_values.isEmpty():
            scale_udf = F.arrow_udf(_scale_exactly, "double")
            products = F.array(*(scale_udf("value_text", scale) for scale in scales))
            scaled_lookup = materialize(
                fallback_values.withColumn("exact", F.map_from_arrays(ids, products))
            )
            lines = join_lookup(lines, scaled_lookup, ["value_text"], "left")
            watts = F.coalesce(F.col("exact")[F.col("profile_id")], watts)

    def apply_profiles(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "as_written", F.col("value_text").try_cast("decimal(34, 20)")
        )
        df = df.select("*", exploded_profiles)
        return df.withColumn("watts", F.greatest(watts, F.lit(FLOOR_WATTS)))

    return lines, apply_profiles


def _scale_exactly(texts: pa.Array, scales: pa.Array) -> pa.Array:
    context = Context(MAX_PREC, ROUND_HALF_EVEN, traps=[])
    pairs = zip(texts.to_pylist(), scales.to_pylist())
    products = (
        context.multiply(context.create_decimal(text), scale) for text, scale in pairs
    )
    return pa.array(
        [float(context.quantize(product, Decimal("0.1"))) for product in products]
    )


def derive_series(
    lines: DataFrame, path: str, profiles: Mapping[int, str] = DEVICE_PROFILES
) -> DataFrame:
    """Write a scaled copy of each device file for each profile, and return the rows written."""
    # by_minute scans its input at least twice, and staging is cheaper than parsing again.
    parsed = good_lines(lines, DEVICE_CSV).select(
        "device", "line_no", TIME, "value_text"
    )
    with staged(parsed) as parsed:
        partitioned = by_minute(parsed, ["device"])
        minute_keys = ["device", "window_start"]
        deduplicated = partitioned.each(
            lambda df: deduplicate_per_second(
                df, "line_no", ["value_text"], keys=minute_keys
            )
        )
        base = materialize(deduplicated.union().select("device", TIME, "value_text"))
    formatted_time = {"timestamp": F.concat(format_utc_seconds(TIME), F.lit("+00"))}
    prepared, apply_profiles = build_profile_scaler(base, profiles)

    def to_csv_rows(df: DataFrame) -> DataFrame:
        return apply_profiles(df).withColumnsRenamed(
            {"profile_id": "id", "watts": "aprt_power"}
        )

    # Shuffle each line and format its timestamp and directory name once, before exploding by profile.
    n_total_rows = (1 + len(profiles)) * base.count()
    partitioned_by_file = by_file(prepared, TIME, n_total_rows).withColumns(
        formatted_time
    )
    export = DeviceCsvExport(lines.sparkSession, path, DEVICE_FILE)
    export.write(partitioned_by_file, TIME, "id", spread=to_csv_rows)

    # A hash join holds only the start times in memory; a sort-merge join would sort all of a device's lines.
    start_times = (
        base.groupBy("device").agg(F.min(TIME).alias("start")).hint("shuffle_hash")
    )
    return apply_profiles(
        join_lookup(prepared, start_times, ["device"]).withColumns(formatted_time)
    ).select(
        "device",
        "profile_id",
        (F.col(TIME) - F.col("start")).alias("offset_seconds"),
        F.col("timestamp").alias("timestamp_text"),
        F.col("watts").alias("aprt_power"),
    )


def tile_series(
    lines: DataFrame,
    path: str,
    profiles: Mapping[int, str] = BATCH_PROFILES,
    n_points: int = TILED_SECONDS,
) -> DataFrame:
    """Tile each batch file to ``n_points`` seconds and write a scaled copy for each profile.

    Returns per-series statistics computed from the written files.
    """
    leading_lines = number_valid_lines(lines, BATCH_CSV).where(
        F.col("row_no") <= n_points
    )
    base = materialize(
        leading_lines.select("device", "row_no", "n_rows", TIME, "value_text")
    )
    first_rows = base.where(F.col("row_no") == 1).select(
        "device", F.col(TIME).alias("start"), F.col("n_rows").alias("n_base")
    )
    offsets = F.sequence(F.col("row_no") - 1, F.lit(n_points - 1), "n_base")
    n_lines = first_rows.count() * len(profiles) * n_points
    prepared, apply_profiles = build_profile_scaler(base, profiles)
    points = (
        by_file(apply_profiles(prepared.join(first_rows, "device")), "row_no", n_lines)
        .withColumn("offset", F.explode(offsets))
        .withColumns(
            {
                TIME: format_utc_seconds(F.col("start") + F.col("offset")),
                "sensor_id": F.col("profile_id"),
                VALUE: F.col("watts"),
            }
        )
    )
    export = DeviceCsvExport(lines.sparkSession, path, BATCH_FILE)
    export.write(points, "sensor_id", "offset")

    timestamp = F.timestamp_seconds(parse_utc_seconds(F.col(TIME)))
    series_keys = ["device", "profile_id"]
    statistics = (
        export.read()
        .withColumns({"profile_id": F.col("sensor_id").cast("int"), TIME: timestamp})
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("n_points"),
            F.min(TIME).alias("first_timestamp"),
            F.max(TIME).alias("last_timestamp"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
            F.avg(VALUE).alias("mean_value"),
        )
    )
    return statistics.join(first_rows, "device").select(
        *series_keys, "n_base", *statistics.columns[2:]
    )


def derive_device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive four scaled series from each measured device file and write them as device CSV files."""
    return derive_series(
        load(spark, data_dir, "device_csv_lines"), new_scratch_path(spark, "derived")
    )


def tile_batch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each batch file, tiled to 2,400 seconds and scaled by four load profiles."""
    return tile_series(
        load(spark, data_dir, "batch_csv_lines"), new_scratch_path(spark, "tiled")
    )
