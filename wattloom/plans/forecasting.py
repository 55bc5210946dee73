"""Forecast the next 60 seconds with stored models and append the results to the forecasts table.

Inputs without a usable model do not block the job; their keys are written to ``no_model_path``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order
from wattloom.functions.csv_text import BATCH_CSV
from wattloom.functions.times import (
    MINUTE,
    floor_to_minute,
    add_seconds,
    seconds_bitmap_agg,
)
from wattloom.models.arrays import LAGS
from wattloom.operators.filters import measured, filter_by_devices
from wattloom.operators.forecasting import forecasts_after, without_model
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import LINEAR, LSTM, ModelKind
from wattloom.operators.model_lookup import (
    BATCH_BUCKET,
    BUCKETS,
    LIVE_BUCKET,
    get_current_models,
    get_current_model_ranks,
    get_initial_device_models,
    filter_uploads,
    filter_usable_models,
    join_model_asof,
)
from wattloom.operators.series import (
    count_batch_no,
    get_complete_minutes,
    collect_latest_values,
    number_valid_lines,
)
from wattloom.schemas import PREDICTION, SENSOR_KEYS, TIME, VALUE
from wattloom.session import new_scratch_path, run_concurrently, staged
from wattloom.sinks.stores import (
    SENSOR_VERSION_KEYS,
    create_devices_df,
    forecasts_table,
    reset_devices,
)
from wattloom.sinks.table import Table
from wattloom.sources.tables import load


def forecast_sensors(
    actuals: DataFrame,
    models: DataFrame,
    forecasts_path: str,
    no_model_path: str,
    bucket: str | None = LIVE_BUCKET,
    devices: Sequence[str] | None = None,
    version: str | None = None,
    empty_first: bool = False,
    kind: ModelKind = LINEAR,
    every_version: bool = False,
) -> Table:
    """Forecast from each sensor's latest 60 actuals, using its current model or the given version.

    With ``every_version``, each requested version produces its own forecast, with no fallback for a
    version that cannot be loaded. ``bucket=None`` selects both buckets.
    """
    spark = actuals.sparkSession
    uploads = filter_uploads(filter_by_devices(models, devices), bucket, version)
    inputs = collect_latest_values(filter_by_devices(actuals, devices), LAGS).where(
        F.size("values") == LAGS
    )
    keys = SENSOR_VERSION_KEYS if every_version else SENSOR_KEYS
    usable_models = uploads.where(kind.is_usable())
    # Look up only the ranks here and join the weights last. The ranks also grow with the number of
    # devices, so use a sort-merge join.
    ranks = get_current_model_ranks(usable_models, keys).hint("merge")
    if every_version and version is None:
        versions = join_lookup(uploads.select(*keys).distinct(), ranks, keys, "left")
        inputs = join_lookup(versions, inputs, SENSOR_KEYS)
    elif every_version:
        buckets = F.explode(F.lit([bucket] if bucket else list(BUCKETS)))
        inputs = inputs.withColumns(
            {"model_version": F.lit(version), "bucket_name": buckets}
        )
        inputs = join_lookup(inputs, ranks, keys, "left")
    else:
        inputs = join_lookup(inputs, ranks, keys, "left")

    forecasts = forecasts_table(spark, forecasts_path)
    if empty_first:
        reset_devices(
            forecasts, actuals if devices is None else create_devices_df(spark, devices)
        )
    return _append_forecasts(
        inputs,
        kind,
        keys,
        forecasts,
        no_model_path,
        get_current_models(usable_models, keys, kind),
    )


def forecast_count_batches(
    lines: DataFrame, models: DataFrame, forecasts_path: str, no_model_path: str
) -> Table:
    """Forecast from every 60 valid lines of a batch file, using the device's initial batch model."""
    ordered_rows = collect_in_order(
        F.struct(VALUE, F.timestamp_seconds(TIME).alias(TIME)), "row_no"
    )
    batches = (
        number_valid_lines(lines, BATCH_CSV)
        .groupBy("device", count_batch_no().alias("last_position"))
        .agg(
            ordered_rows[VALUE].alias("values"),
            ordered_rows[TIME].alias("times"),
            F.min_by("sensor_id", "row_no").alias("sensor_id"),
        )
        .where(F.size("values") == LAGS)
    )
    inputs = join_lookup(
        batches, get_initial_device_models(models, BATCH_BUCKET), ["device"], "left"
    )
    forecasts = forecasts_table(lines.sparkSession, forecasts_path)
    return _append_forecasts(inputs, LINEAR, ["device"], forecasts, no_model_path)


def backfill_forecasts(
    actuals: DataFrame,
    models: DataFrame,
    forecasts_path: str,
    no_model_path: str,
    bucket: str = LIVE_BUCKET,
    kind: ModelKind = LINEAR,
) -> Table:
    """Backfill missing forecasts from complete stored minutes, using the model active at the time.

    Existing forecasts are preserved, so a repeated or resumed run adds only the missing seconds.
    """
    forecasts = forecasts_table(actuals.sparkSession, forecasts_path)
    epoch_seconds = F.unix_seconds(TIME)
    existing_steps = (
        measured(forecasts.read(), PREDICTION)
        .groupBy(
            *SENSOR_KEYS,
            (floor_to_minute(epoch_seconds) - MINUTE).alias("window_start"),
        )
        .agg(seconds_bitmap_agg(epoch_seconds).alias("steps_made"))
    )
    minutes = get_complete_minutes(actuals).withColumn(
        "window_start", F.unix_seconds("minute_start")
    )
    coverage = minutes.join(
        existing_steps, [*SENSOR_KEYS, "window_start"], "left"
    ).fillna({"steps_made": 0})
    with staged(coverage.where(F.bit_count("steps_made") < MINUTE)) as pending_minutes:
        usable_models = filter_usable_models(models, bucket, kind=kind)
        minute_end = add_seconds("minute_start", MINUTE)
        inputs = join_model_asof(
            pending_minutes, usable_models, minute_end, kind.fields
        )
        return _append_forecasts(
            inputs, kind, [*SENSOR_KEYS, "minute_start"], forecasts, no_model_path
        )


def _append_forecasts(
    inputs: DataFrame,
    kind: ModelKind,
    keys: Sequence[str],
    forecasts: Table,
    no_model_path: str,
    models: DataFrame | None = None,
) -> Table:
    spark = inputs.sparkSession
    with staged(inputs) as inputs:
        new_forecasts = forecasts_after(forecasts.read(), inputs, kind, models)
        unmatched_keys = without_model(inputs).select(*keys).distinct()
        run_concurrently(
            spark,
            lambda: forecasts.append(new_forecasts),
            lambda: Table(spark, no_model_path, unmatched_keys.schema).replace(
                unmatched_keys
            ),
        )
    return forecasts


def _new_table_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, "forecasting")
    return f"{scratch_dir}/forecasts", f"{scratch_dir}/no_model"


def forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's next 60 seconds from its latest 60 actuals and current linear model."""
    actuals = load(spark, data_dir, "actual_values")
    models = load(spark, data_dir, "model_store")
    forecasts = forecast_sensors(actuals, models, *_new_table_paths(spark))
    return forecasts.read().select(*SENSOR_KEYS, "step", TIME, "model_id", PREDICTION)


def lstm_forecast_next_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's next 60 seconds from its latest 60 actuals and stored LSTM network."""
    actuals = load(spark, data_dir, "actual_values")
    networks = load(spark, data_dir, "lstm_models")
    forecasts = forecast_sensors(actuals, networks, *_new_table_paths(spark), kind=LSTM)
    network_id = F.col("model_id").alias("network_id")
    return forecasts.read().select(*SENSOR_KEYS, "step", TIME, network_id, PREDICTION)


def lstm_forecast_by_version(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    devices: Sequence[str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Forecast each sensor's next 60 seconds with every LSTM version, in both buckets by default."""
    tables = load(spark, data_dir, "actual_values"), load(spark, data_dir, "lstm_store")
    forecasts = forecast_sensors(
        *tables,
        *_new_table_paths(spark),
        bucket,
        devices,
        version,
        kind=LSTM,
        every_version=True,
    )
    network_id = F.col("model_id").alias("network_id")
    return forecasts.read().select(
        *SENSOR_VERSION_KEYS, "step", network_id, TIME, PREDICTION
    )


def count_batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 60 predictions for each complete batch of 60 lines, using the device's batch model."""
    lines = load(spark, data_dir, "batch_csv_lines")
    models = load(spark, data_dir, "model_store")
    forecasts = forecast_count_batches(lines, models, *_new_table_paths(spark))
    batch_no = F.col("input_position").alias("batch_no")
    return forecasts.read().select(
        "device", batch_no, "step", TIME, "model_id", PREDICTION
    )


def missed_forecast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored forecasts and return the added rows."""
    forecasts_path, no_model_path = _new_table_paths(spark)
    table_copy = forecasts_table(spark, forecasts_path)
    table_copy.append(
        load(spark, data_dir, "forecast_values").unionByName(table_copy.read(), True)
    )
    actuals = load(spark, data_dir, "actual_values")
    models = load(spark, data_dir, "model_store")
    forecasts = backfill_forecasts(
        actuals, models, forecasts_path, no_model_path
    ).read()
    backfilled = forecasts.where(F.col("model_id").isNotNull())
    return backfilled.select(*SENSOR_KEYS, TIME, "forecast_id", "model_id", PREDICTION)
