"""Model catalog upserts and reports on active versions, missing versions and data drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.scaling import min_max_scale
from wattloom.functions.schedule import (
    INITIAL_VERSION,
    is_trigger,
    slot_name,
    slot_version,
)
from wattloom.functions.times import MINUTE, add_seconds, truncate_timestamp
from wattloom.operators.filters import drop_null_keys
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import LINEAR
from wattloom.operators.model_lookup import (
    LIVE_BUCKET,
    get_current_models,
    filter_usable_models,
    join_model_asof,
)
from wattloom.operators.ordering import SeriesOrder, running_max
from wattloom.schemas import MODELS_SCHEMA, SENSOR_KEYS, TIME, VALUE
from wattloom.session import materialize, new_scratch_path, run_concurrently
from wattloom.sinks.stores import SENSOR_VERSION_KEYS, device_table
from wattloom.sinks.table import Table
from wattloom.sources.tables import load


def apply_uploads(
    uploads: DataFrame, catalog_path: str, rejected_path: str, tag: str | None = None
) -> Table:
    """Upsert uploads into the catalog, keeping the latest usable upload of each version.

    Uploads may be applied in any order and in batches of any size. An interrupted batch can be
    retried with the same ``tag`` without double counting.
    """
    spark = uploads.sparkSession
    catalog = device_table(
        spark, catalog_path, f"{MODELS_SCHEMA}, n_uploads bigint", "model_version"
    )
    usable_uploads = uploads.where(LINEAR.is_usable()).withColumn("n_uploads", F.lit(1))

    def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        upload = F.struct("uploaded_at", "model_id", "scaler", "weights", "intercept")
        return (
            existing.unionByName(updates.select(*existing.columns))
            .groupBy(*SENSOR_VERSION_KEYS)
            .agg(F.max(upload).alias("latest"), F.sum("n_uploads").alias("n_uploads"))
            .select(*SENSOR_VERSION_KEYS, "latest.*", "n_uploads")
        )

    run_concurrently(
        spark,
        lambda: catalog.merge(usable_uploads, keep_latest, tag),
        lambda: Table(spark, rejected_path, MODELS_SCHEMA).append(
            uploads.where(~LINEAR.is_usable()), tag
        ),
    )
    return catalog


def get_stored_minutes(actuals: DataFrame) -> DataFrame:
    minutes = drop_null_keys(actuals).select(
        *SENSOR_KEYS, truncate_timestamp(TIME, MINUTE).alias("minute_start")
    )
    return materialize(minutes.distinct())


def model_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all uploads and return the catalog with the latest usable upload of each version."""
    scratch_dir = new_scratch_path(spark, "catalog")
    uploads = load(spark, data_dir, "model_store")
    catalog = apply_uploads(
        uploads, f"{scratch_dir}/catalog", f"{scratch_dir}/rejected"
    )
    return catalog.read().select(
        *SENSOR_VERSION_KEYS,
        F.concat_ws("/", "device", "model_version").alias("model_path"),
        "model_id",
        "uploaded_at",
        "scaler.*",
        "weights",
        "intercept",
        "n_uploads",
    )


def retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored minute's retraining trigger flag and required model version."""
    minutes = get_stored_minutes(load(spark, data_dir, "actual_values"))
    start_seconds = F.unix_seconds("minute_start")
    with_last_trigger = SeriesOrder(minutes, SENSOR_KEYS, ["minute_start"]).scan(
        minutes,
        last_trigger=running_max(F.when(is_trigger(start_seconds), start_seconds)),
    )
    never_triggered = F.col("last_trigger").isNull()
    version = F.when(never_triggered, INITIAL_VERSION).otherwise(
        slot_version("last_trigger")
    )
    return with_last_trigger.select(
        *minutes.columns,
        is_trigger(start_seconds).alias("is_trigger"),
        F.when(is_trigger(start_seconds), slot_name(start_seconds)).alias("slot_name"),
        version.alias("model_version"),
    )


def active_model_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model and scaler as of the end of each stored minute."""
    minutes = get_stored_minutes(load(spark, data_dir, "actual_values"))
    models = filter_usable_models(load(spark, data_dir, "model_store"), LIVE_BUCKET)
    minute_end = add_seconds("minute_start", MINUTE)
    age_seconds = F.floor(
        (F.unix_micros(minute_end) - F.unix_micros("model.uploaded_at")) / 1e6
    )
    return join_model_asof(
        minutes, models, minute_end, ["model_version", "scaler"]
    ).select(
        *minutes.columns,
        "model.model_id",
        "model.model_version",
        "model.scaler.*",
        age_seconds.alias("age_seconds"),
    )


def missing_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model versions that are required for forecasting but are absent or unusable."""
    epoch_seconds = F.unix_seconds(TIME)
    versions = F.array(
        F.lit(INITIAL_VERSION),
        F.when(is_trigger(epoch_seconds), slot_version(epoch_seconds)),
    )
    required_versions = (
        drop_null_keys(load(spark, data_dir, "actual_values"))
        .select(*SENSOR_KEYS, F.explode(versions).alias("model_version"))
        .where(F.col("model_version").isNotNull())
        .distinct()
    )
    uploaded_versions = (
        load(spark, data_dir, "model_store")
        .where(F.col("bucket_name") == LIVE_BUCKET)
        .groupBy(*required_versions.columns)
        .agg(F.bool_or(LINEAR.is_usable()).alias("is_usable"))
    )
    reason = F.when(F.col("is_usable").isNull(), "absent").when(
        ~F.col("is_usable"), "unusable"
    )
    return (
        required_versions.join(uploaded_versions, required_versions.columns, "left")
        .select(*required_versions.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def scaler_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each sensor's new readings drift outside its current scaler's fitted range."""
    models = get_current_models(
        filter_usable_models(load(spark, data_dir, "model_store"), LIVE_BUCKET)
    )
    scalers = models.select(*SENSOR_KEYS, "model.model_id", "model.scaler")
    value = F.col(VALUE)
    readings = load(spark, data_dir, "readings").where(value.isNotNull())
    return (
        join_lookup(readings, scalers, SENSOR_KEYS)
        .groupBy(*SENSOR_KEYS, "model_id")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(value < F.col("scaler.data_min")).alias("n_below"),
            F.count_if(value > F.col("scaler.data_max")).alias("n_above"),
            F.min(min_max_scale(value, "scaler")).alias("min_scaled"),
            F.max(min_max_scale(value, "scaler")).alias("max_scaled"),
        )
    )
