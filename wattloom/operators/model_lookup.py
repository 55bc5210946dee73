"""Selects the stored model to use for each sensor's forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column
from wattloom.functions.schedule import INITIAL_VERSION
from wattloom.operators.joins import join_lookup
from wattloom.operators.model_kinds import LINEAR, ModelKind
from wattloom.operators.ordering import SeriesOrder, running_max
from wattloom.schemas import SENSOR_KEYS

# The model buckets: one for the live path, whose data has gaps, and one for gap-free batch files.
LIVE_BUCKET = "missingtimestamp"
BATCH_BUCKET = "batch"
BUCKETS = (LIVE_BUCKET, BATCH_BUCKET)


def validate_bucket(bucket: str) -> str:
    if bucket not in BUCKETS:
        raise ValueError(f"the bucket must be one of {BUCKETS}, not {bucket!r}")
    return bucket


def filter_uploads(
    models: DataFrame, bucket: str | None, version: str | None = None
) -> DataFrame:
    """Filter model uploads by bucket and version. None selects both buckets or all versions.

    For networks, ``network_id`` is used as ``model_id``. A network log without buckets and versions
    is treated as a single version in the live bucket.
    """
    if "network_id" in models.columns:
        missing_cols = {"bucket_name", "model_version"}.difference(models.columns)
        models = models.withColumns(
            {name: F.lit(None).cast("string") for name in sorted(missing_cols)}
        )
        models = models.withColumn("model_id", F.col("network_id"))
        models = models.fillna({"bucket_name": LIVE_BUCKET})
    buckets = BUCKETS if bucket is None else [validate_bucket(bucket)]
    filtered = models.where(F.col("bucket_name").isin(*buckets))
    return (
        filtered
        if version is None
        else filtered.where(F.col("model_version") == version)
    )


def filter_usable_models(
    models: DataFrame,
    bucket: str | None,
    version: str | None = None,
    kind: ModelKind = LINEAR,
) -> DataFrame:
    return filter_uploads(models, bucket, version).where(kind.is_usable())


def get_current_models(
    usable_models: DataFrame,
    keys: Sequence[str] = SENSOR_KEYS,
    kind: ModelKind = LINEAR,
) -> DataFrame:
    """Return one ``model`` per key, preferring retrained over initial, then the latest upload."""
    return usable_models.groupBy(*keys).agg(
        F.max(_ranked_model_struct(kind.fields)).alias("model")
    )


def get_current_model_ranks(usable_models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`get_current_models`, but ``model`` holds only the ID and rank, not weights."""
    return usable_models.groupBy(*keys).agg(
        F.max(_ranked_model_struct([])).alias("model")
    )


def get_initial_device_models(
    models: DataFrame, bucket: str, kind: ModelKind = LINEAR
) -> DataFrame:
    """Return each device's initial ``model``, for forecasting a file regardless of its sensors."""
    lowest_sensor_first = F.struct(
        F.bitwise_not("sensor_id"), "uploaded_at", "model_id"
    )
    return (
        filter_usable_models(models, bucket, INITIAL_VERSION, kind)
        .groupBy("device")
        .agg(
            F.max_by(_ranked_model_struct(kind.fields), lowest_sensor_first).alias(
                "model"
            )
        )
    )


def join_model_asof(
    df: DataFrame,
    usable_models: DataFrame,
    as_of: Column,
    fields: Sequence[str] = LINEAR.fields,
    valid_from: ColumnOrName = "uploaded_at",
) -> DataFrame:
    """Add the sensor's highest-ranked ``model`` among those uploaded at or before ``as_of``.

    Uploads and input rows are unioned into one timeline, and a running max forward-fills the best
    upload's rank. A range join would instead pair each row with every earlier upload for its
    sensor. The full models are joined last, so their weights stay out of the sort and the window.

    ``valid_from`` is the timestamp from which a model is considered available.
    """
    uploads = usable_models.select(
        *SENSOR_KEYS,
        as_column(valid_from).alias("_at"),
        F.lit(0).alias("_is_row"),
        _ranked_model_struct([]).alias("_rank"),
    )
    timeline = df.withColumns({"_at": as_of, "_is_row": F.lit(1)}).unionByName(
        uploads, allowMissingColumns=True
    )
    with_model_id = (
        SeriesOrder(timeline, SENSOR_KEYS, ["_at", "_is_row"])
        .scan(timeline, _best=running_max("_rank"))
        .where(F.col("_is_row") == 1)
        .select(*df.columns, F.col("_best.model_id").alias("_model_id"))
    )
    model = _ranked_model_struct(fields).alias("model")
    models = usable_models.select(
        *SENSOR_KEYS, F.col("model_id").alias("_model_id"), model
    )
    return join_lookup(
        with_model_id, models, [*SENSOR_KEYS, "_model_id"], "left"
    ).select(*df.columns, "model")


def _ranked_model_struct(fields: Sequence[str]) -> Column:
    """Build a sortable model struct in which preferred models compare greater."""
    is_retrained = (F.col("model_version") != INITIAL_VERSION).alias("is_retrained")
    return F.struct(is_retrained, "uploaded_at", "model_id", *fields)
