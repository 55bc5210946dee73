"""Row filters applied at the start of most jobs. All are pushed down to the Parquet scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import all_not_null
from wattloom.schemas import TIME, VALUE


def filter_by_devices(
    df: DataFrame, devices: Sequence[str] | None, device_col: str = "device"
) -> DataFrame:
    """Filter to the given devices, or return all rows if ``devices`` is None."""
    return df if devices is None else df.where(F.col(device_col).isin(list(devices)))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null sensor ID or timestamp."""
    return df.where(all_not_null("sensor_id", TIME))


def measured(df: DataFrame, value_col: str = VALUE) -> DataFrame:
    """Drop rows with a null sensor ID, timestamp or value."""
    return df.where(all_not_null("sensor_id", TIME, value_col))
