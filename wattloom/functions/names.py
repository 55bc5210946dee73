"""Naming conventions for device topics, tables and files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column

# Prefix for all persistent topics, and suffixes that distinguish a device's topics and tables.
TOPIC_PREFIX = "persistent://public/default/"
SINK_SUFFIX = "_sink"
MODEL_SUFFIX = "_model_consume"
ACTUALS_SUFFIX = "_actualvalues"
FORECASTS_SUFFIX = "_forecastedvalues"

# URL encoding never emits this character, so it can prefix names that would be empty or hidden.
_ESCAPE_CHAR = "~"


def topic_name(
    device: ColumnOrName, suffix: str = "", prefix: str = TOPIC_PREFIX
) -> Column:
    """Build a topic name, preserving the case of the device name."""
    return F.concat(F.lit(prefix), device, F.lit(suffix))


def table_name(device: ColumnOrName, suffix: str = "") -> Column:
    """Build a table name from the lowercased device name. Names differing only in case share a table."""
    return F.concat(F.lower(device), F.lit(suffix))


def encode_file_name(device: ColumnOrName) -> Column:
    """Encode any device name as a valid, non-hidden file or directory name."""
    return F.regexp_replace(F.url_encode(device), r"\A(?=[_.]|\z)", _ESCAPE_CHAR)


def decode_file_name(name: ColumnOrName) -> Column:
    """Decode a name produced by :func:`encode_file_name`."""
    return F.url_decode(F.ltrim(as_column(name), F.lit(_ESCAPE_CHAR)))
