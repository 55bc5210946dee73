"""Model retraining schedule and version naming."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, floor_to_multiple, integer_divide
from wattloom.functions.times import DAY, HOUR, MINUTE, format_utc_seconds

INITIAL_VERSION = "initial"

# Retraining schedule: the UTC hours in which it runs, the slot duration, and the slot names
# within an hour in chronological order.
RETRAIN_HOURS = (0,)
SLOT_SECONDS = 10 * MINUTE
SLOT_NAMES = (
    "first_batch",
    "second_batch",
    "third_batch",
    "fourth_batch",
    "fifth_batch",
    "sixth_batch",
)


def is_trigger(
    epoch_seconds: ColumnOrName, hours: Sequence[int] = RETRAIN_HOURS
) -> Column:
    """Check whether an epoch second falls in the last minute of a slot in the given UTC hours."""
    is_last_minute = F.pmod(epoch_seconds, F.lit(SLOT_SECONDS)) >= SLOT_SECONDS - MINUTE
    return is_last_minute & integer_divide(
        F.pmod(epoch_seconds, F.lit(DAY)), HOUR
    ).isin(list(hours))


def slot_name(epoch_seconds: ColumnOrName) -> Column:
    slot_index = integer_divide(F.pmod(epoch_seconds, F.lit(HOUR)), SLOT_SECONDS)
    return F.get(F.lit(list(SLOT_NAMES)), slot_index.cast("int"))


def version_name(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build a model version name from the first and last epoch second of its training data."""
    raw_name = F.concat_ws(
        "-", format_utc_seconds(start), format_utc_seconds(end), F.lit("model")
    )
    return F.translate(raw_name, " :", "--")


def slot_version(epoch_seconds: ColumnOrName) -> Column:
    """Return the model version trained at the end of the slot containing ``epoch_seconds``."""
    slot_start = floor_to_multiple(epoch_seconds, SLOT_SECONDS)
    return version_name(slot_start, slot_start + (SLOT_SECONDS - 1))
