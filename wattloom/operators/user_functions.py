"""Applies custom aggregates and order-dependent functions per sensor and one-minute window.

A window may contain any number of readings, so it is distributed across tasks in chunks. Chunk
boundaries are transparent to both kinds of order-dependent function.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order
from wattloom.functions.times import floor_to_minute
from wattloom.operators.ordering import SeriesOrder, position
from wattloom.operators.series import assign_chunks
from wattloom.schemas import SENSOR_KEYS, TIME

_MINUTE_KEYS = [*SENSOR_KEYS, "window_start"]
Lag = Callable[[str, int], Column]


@dataclass(frozen=True)
class LookBack:
    """A function of each reading and a bounded number of earlier arrivals in the same minute.

    ``per_reading`` receives ``lag(column, n)``, which raises if ``n`` exceeds ``look_back``.
    ``summarize`` aggregates the per-reading results.
    """

    per_reading: Callable[[Lag], Column]
    summarize: Callable[[str], Column]
    look_back: int = 1

    def lag(self, column: str, n: int) -> Column:
        if not 0 <= n <= self.look_back:
            raise ValueError(
                f"a look-back of {self.look_back} readings does not reach {n} back"
            )
        return F.lag(column, n).over(
            Window.partitionBy(*_MINUTE_KEYS, "chunk_no").orderBy("row_no")
        )


@dataclass(frozen=True)
class WindowFold:
    """A fold over all readings in a minute, in arrival order.

    ``summarize`` reduces an array of consecutive readings to a partial aggregate. ``merge``
    combines an earlier and a later partial aggregate into one of the same type, and ``finish``
    converts the whole minute's aggregate into the result.
    """

    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] | None = None


def apply_per_minute(
    readings: DataFrame,
    aggregates: Mapping[str, Column],
    functions: Mapping[str, LookBack | WindowFold],
) -> DataFrame:
    """Return one row per sensor and minute, with a column for each aggregate and function."""
    df = numbered = readings.withColumn("window_start", floor_to_minute(TIME))
    folds = {
        name: func for name, func in functions.items() if isinstance(func, WindowFold)
    }
    look_backs = {name: func for name, func in functions.items() if name not in folds}
    if functions:
        numbered = SeriesOrder(df, _MINUTE_KEYS, ["arrival_seq"]).scan(
            df, row_no=position()
        )
    if look_backs:
        chunks = assign_chunks(
            numbered, max(func.look_back for func in look_backs.values())
        )
        reading_cols = {
            f"_{name}": func.per_reading(func.lag) for name, func in look_backs.items()
        }
        df = chunks.withColumns(reading_cols).where("not is_overlap")
    minutes = df.groupBy(*_MINUTE_KEYS).agg(
        F.count("*"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        *(func.summarize(f"_{name}").alias(name) for name, func in look_backs.items()),
    )
    if folds:
        minutes = minutes.join(
            _apply_folds(numbered, readings.columns, folds), _MINUTE_KEYS
        )
    return minutes.select(*_MINUTE_KEYS, *aggregates, *functions)


def _apply_folds(
    numbered: DataFrame, columns: list[str], folds: Mapping[str, WindowFold]
) -> DataFrame:
    def merge_partials(name: str, fold: WindowFold) -> Column:
        partials = collect_in_order(name, "chunk_no")
        return F.aggregate(
            F.slice(partials, 2, F.size(partials)), partials[0], fold.merge, fold.finish
        )

    return (
        assign_chunks(numbered, 0)
        .groupBy(*_MINUTE_KEYS, "chunk_no")
        .agg(collect_in_order(F.struct(*columns), "row_no").alias("_readings"))
        .withColumns(
            {name: fold.summarize(F.col("_readings")) for name, fold in folds.items()}
        )
        .groupBy(*_MINUTE_KEYS)
        .agg(*(merge_partials(name, fold).alias(name) for name, fold in folds.items()))
    )
