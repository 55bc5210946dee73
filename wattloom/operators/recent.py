"""Tracks each sensor's latest stored values when minutes may be written out of order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.models.arrays import LAGS, iter_series
from wattloom.operators.series import TRAINING_ROWS
from wattloom.schemas import SENSOR_KEYS

RECENT_VALUES_SCHEMA = """
    device string, sensor_id bigint, flush_ms bigint, times array<bigint>, values array<double>
"""


def with_latest_values(flushes: DataFrame) -> DataFrame:
    """Replace each flush's new ``times`` and ``values`` with the sensor's latest as of that flush.

    Values are ordered by time, then by ``flush_ms``. Rows flagged ``wants_history`` and each
    sensor's last row, flagged ``is_last``, get up to 600 values; all other rows get up to 60.

    Each sensor's flushes stream through a single task that buffers 600 values. A sensor flushes at
    most once per idle gap, regardless of how many readings it sends.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("flush_ms")
    flagged = flushes.withColumn(
        "is_last", F.lead("flush_ms").over(sensor_window).isNull()
    )
    ordered = flagged.sortWithinPartitions(*SENSOR_KEYS, "flush_ms")
    return ordered.mapInArrow(_accumulate_latest_values, flagged.schema.toNullable())


def _accumulate_latest_values(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    times, values = np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        latest = {"times": [], "values": []}
        flags = zip(batch["wants_history"].to_pylist(), batch["is_last"].to_pylist())
        flushes = zip(iter_series(batch["times"]), iter_series(batch["values"]))
        for (new_times, new_values), (wants_history, is_last) in zip(flushes, flags):
            times = np.append(times, new_times)
            values = np.append(values, new_values)
            latest_indices = np.argsort(times, kind="stable")[-TRAINING_ROWS:]
            times = times[latest_indices]
            values = values[latest_indices]
            count = TRAINING_ROWS if wants_history or is_last else LAGS
            latest["times"].append(times[-count:].copy())
            latest["values"].append(values[-count:].copy())
            if is_last:
                times, values = times[:0], values[:0]
        yield pa.record_batch(
            {name: latest.get(name, batch[name]) for name in batch.column_names}
        )
