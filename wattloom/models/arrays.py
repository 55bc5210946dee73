"""Converts fixed-length lists between Arrow and NumPy, and builds lagged samples from a series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

LAGS = 60
HORIZON = 60


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_series(series_batch: pa.Array) -> Iterator[np.ndarray]:
    return (series.values.to_numpy() for series in series_batch)


def get_scaler_params(scalers: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and range of each min-max scaler, replacing a zero range with 1."""
    data_min = scalers.field("data_min").to_numpy()
    data_range = scalers.field("data_max").to_numpy() - data_min
    return data_min, np.where(data_range == 0, 1.0, data_range)


def iter_scaled_series(
    series_batch: pa.Array, scalers: pa.StructArray
) -> Iterator[np.ndarray]:
    series_with_params = zip(iter_series(series_batch), *get_scaler_params(scalers))
    return (
        (series - data_min) / data_range
        for series, data_min, data_range in series_with_params
    )


def make_lag_samples(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of all sliding windows of ``LAGS`` values and their next-step targets."""
    windows = sliding_window_view(series, LAGS + 1)
    return windows[:, :LAGS], windows[:, LAGS]
