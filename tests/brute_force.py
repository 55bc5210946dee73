"""Unoptimized reference implementations of the model calculations."""

from datetime import UTC, datetime

import numpy as np

from tests.comparing import run_sql
from wattloom.statements import load_sql_statements


def load_sensor_histories(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return each sensor's non-null actuals as sorted (time, id, value) tuples."""
    _, rows = run_sql(
        """
        SELECT device, sensor_id, epoch(sensor_timestamp)::BIGINT, actual_id, sensor_energy_value
        FROM actual_values WHERE COLUMNS('sensor_') IS NOT NULL ORDER BY ALL
        """,
        data_dir,
    )
    return _group_by_key((row[:2], row[2:]) for row in rows)


def load_file_readings(
    data_dir: str, query_name: str = "device_csv_publish"
) -> dict[str, list[tuple]]:
    """Return each file's valid readings, in order, as (sensor, value, time) tuples."""
    _, rows = run_sql(load_sql_statements()[query_name], data_dir)
    return _group_by_key((row[0], row[3:6]) for row in sorted(rows))


def _group_by_key(pairs) -> dict:
    groups = {}
    for key, item in pairs:
        groups.setdefault(key, []).append(item)
    return groups


def version(start_ts: int, end_ts: int) -> str:
    datetimes = (datetime.fromtimestamp(ts, UTC) for ts in (start_ts, end_ts))
    return "{:%Y-%m-%d-%H-%M-%S}-{:%Y-%m-%d-%H-%M-%S}-model".format(*datetimes)


def split_in_half(values) -> tuple[np.ndarray, np.ndarray]:
    return np.array(values[: len(values) // 2]), np.array(values[len(values) // 2 :])


def make_lag_features(values) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.array([values[end - 60 : end] for end in range(60, len(values))]),
        values[60:],
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def naive_rmse(values) -> float:
    lags, targets = make_lag_features(values)
    return rmse(lags[:, -1] - targets)


def predict(model: dict, lags: np.ndarray) -> np.ndarray:
    """Predict the next value in watts for each row of 60 lags, using a linear model or an LSTM."""
    data_min = model["data_min"]
    data_range = (model["data_max"] - model["data_min"]) or 1
    scaled = (np.atleast_2d(lags) - data_min) / data_range
    if "weights" in model:
        return (scaled @ model["weights"] + model["intercept"]) * data_range + data_min

    hidden, cell = np.zeros((2, len(scaled), 25))
    recurrent_kernel = np.reshape(model["recurrent_kernel"], (25, 100))
    for x_t in scaled.T:
        z = np.outer(x_t, model["kernel"]) + hidden @ recurrent_kernel + model["bias"]
        i, f, g, o = np.split(z, 4, axis=1)
        cell = _sigmoid(f) * cell + _sigmoid(i) * np.tanh(g)
        hidden = _sigmoid(o) * np.tanh(cell)
    return (
        hidden @ model["dense_weights"] + model["dense_bias"]
    ) * data_range + data_min


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def model_rmse(model: dict, values) -> float:
    lags, targets = make_lag_features(values)
    return rmse(predict(model, lags) - targets)


def forecast(model: dict, values) -> list[float]:
    series = list(values)
    for _ in range(60):
        series.append(float(predict(model, np.array(series[-60:]))[0]))
    return series[-60:]
