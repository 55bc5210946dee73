"""Linear autoregressive forecaster with 60 lags.

A model is fitted from *moments*: the upper triangle of the Gram matrix of its samples. Moments are
additive, so any number of tasks can each process a segment of one or more series, and the sum
gives the same model as a single task processing all samples.

Each sample consists of its 59 older lags minus the latest lag, the latest lag, a constant 1, and
the target minus the latest lag. Zero coefficients then give the naive (no-change) forecast, which
is what ridge should shrink towards, and the level of a series does not dominate small variations.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column
from wattloom.models.arrays import (
    HORIZON,
    LAGS,
    iter_scaled_series,
    from_matrix,
    make_lag_samples,
    get_scaler_params,
    to_matrix,
)

# Ridge penalty as an equivalent sample count, so its effect decreases as the history grows.
PRIOR_SAMPLES = 100

_N_CHANGES = LAGS - 1
_LEVEL, _ONE, _TARGET = LAGS - 1, LAGS, LAGS + 1
_TRIU_INDICES = np.triu_indices(LAGS + 2)
N_MOMENTS = len(_TRIU_INDICES[0])

COEFFICIENTS_SCHEMA = "weights array<double>, intercept double"


def moments(values: ColumnOrName, scaler: ColumnOrName) -> Column:
    """Compute the moments of all samples in an array of more than ``LAGS`` values."""

    @F.arrow_udf("array<double>")
    def compute_moments(series_batch: pa.Array, scalers: pa.Array) -> pa.Array:
        return from_matrix(
            np.array(
                [
                    _compute_gram_matrix(s)[_TRIU_INDICES]
                    for s in iter_scaled_series(series_batch, scalers)
                ]
            )
        )

    return compute_moments(values, scaler)


def sum_moments(partial_moments: ColumnOrName) -> Column:
    """Sum moments element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(as_column(partial_moments))))


def solve_coefficients(total_moments: ColumnOrName, penalized: bool = True) -> Column:
    """Solve for weights and intercept, using ridge if ``penalized`` and least squares otherwise."""
    solver = _solve_ridge if penalized else _solve_least_squares

    @F.arrow_udf(COEFFICIENTS_SCHEMA)
    def solve_moments(moments_batch: pa.Array) -> pa.Array:
        return _to_coefficient_structs(
            [
                solver(_unpack_symmetric_matrix(upper))
                for upper in to_matrix(moments_batch, N_MOMENTS)
            ]
        )

    return solve_moments(total_moments)


def fit(values: ColumnOrName, scaler: ColumnOrName) -> Column:
    """Compute ``solve_coefficients(moments(...))`` in one step for a series held in one array."""

    @F.arrow_udf(COEFFICIENTS_SCHEMA)
    def fit_series(series_batch: pa.Array, scalers: pa.Array) -> pa.Array:
        return _to_coefficient_structs(
            [
                _solve_ridge(_compute_gram_matrix(s))
                for s in iter_scaled_series(series_batch, scalers)
            ]
        )

    return fit_series(values, scaler)


def predict_one_step(values: ColumnOrName, model: ColumnOrName) -> Column:
    """Return one-step-ahead predictions, in watts, for values preceded by ``LAGS`` actuals."""

    @F.arrow_udf("array<double>")
    def predict_batch(series_batch: pa.Array, models: pa.Array) -> pa.Array:
        return pa.array(
            [
                predictions
                for predictions, _ in _iter_one_step_predictions(series_batch, models)
            ]
        )

    return predict_batch(values, _select_model_params(model))


def one_step_errors(values: ColumnOrName, model: ColumnOrName) -> Column:
    """Sum the one-step errors, in watts, of the model and of the naive last-value baseline."""

    @F.arrow_udf("n bigint, absolute double, squared double, naive_squared double")
    def sum_errors(series_batch: pa.Array, models: pa.Array) -> pa.Array:
        error_sums = []
        for predictions, series in _iter_one_step_predictions(series_batch, models):
            errors = predictions - series[LAGS:]
            naive_errors = np.diff(series[LAGS - 1 :])
            error_sums.append(
                {
                    "n": len(errors),
                    "absolute": np.abs(errors).sum(),
                    "squared": errors @ errors,
                    "naive_squared": naive_errors @ naive_errors,
                }
            )
        return pa.array(error_sums)

    return sum_errors(values, _select_model_params(model))


def forecast(values: ColumnOrName, model: ColumnOrName) -> Column:
    """Recursively forecast the next ``HORIZON`` values, in watts, from ``LAGS`` input values."""

    @F.arrow_udf("array<double>")
    def recursive_forecast(series_batch: pa.Array, models: pa.Array) -> pa.Array:
        data_min, data_range = (param[:, None] for param in get_scaler_params(models))
        weights = to_matrix(models.field("weights"), LAGS)
        intercept = models.field("intercept").to_numpy()
        series = np.empty((len(series_batch), LAGS + HORIZON))
        series[:, :LAGS] = (to_matrix(series_batch, LAGS) - data_min) / data_range
        for step in range(HORIZON):
            lags = series[:, step : step + LAGS]
            series[:, step + LAGS] = intercept + np.einsum("ij,ij->i", lags, weights)
        return from_matrix(series[:, LAGS:] * data_range + data_min)

    return recursive_forecast(values, _select_model_params(model))


def _select_model_params(model: ColumnOrName) -> Column:
    """Select a model struct's numeric parameters to avoid serializing other fields to Python."""
    model = as_column(model)
    return (
        model["scaler"]
        .withField("weights", model["weights"])
        .withField("intercept", model["intercept"])
    )


def _iter_one_step_predictions(series_batch: pa.Array, models: pa.StructArray):
    weights = to_matrix(models.field("weights"), LAGS)
    intercepts = models.field("intercept").to_numpy()
    for index, (data_min, data_range) in enumerate(zip(*get_scaler_params(models))):
        series = series_batch[index].values.to_numpy()
        predictions = (
            np.correlate((series[:-1] - data_min) / data_range, weights[index])
            + intercepts[index]
        )
        yield predictions * data_range + data_min, series


def _compute_gram_matrix(series: np.ndarray) -> np.ndarray:
    lags, targets = make_lag_samples(series)
    latest_lag = lags[:, -1]
    lag_diffs = lags[:, :-1] - latest_lag[:, None]
    samples = np.column_stack(
        [lag_diffs, latest_lag, np.ones_like(latest_lag), targets - latest_lag]
    )
    return samples.T @ samples


def _unpack_symmetric_matrix(upper_triangle: np.ndarray) -> np.ndarray:
    matrix = np.empty((LAGS + 2, LAGS + 2))
    matrix[_TRIU_INDICES] = matrix.T[_TRIU_INDICES] = upper_triangle
    return matrix


def _solve_ridge(products: np.ndarray) -> np.ndarray:
    """Fit ridge on the lag differences only, so the model generalizes to unseen load levels."""
    xtx = products[:_N_CHANGES, :_N_CHANGES]
    mean_square = np.trace(xtx) / (_N_CHANGES * products[_ONE, _ONE])
    coefficients = np.zeros(_TARGET)
    if mean_square > 0:
        penalty = PRIOR_SAMPLES * mean_square * np.eye(_N_CHANGES)
        xty = products[:_N_CHANGES, _TARGET]
        coefficients[:_N_CHANGES] = np.linalg.solve(xtx + penalty, xty)
    return coefficients


def _solve_least_squares(products: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(products[:_TARGET, :_TARGET], products[:_TARGET, _TARGET])[0]


def _to_coefficient_structs(solutions: list[np.ndarray]) -> pa.StructArray:
    """Convert coefficients of the differenced features to weights of the raw lags, oldest first."""
    coefficients = np.array(solutions)
    weights = coefficients[:, :LAGS].copy()
    weights[:, _LEVEL] += 1 - weights[:, :_N_CHANGES].sum(axis=1)
    columns = [from_matrix(weights), pa.array(coefficients[:, _ONE])]
    return pa.StructArray.from_arrays(columns, ["weights", "intercept"])
