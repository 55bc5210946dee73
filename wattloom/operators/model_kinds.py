"""A common interface for the linear and LSTM forecasters, so that jobs can use either."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, all_not_null
from wattloom.models import linear, lstm
from wattloom.models.arrays import LAGS
from wattloom.operators.training import fit_linear_models, fit_networks
from wattloom.schemas import MODELS_SCHEMA, VERSIONED_NETWORKS_SCHEMA


@dataclass(frozen=True)
class ModelKind:
    """The storage schema, parameter layout, and fit and forecast functions of a model type."""

    schema: str
    list_lengths: Mapping[str, int]
    bias: str
    fit: Callable[[DataFrame], DataFrame]
    forecast: Callable[[ColumnOrName, ColumnOrName], Column]

    @property
    def fields(self) -> tuple[str, ...]:
        """The stored model columns required for forecasting."""
        return "bucket_name", "model_version", "scaler", *self.list_lengths, self.bias

    def is_usable(self) -> Column:
        """Check that a model has both scaler bounds, a bias and full-length, null-free arrays."""
        is_complete = all_not_null("scaler.data_min", "scaler.data_max", self.bias)
        for name, length in self.list_lengths.items():
            is_complete &= (F.size(name) == length) & (
                F.size(F.array_compact(name)) == length
            )
        return F.coalesce(is_complete, F.lit(False))


LINEAR = ModelKind(
    MODELS_SCHEMA, {"weights": LAGS}, "intercept", fit_linear_models, linear.forecast
)
LSTM = ModelKind(
    f"{VERSIONED_NETWORKS_SCHEMA}, model_id bigint",
    lstm.LIST_LENGTHS,
    "dense_bias",
    fit_networks,
    lstm.forecast,
)
MODEL_KINDS = {"linear": LINEAR, "lstm": LSTM}


def make_lstm_kind(training: lstm.Training) -> ModelKind:
    """Return the LSTM model kind with custom training settings."""
    return replace(LSTM, fit=partial(fit_networks, training=training))
