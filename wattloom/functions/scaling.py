"""Min-max scaling of power readings. Values are not clipped, and a constant series uses a range of 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.columns import ColumnOrName, as_column


def scaler(data_min: Column, data_max: Column) -> Column:
    return F.struct(data_min.alias("data_min"), data_max.alias("data_max"))


def scaler_range(bounds: ColumnOrName) -> Column:
    data_range = as_column(bounds)["data_max"] - as_column(bounds)["data_min"]
    return F.when(data_range == 0, 1.0).otherwise(data_range)


def min_max_scale(watts: ColumnOrName, bounds: ColumnOrName) -> Column:
    return (as_column(watts) - as_column(bounds)["data_min"]) / scaler_range(bounds)
