"""Trains one model per row from the array column ``values``.

The scaler and the model are fitted on the first half of the values; the second half is held out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order, integer_divide
from wattloom.functions.csv_text import CsvLayout
from wattloom.functions.scaling import scaler
from wattloom.models import linear, lstm
from wattloom.models.arrays import LAGS
from wattloom.operators.decoding import good_lines
from wattloom.operators.ordering import top_n_per_key
from wattloom.operators.series import TRAINING_ROWS
from wattloom.schemas import VALUE
from wattloom.session import get_parallelism

# Minimum series length that yields a sample in both the train and test splits.
MIN_ROWS = 2 * (LAGS + 1)
NETWORK_TASKS_PER_CORE = 4


def collect_initial_series(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Collect each file's first valid ``values`` in file order, along with their ``sensor_ids``."""
    first_rows = top_n_per_key(
        good_lines(lines, layout), ["device"], ["line_no"], TRAINING_ROWS, "row_no"
    )
    series = first_rows.groupBy("device").agg(
        collect_in_order(VALUE, "row_no").alias("values"),
        F.collect_set("sensor_id").alias("sensor_ids"),
    )
    return lines.select("device").distinct().join(series, "device", "left")


def series_size() -> Column:
    return F.zeroifnull(F.array_size("values")).cast("bigint")


def filter_short_series(series: DataFrame) -> DataFrame:
    """Return the series that are too short to train on, with their ``n_rows``."""
    return series.withColumn("n_rows", series_size()).where(F.col("n_rows") < MIN_ROWS)


def fit_linear_models(series: DataFrame) -> DataFrame:
    """Add scaler, weights, intercept and train/test RMSE to each series that is long enough."""
    fitted = _split_train_test(series).withColumn(
        "_fit", linear.fit("_train", "scaler")
    )
    model = F.col("_fit").withField("scaler", F.col("scaler"))
    return fitted.select(
        "*",
        "_fit.*",
        _rmse(linear.one_step_errors("_train", model)).alias("train_rmse"),
        _rmse(linear.one_step_errors("_test", model)).alias("test_rmse"),
    ).drop("_train", "_test", "_fit")


def fit_networks(
    series: DataFrame, training: lstm.Training = lstm.Training()
) -> DataFrame:
    """Add scaler, LSTM weights and train/test RMSE to each series that is long enough."""
    # Rows are small but compute-heavy, so sizing partitions by bytes would create too few tasks.
    n_tasks = NETWORK_TASKS_PER_CORE * get_parallelism(series.sparkSession)
    # Range-partition so that equal-length series train together and the longest start first.
    # A hash salt spreads common lengths across tasks. It excludes collection columns, whose
    # element order may change when a task is retried.
    train_test = _split_train_test(series)
    salt = F.xxhash64(
        *(train_test[name] for name, dtype in train_test.dtypes if "<" not in dtype)
    )
    train_test = train_test.repartitionByRange(n_tasks, F.size("_train").desc(), salt)
    fitted = train_test.withColumn("_fit", lstm.fit("_train", "scaler", training))
    return fitted.select(
        "*",
        "_fit.*",
        lstm.one_step_rmse("_train", "scaler", "_fit").alias("train_rmse"),
        lstm.one_step_rmse("_test", "scaler", "_fit").alias("test_rmse"),
    ).drop("_train", "_test", "_fit")


def _split_train_test(series: DataFrame) -> DataFrame:
    n_train = integer_divide(F.size("values"), 2).cast("int")
    return (
        series.withColumn("n_rows", series_size())
        .where(F.col("n_rows") >= MIN_ROWS)
        .withColumn("_train", F.slice("values", 1, n_train))
        .withColumn("_test", F.slice("values", n_train + 1, F.size("values")))
        .withColumn("scaler", scaler(F.array_min("_train"), F.array_max("_train")))
        .drop("values")
    )


def _rmse(errors: Column) -> Column:
    return F.sqrt(errors["squared"] / errors["n"])
