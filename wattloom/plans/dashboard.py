"""Dashboard datasets with each sensor's latest actuals and forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.columns import collect_in_order
from wattloom.functions.times import format_utc_seconds
from wattloom.operators.filters import drop_null_keys
from wattloom.operators.series import get_latest_rows
from wattloom.schemas import PREDICTION, SENSOR_KEYS, TIME, VALUE
from wattloom.sources.tables import load

POINTS_PER_SERIES = 10


def build_chart_points(
    actuals: DataFrame, forecasts: DataFrame, points_per_series: int = POINTS_PER_SERIES
) -> DataFrame:
    """Return each sensor's latest actuals followed by its latest forecasts, numbered oldest first."""

    def get_latest_points(
        df: DataFrame, series_name: str, id_col: str, value_col: str
    ) -> DataFrame:
        return get_latest_rows(drop_null_keys(df), points_per_series, id_col).select(
            *SENSOR_KEYS,
            "recency",
            F.lit(series_name).alias("series"),
            format_utc_seconds(F.unix_seconds(TIME)).alias("sensordate"),
            F.col(value_col).alias("sensorvalue"),
        )

    points = get_latest_points(actuals, "actual", "actual_id", VALUE).unionByName(
        get_latest_points(forecasts, "forecast", "forecast_id", PREDICTION)
    )
    chart_window = Window.partitionBy(*SENSOR_KEYS).orderBy("series", F.desc("recency"))
    point_no = F.row_number().over(chart_window).alias("point_no")
    return points.select(*SENSOR_KEYS, point_no, "series", "sensordate", "sensorvalue")


def build_json_feed(
    actuals: DataFrame, forecasts: DataFrame, points_per_series: int = POINTS_PER_SERIES
) -> DataFrame:
    """Serialize each sensor's chart points as a JSON array in reverse order, newest forecast first."""
    point = F.struct(
        F.col("sensor_id").cast("string").alias("sensorid"),
        "sensorvalue",
        F.translate("sensordate", " ", "T").alias("sensordate"),
    )
    sorted_points = collect_in_order(point, -F.col("point_no"))
    return (
        build_chart_points(actuals, forecasts, points_per_series)
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.count_if(F.col("series") == "forecast").cast("int").alias("n_forecasts"),
            F.count_if(F.col("series") == "actual").cast("int").alias("n_actuals"),
            sorted_points["sensorvalue"].alias("feed_values"),
            F.to_json(sorted_points, {"ignoreNullFields": "false"}).alias("feed"),
        )
    )


def dashboard_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's ten latest actuals in time order, then its ten latest forecasts."""
    actuals = load(spark, data_dir, "actual_values")
    return build_chart_points(actuals, load(spark, data_dir, "forecast_values"))


def dashboard_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's JSON payload: its ten latest forecasts, then its ten latest actuals."""
    actuals = load(spark, data_dir, "actual_values")
    return build_json_feed(actuals, load(spark, data_dir, "forecast_values"))
