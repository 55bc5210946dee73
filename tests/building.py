"""Helpers for building and writing input tables from Python rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schemas import INPUT_TABLE_SCHEMAS

MIDNIGHT_EPOCH_SECONDS = 1_777_507_200


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order, with timestamps given as epoch seconds."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for index, field in enumerate(arrow_schema):
        values = [row[index] for row in rows]
        if pa.types.is_timestamp(field.type):
            values = [
                None if value is None else int(value * 1_000_000) for value in values
            ]
        columns.append(pa.array(values, field.type))
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def frame(spark, schema: str, rows: list[tuple]):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def append_to_topic(topic_dir: Path, schema: str, rows: list[tuple]) -> None:
    """Atomically append a Parquet file to a topic directory."""
    topic_dir.mkdir(exist_ok=True)
    filename = f"{len(list(topic_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schema, rows), topic_dir / f".{filename}")
    (topic_dir / f".{filename}").rename(topic_dir / filename)


def make_actual_rows(
    device: str,
    values,
    sensor_id: int = 1,
    start: int = MIDNIGHT_EPOCH_SECONDS,
    first_id: int = 1,
):
    """Build rows of actual values at one-second intervals."""
    return [
        (first_id + index, device, sensor_id, start + index, float(value), 0.0)
        for index, value in enumerate(values)
    ]


def make_model_row(
    model_id: int, device: str, version: str = "initial", uploaded: int = 0, step=0.0
):
    """Build a live model row for sensor 1 that predicts the last value plus ``step`` watts."""
    weights = [0.0] * 59 + [1.0]
    return (
        model_id,
        "missingtimestamp",
        device,
        1,
        version,
        uploaded,
        (0.0, 1.0),
        weights,
        step,
    )
