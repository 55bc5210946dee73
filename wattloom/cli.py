"""Command-line interface: ``python -m wattloom <command>``."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.csv_text import BATCH_CSV, DEVICE_CSV, LEGACY_CSV
from wattloom.models.lstm import Training
from wattloom.operators.model_kinds import MODEL_KINDS, ModelKind, make_lstm_kind
from wattloom.operators.model_lookup import BUCKETS, LIVE_BUCKET
from wattloom.plans import database_cycle, exports, forecasting, publishing, training
from wattloom.queries import all_queries
from wattloom.schemas import ACTUALS_SCHEMA, INPUT_TABLE_SCHEMAS
from wattloom.session import build_session, new_scratch_path
from wattloom.sources.tables import read_table, stream_topic
from wattloom.streaming.archives import DistinctMessageStore, DocumentSink, TextFileSink
from wattloom.streaming.coordinator import Coordinator
from wattloom.streaming.count_batches import CountBatchIngest
from wattloom.streaming.device_run import DeviceRun, run_devices
from wattloom.streaming.errors import ForecastErrors
from wattloom.streaming.flushes import CoordinatorFlush
from wattloom.streaming.job import StreamConfig, StreamJob
from wattloom.streaming.minutes import (
    MessageRelease,
    MessagesToActuals,
    MinuteForecast,
    ReadingRelease,
)
from wattloom.streaming.serving import LatestSeconds, WindowMeans
from wattloom.streaming.subscriptions import Subscription
from wattloom.streaming.topic_functions import FunctionJob
from wattloom.streaming.traffic import ArrivalRate

STREAM_JOBS = {
    "function": FunctionJob,
    "release_messages": MessageRelease,
    "release_readings": ReadingRelease,
    "messages_to_actuals": MessagesToActuals,
    "coordinator": CoordinatorFlush,
    "coordinator_retrain": Coordinator,
    "minute_forecast": MinuteForecast,
    "device_run": DeviceRun,
    "count_batches": CountBatchIngest,
    "latest_seconds": LatestSeconds,
    "window_means": WindowMeans,
    "forecast_errors": ForecastErrors,
    "arrival_rate": ArrivalRate,
    "documents": DocumentSink,
    "text_files": TextFileSink,
    "distinct_messages": DistinctMessageStore,
    "subscription": Subscription,
}
CSV_LAYOUTS = {layout.name: layout for layout in (DEVICE_CSV, BATCH_CSV, LEGACY_CSV)}

ARGUMENTS = {
    "name": {"help": "a query, as printed by the command 'list'"},
    "data": {"help": "folder of the input tables"},
    "csv": {"help": "CSV files named <device>.csv, or a Parquet table of their lines"},
    "topic": {"help": "folder of the topic"},
    "actuals": {"help": "the actuals table"},
    "forecasts": {"help": "the forecasts table"},
    "models": {"help": "the model store"},
    "output": {"help": "where to write"},
    "config": {"help": "JSON file with 'job', the job's paths, and its 'options'"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are printed"
    },
    "--work": {"help": "folder for checkpoints and state; give the same one to resume"},
    "--set-aside": {"help": "where to list what could not be used"},
    "--devices": {"nargs": "+", "help": "all devices by default"},
    "--layout": {"choices": CSV_LAYOUTS, "default": DEVICE_CSV.name},
    "--bucket": {"choices": BUCKETS, "default": LIVE_BUCKET},
    "--kind": {"choices": MODEL_KINDS, "default": "linear"},
    "--version": {"help": "model version to use in place of the current one"},
    "--empty-first": {
        "action": "store_true",
        "help": "empty the devices' forecasts first",
    },
    "--clock-start-ms": {
        "type": int,
        "help": "stamp creation times from this epoch millisecond",
    },
    "--every-version": {
        "action": "store_true",
        "help": "forecast with each stored version",
    },
    "--epochs": {"type": int, "default": Training().epochs},
    "--learning-rate": {"type": float, "default": Training().learning_rate},
    "--patience": {
        "type": int,
        "help": "stop an LSTM after so many epochs without a gain",
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended: hold nothing back",
    },
    "--schema": {"choices": INPUT_TABLE_SCHEMAS, "default": "sensor_messages"},
    "--follow": {
        "action": "store_true",
        "help": "keep running after the input is caught up",
    },
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    queries = all_queries()
    if args.name not in queries:
        raise SystemExit(f"there is no query {args.name!r}; see the command 'list'")
    _write_or_show(queries[args.name](spark, args.data), args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline on device files to produce actuals, models and forecasts."""
    paths = (args.output, args.work)
    print(
        run_devices(spark, args.csv, args.devices, *paths, args.kind, args.finish).work
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as JSON messages."""
    paths = (args.csv, args.topic, _resolve_quarantine_path(spark, args))
    publishing.publish_csv(
        spark, *paths, CSV_LAYOUTS[args.layout], args.clock_start_ms, args.devices
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and publish each device's initial model from its CSV file."""
    paths = (args.csv, args.models, _resolve_quarantine_path(spark, args))
    model_kind = _build_model_kind(args)
    layout = CSV_LAYOUTS[args.layout]
    training.train_initial(spark, *paths, args.bucket, model_kind, layout, args.devices)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain and publish each sensor's model from its latest actuals."""
    actuals_df = read_table(spark, args.actuals, ACTUALS_SCHEMA, args.devices)
    paths = (args.models, _resolve_quarantine_path(spark, args))
    training.retrain_latest(
        actuals_df, *paths, args.bucket, _build_model_kind(args), args.devices
    )


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast each sensor's next 60 seconds with its stored model and append the results."""
    options = (
        args.version,
        args.empty_first,
        MODEL_KINDS[args.kind],
        args.every_version,
    )
    forecasting.forecast_sensors(
        *_load_forecasting_inputs(spark, args), args.devices, *options
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing forecasts for the minutes in the actuals table."""
    forecasting.backfill_forecasts(
        *_load_forecasting_inputs(spark, args), MODEL_KINDS[args.kind]
    )


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Retrain, forecast and export using two tables in the session's relational database."""
    tables = database_cycle.database_tables(spark, None, args.actuals, args.forecasts)
    database_cycle.run_cycle(*tables, args.output, args.devices, MODEL_KINDS[args.kind])


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the actuals as batch CSV files and print the output directory."""
    print(
        exports.export_actuals(
            read_table(spark, args.actuals, ACTUALS_SCHEMA), args.output
        ).folder()
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming job defined in a configuration file."""
    job = build_stream_job(spark, json.loads(Path(args.config).read_text("utf-8")))
    if args.follow:
        job.start().awaitTermination()
    elif args.finish:
        job.finish()
    else:
        job.run()


def tail(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of each micro-batch of a topic to the console."""
    writer = stream_topic(
        spark, args.topic, INPUT_TABLE_SCHEMAS[args.schema]
    ).writeStream
    writer = writer if args.follow else writer.trigger(availableNow=True)
    console_writer = writer.foreachBatch(
        lambda batch_df, _: batch_df.show(truncate=False)
    )
    console_writer.start(
        checkpointLocation=new_scratch_path(spark, "tail")
    ).awaitTermination()


TRAINING_ARGS = "--kind --epochs --learning-rate --patience"
FORECASTING_ARGS = "actuals models output --bucket --kind --devices --set-aside"
COMMANDS = {
    query: "name data --output",
    run: "csv output --kind --work --devices --finish",
    publish: "csv topic --layout --clock-start-ms --devices --set-aside",
    train: f"csv models --bucket {TRAINING_ARGS} --layout --devices --set-aside",
    retrain: f"actuals models --bucket {TRAINING_ARGS} --devices --set-aside",
    forecast: f"{FORECASTING_ARGS} --version --every-version --empty-first",
    backfill: FORECASTING_ARGS,
    cycle: "actuals forecasts output --kind --devices",
    export: "actuals output",
    stream: "config --follow --finish",
    tail: "topic --schema --follow",
}


def build_stream_job(spark: SparkSession, config: dict) -> StreamJob:
    """Build a streaming job from a dict of 'job' (its name), 'options' and ``StreamConfig`` fields."""
    config = dict(config)
    name = config.pop("job", None)
    options = config.pop("options", {})
    if name not in STREAM_JOBS:
        raise ValueError(f"'job' must be one of {sorted(STREAM_JOBS)}, not {name!r}")
    return STREAM_JOBS[name](spark, StreamConfig(**config), **options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="wattloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])

    args = parser.parse_args(argv)
    if args.command:
        args.command(build_session(), args)
        return
    for name, query_fn in sorted(all_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _build_model_kind(args: Namespace) -> ModelKind:
    if args.kind != "lstm":
        return MODEL_KINDS[args.kind]
    return make_lstm_kind(Training(args.epochs, args.learning_rate, args.patience))


def _load_forecasting_inputs(spark: SparkSession, args: Namespace) -> tuple:
    actuals_df = read_table(spark, args.actuals, ACTUALS_SCHEMA, args.devices)
    models_df = read_table(
        spark, args.models, MODEL_KINDS[args.kind].schema, args.devices
    )
    return (
        actuals_df,
        models_df,
        args.output,
        _resolve_quarantine_path(spark, args),
        args.bucket,
    )


def _resolve_quarantine_path(spark: SparkSession, args: Namespace) -> str:
    path = args.set_aside or new_scratch_path(spark, "set_aside")
    print(f"What cannot be used is listed in {path}")
    return path


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
