"""The command line: publish, ingest, validate, refresh and query a lakehouse, or run a ready-made job."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ordermart import schemas, session
from ordermart.contract import repair, validation
from ordermart.contract.document import Contract
from ordermart.layers import bronze, gold, serving
from ordermart.layers.incremental_refresh import IncrementalRefresh
from ordermart.layers.lakehouse import Lakehouse
from ordermart.plans.index import JOBS
from ordermart.questions import english
from ordermart.questions.sql_desk import RefusedStatement, SqlDesk
from ordermart.reports import dashboard
from ordermart.sources.merged_table import find_superseded_partitions
from ordermart.sources.parquet import read_table
from ordermart.sources.topic import (
    FolderTopic,
    KafkaTopic,
    encode_events,
    read_json_lines_stream,
)
from ordermart.streaming.ingest import Ingest
from ordermart.streaming.runner import RunOptions


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a Parquet table of order events to the topic."""
    _create_topic(options).publish(
        encode_events(read_table(spark, options.events, schemas.EVENT))
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the topic, or a folder of JSON-lines files, in Bronze."""
    size = {"batch_size": options.batch_size} if options.batch_size else {}
    if options.lines:
        messages = read_json_lines_stream(spark, options.topic, **size)
    else:
        messages = _create_topic(options).stream(spark, **size)
    job = Ingest.under(options.root)
    running = RunOptions(every=options.every)
    if options.gated or options.contract:
        job.run_gated(messages, Contract.load(options.contract), running)
    else:
        job.run(messages, running)


def redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair the dead letters that can be repaired and publish them to the topic again."""
    dead_letters = read_table(
        spark, Ingest.under(options.root).dead_letter_path, schemas.MESSAGE
    )
    _create_topic(options).publish(
        repair.replay_rejected(dead_letters, Contract.load(options.contract)).filter(
            "recovered"
        )
    )


def validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check a Parquet table of messages against the contract and report the errors."""
    messages = read_table(spark, options.messages, schemas.MESSAGE)
    return validation.error_report(
        validation.validate(messages, Contract.load(options.contract), options.formats)
    )


def refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring Silver, Gold and the serving tables up to date with Bronze."""
    lakehouse = Lakehouse.under(options.root, options.database)
    if options.jdbc:
        store = serving.JdbcStore(options.jdbc, database=options.database)
        lakehouse = dataclasses.replace(lakehouse, serving_store=store)
    if options.incremental:
        progress = "refresh-jdbc" if options.jdbc else "refresh"
        IncrementalRefresh(spark, lakehouse, f"{options.root}/{progress}").run()
        return lakehouse.status(spark)
    lakehouse.refresh(spark)
    return lakehouse.row_counts(spark)


def superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of a merged table that no reader needs any more."""
    sys.stdout.write(
        "".join(
            f"{folder}\n" for folder in find_superseded_partitions(spark, options.table)
        )
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy Bronze to a new folder in few large files."""
    return bronze.compact(
        spark,
        Lakehouse.under(options.root).bronze_path,
        options.target,
        options.file_mb << 20,
    )


def status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows of each layer."""
    return Lakehouse.under(options.root).status(spark)


def preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show ten rows each of Bronze, Silver and the fact table, or all columns of one of them."""
    layers = Lakehouse.under(options.root).order_tables(spark)
    if options.layer:
        return dashboard.preview_layers(
            {options.layer: layers[options.layer]}, columns=["*"]
        )
    return dashboard.preview_layers(layers)


def charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute the dashboard's charts from Gold."""
    return dashboard.build_charts(
        gold.read(spark, Lakehouse.under(options.root).gold_root)
    ).orderBy("chart", "position")


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one read-only query over Gold."""
    return SqlDesk(spark, Lakehouse.under(options.root).gold_root).query(options.text)


def ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Have the configured language model answer a plain-English question about Gold."""
    desk = SqlDesk(spark, Lakehouse.under(options.root).gold_root)
    question = spark.sql("SELECT :text AS question", args={"text": options.text})
    answers = english.answer(
        desk,
        question,
        session.new_work_dir(spark, "answers"),
        english.load_configured_model(spark),
    )
    return answers.orderBy("row_order").select("sql_text", "row", "error")


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made job over a folder of raw tables."""
    return JOBS[options.job](spark, options.data_dir)


def _create_topic(options: argparse.Namespace) -> KafkaTopic | FolderTopic:
    return (
        KafkaTopic(options.kafka, options.topic)
        if options.kafka
        else FolderTopic(options.topic)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        handler=None
    )

    def command(
        handler,
        *,
        on_lakehouse: bool = True,
        has_topic: bool = False,
        has_rows: bool = True,
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        if on_lakehouse:
            added.add_argument("root", help="the lakehouse's folder")
        if has_topic:
            added.add_argument(
                "topic", help="a folder or, with --kafka, a topic's name"
            )
            added.add_argument(
                "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
            )
        elif has_rows:
            added.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result to this new Parquet folder",
            )
            added.add_argument(
                "--rows", type=int, default=50, help="rows to show without --output"
            )
        return added

    command(publish, on_lakehouse=False, has_topic=True).add_argument(
        "events", help="the Parquet table to publish"
    )

    added = command(ingest, has_topic=True)
    added.add_argument(
        "--lines", action="store_true", help="the folder holds JSON-lines files"
    )
    added.add_argument(
        "--gated", action="store_true", help="land only events that keep the contract"
    )
    added.add_argument(
        "--contract", metavar="FILE", help="gate with this JSON Schema instead"
    )
    added.add_argument(
        "--batch-size",
        type=int,
        help="most messages (Kafka) or files (folders) per batch",
    )
    added.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every, say, "30 seconds"',
    )

    added = command(redrive, has_topic=True)
    added.add_argument(
        "--contract", metavar="FILE", help="a JSON Schema other than the order event's"
    )

    added = command(validate, on_lakehouse=False)
    added.add_argument("messages", help="the Parquet table to check")
    added.add_argument(
        "--contract", metavar="FILE", help="a JSON Schema other than the order event's"
    )
    added.add_argument(
        "--formats", action="store_true", help="enforce declared date-time formats too"
    )

    added = command(refresh)
    added.add_argument(
        "--database", default="serving", help="the database of the serving tables"
    )
    added.add_argument(
        "--incremental",
        action="store_true",
        help="read only the loads that are new since the last run",
    )
    added.add_argument(
        "--jdbc",
        metavar="URL",
        help="serve from this server instead of Spark's catalog",
    )

    added = command(compact)
    added.add_argument("target", help="the new folder")
    added.add_argument(
        "--file-mb",
        type=int,
        default=bronze.TARGET_FILE_BYTES >> 20,
        help="target size of a file",
    )

    command(status)
    command(preview).add_argument(
        "--layer",
        choices=["bronze", "silver", "gold"],
        help="show this layer in full width",
    )
    command(superseded, on_lakehouse=False, has_rows=False).add_argument(
        "table", help="the merged table's folder"
    )
    command(charts)
    command(sql).add_argument("text", help="the query")
    command(ask).add_argument("text", help="the question")

    added = command(run, on_lakehouse=False)
    added.add_argument(
        "job", choices=JOBS, metavar="job", help="a name listed by `jobs`"
    )
    added.add_argument("data_dir", help="the folder of raw tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    if options.handler is None:
        sys.stdout.write(
            "".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in JOBS.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        result = options.handler(session.start(), options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=200)
    except (
        RefusedStatement,
        FileNotFoundError,
        FileExistsError,
        PySparkException,
    ) as error:
        raise SystemExit(str(error)) from error
