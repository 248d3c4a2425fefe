"""Run the support desk's jobs and queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triagekit.inference.calls import CallSettings
from triagekit.inference.hosted import SETTINGS_PREFIX, configured_endpoint
from triagekit.inference.model import Model
from triagekit.inference.tasks import enrich_with_model
from triagekit.jobs.events import publish_tickets
from triagekit.jobs.exports import export_ungraded
from triagekit.jobs.grading import (
    grade_export_by_rules,
    grade_export_with_model,
    summarize_saved_grades,
)
from triagekit.jobs.warehouse import (
    compact_archive,
    open_keyed_warehouse,
    merge_archive,
    read_warehouse,
)
from triagekit.learning.triage import enrich_by_learned_models, train_triage_models
from triagekit.operators.alarms import DEFAULT_ALARM, AlarmSetting
from triagekit.operators.triage import enrich_by_rules
from triagekit.plans.registry import QUERIES
from triagekit.schemas import (
    ISSUE_SCENARIO,
    LEGACY_TICKET,
    PROCESSED_TICKET,
    PRODUCT_TERM,
    SUBSCRIBER_LIST,
)
from triagekit.session import build_session
from triagekit.sources.archive import LAYOUTS, ArchiveSource
from triagekit.sources.exports import ExportSource
from triagekit.sources.streams import StreamSource
from triagekit.sources.tables import AppendTable
from triagekit.sources.warehouse import CatalogTable, JdbcTable
from triagekit.streaming.bookmark import process_new_files
from triagekit.streaming.intake import Enricher, land_raw_records, run_intake
from triagekit.streaming.load import NullPolicy, load_warehouse
from triagekit.streaming.monitors import watch_failures
from triagekit.streaming.notifications import deliver_notifications


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("triagekit").setLevel(logging.INFO)
    options.run(build_session(options.master, dict(options.conf)), options)


def _run_intake(spark: SparkSession, options: Namespace) -> None:
    """Triage a ticket stream and write to the keyed table, archive and alerts."""
    run_intake(
        spark,
        _build_source(options),
        options.target,
        options.state,
        _build_enricher(spark, options),
        options.every,
    )


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train sentiment and priority models on warehouse data for use by intake."""
    train_triage_models(
        read_warehouse(spark, options.source),
        options.sentiment_model,
        options.priority_model,
    )


def _run_notify(spark: SparkSession, options: Namespace) -> None:
    """Stream alerts and alarms into one outbox and fan them out to all subscribers."""
    sources = StreamSource(options.documents), StreamSource(options.runs)
    subscriber_lists_df = spark.read.schema(SUBSCRIBER_LIST).parquet(
        options.subscribers
    )
    deliver_notifications(
        spark,
        *sources,
        subscriber_lists_df,
        options.target,
        options.state,
        options.every,
    )


def _run_land(spark: SparkSession, options: Namespace) -> None:
    """Write each raw stream record once, partitioned by arrival date."""
    land_raw_records(
        spark, _build_source(options), options.target, options.state, options.every
    )


def _run_alarm(spark: SparkSession, options: Namespace) -> None:
    """Monitor execution outcomes and notify when a workflow starts failing."""
    setting = AlarmSetting(options.threshold, options.periods, options.period_seconds)
    watch_failures(
        spark,
        _build_source(options),
        options.target,
        options.state,
        setting,
        options.every,
    )


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Load new archive files into the warehouse."""
    policy = NullPolicy(options.policy)
    schema = LEGACY_TICKET if policy is NullPolicy.LEGACY else PROCESSED_TICKET
    if options.target.startswith("jdbc:"):
        target = JdbcTable(
            spark,
            {"url": options.target, "dbtable": options.table, **dict(options.option)},
            schema,
        )
    elif options.table:
        target = CatalogTable(spark, options.table, options.target, schema)
    else:
        target = AppendTable(spark, options.target, schema)
    archive = ArchiveSource(options.source, options.layout)
    load_warehouse(
        spark,
        archive,
        target,
        options.state,
        policy,
        options.every,
        final=options.final,
    )


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Incrementally compact small archive files into one typed table."""

    def compact_batch(files_df: DataFrame, _batch_id: str) -> None:
        compact_archive(files_df, options.target, f"{options.state}/quarantine")

    process_new_files(
        spark,
        ArchiveSource(options.source, options.layout),
        options.state,
        compact_batch,
        options.every,
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge new archive files into a warehouse with one row per ticket."""
    warehouse = open_keyed_warehouse(spark, options.target)

    def merge_batch(files_df: DataFrame, _batch_id: str) -> None:
        merge_archive(files_df, warehouse, f"{options.state}/quarantine")

    process_new_files(
        spark,
        ArchiveSource(options.source, options.layout),
        options.state,
        merge_batch,
        options.every,
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a table of tickets to a file stream."""
    publish_tickets(spark, options.source, options.target)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export warehouse tickets with ungraded replies as JSON Lines."""
    export_ungraded(spark, options.source, options.grades, options.target)


def _run_grade(spark: SparkSession, options: Namespace) -> None:
    """Grade the replies in JSON Lines exports and save the grades."""
    export = ExportSource(options.source)
    if options.terms:
        terms_df = spark.read.schema(PRODUCT_TERM).parquet(options.terms)
        grade_export_by_rules(
            spark, export, terms_df, options.target, options.fail_on_bad
        )
    else:
        model, settings = _build_hosted_model(spark, "grade", instead_of="--terms")
        grade_export_with_model(
            spark, export, model, options.target, settings, options.fail_on_bad
        )


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Print the pass rates of saved grades."""
    summarize_saved_grades(spark, options.source).show(truncate=False)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_source(options: Namespace) -> StreamSource:
    return StreamSource(
        options.source,
        options.format,
        options.start,
        options.batch_limit,
        dict(options.option),
    )


def _build_enricher(spark: SparkSession, options: Namespace) -> Enricher:
    model_paths = {
        "sentiment_model": options.sentiment_model,
        "priority_model": options.priority_model,
    }
    if any(model_paths.values()) and not (
        options.catalog and all(model_paths.values())
    ):
        raise SystemExit(
            "learned models need --sentiment-model, --priority-model and --catalog together"
        )
    if options.catalog:
        enrich = (
            partial(enrich_by_learned_models, **model_paths)
            if all(model_paths.values())
            else enrich_by_rules
        )
        return partial(
            enrich, catalog=spark.read.schema(ISSUE_SCENARIO).parquet(options.catalog)
        )
    model, settings = _build_hosted_model(spark, "reply", instead_of="--catalog")
    sentiment_model = model if options.hosted_sentiment else None
    return partial(
        enrich_with_model,
        model=model,
        settings=settings,
        sentiment_model=sentiment_model,
    )


def _build_hosted_model(
    spark: SparkSession, task: str, instead_of: str
) -> tuple[Model, CallSettings]:
    endpoint = configured_endpoint(spark)
    if endpoint is None:
        raise SystemExit(
            f"give {instead_of} to work by rule, or name a model in {SETTINGS_PREFIX}.url"
        )
    return endpoint.as_model(), endpoint.settings(task)


def _add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="triagekit", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "state" in path_args:
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '2 hours'"
            )
        return subparser

    def add_stream_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_command(name, handler, "source", "target", "state")
        subparser.add_argument(
            "--format", default="parquet", help="a file format, or kafka"
        )
        subparser.add_argument(
            "--start", choices=("earliest", "latest"), default="earliest"
        )
        subparser.add_argument(
            "--batch-limit", type=int, help="the most files or Kafka records per batch"
        )
        _add_key_value_argument(subparser, "--option", "a reader option")
        return subparser

    def add_archive_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_command(name, handler, "source", "target", "state")
        subparser.add_argument("--layout", choices=LAYOUTS, default="documents")
        return subparser

    intake_parser = add_stream_command("intake", _run_intake)
    enrichment_group = intake_parser.add_mutually_exclusive_group()
    enrichment_group.add_argument(
        "--catalog",
        help="the scenario catalog; without it, the session's hosted model replies",
    )
    enrichment_group.add_argument(
        "--hosted-sentiment",
        action="store_true",
        help="the hosted model scores sentiment as well",
    )
    intake_parser.add_argument(
        "--sentiment-model", help="a sentiment model that the train command saved"
    )
    intake_parser.add_argument(
        "--priority-model", help="a priority model that the train command saved"
    )

    add_command("train", _run_train, "source", "sentiment_model", "priority_model")
    add_command(
        "notify", _run_notify, "documents", "runs", "subscribers", "target", "state"
    )

    add_stream_command("land", _run_land)

    alarm_parser = add_stream_command("alarm", _run_alarm)
    alarm_parser.add_argument("--threshold", type=int, default=DEFAULT_ALARM.threshold)
    alarm_parser.add_argument("--periods", type=int, default=DEFAULT_ALARM.periods)
    alarm_parser.add_argument(
        "--period-seconds", type=int, default=DEFAULT_ALARM.period_seconds
    )

    load_parser = add_archive_command("load", _run_load)
    load_parser.add_argument(
        "--policy",
        choices=[policy.value for policy in NullPolicy],
        default=NullPolicy.STRICT.value,
    )
    load_parser.add_argument(
        "--final",
        action="store_true",
        help="no more files will come, so judge open windows too",
    )
    load_parser.add_argument(
        "--table",
        help="the table of a target that is a JDBC URL, or a catalog name for a folder",
    )
    _add_key_value_argument(load_parser, "--option", "a JDBC option")

    add_archive_command("compact", _run_compact)
    add_archive_command("merge", _merge)

    add_command("publish", _publish, "source", "target")

    add_command("export", _run_export, "source", "grades", "target")

    grade_parser = add_command("grade", _run_grade, "source", "target")
    grade_parser.add_argument(
        "--terms", help="the glossary; without it, the session's hosted model grades"
    )
    grade_parser.add_argument(
        "--fail-on-bad",
        action="store_true",
        help="stop at a line that is no JSON object",
    )

    add_command("report", _run_report, "source")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    query_parser.add_argument("data")
    query_parser.add_argument(
        "--output",
        help="write the whole result here as Parquet, instead of showing a few rows",
    )
    return parser
