"""Data quality queries for the archive and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators import audits, quality
from triagekit.operators.records import parse_tickets, parse_typed_tickets
from triagekit.operators.rows import repartition_small_input
from triagekit.sources.datasets import get_packed_archive_source, read_table


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files, rows accepted under each null policy and outcome of each two-hour load window."""
    return audits.audit_load_windows(get_packed_archive_source(data_dir).read(spark))


def load_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first ten source files of each two-hour load window and count the remaining files."""
    return audits.list_source_files(
        audits.with_load_window(get_packed_archive_source(data_dir).read(spark))
    )


def archive_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and cast failures per load and column, to explain why a batch fails the null check."""
    tickets = parse_tickets(audits.with_load_window(_files(spark, data_dir)))
    return quality.profile_nulls(tickets, by=["window_start"]).withColumnRenamed(
        "rows", "files"
    )


def archive_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that would violate the warehouse's NOT NULL and length constraints."""
    return quality.find_constraint_violations(
        parse_typed_tickets(_files(spark, data_dir)).filter("readable"), ["object_key"]
    )


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's fields and JSON types by day, to detect schema drift before it breaks the load."""
    return audits.detect_schema_drift(_files(spark, data_dir))


def duplicate_ticket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket IDs that violate the warehouse's unenforced primary key, and report the cause."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "processed_tickets"))


def warehouse_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows with a malformed id, an unknown label, impossible scores or times out of order."""
    return quality.find_invalid_values(read_table(spark, data_dir, "processed_tickets"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(get_packed_archive_source(data_dir).read(spark))
