"""Support desk input tables, stored as ``<table>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit import schemas
from triagekit.sources.archive import ArchiveSource
from triagekit.sources.exports import ExportSource
from triagekit.sources.streams import StreamSource

TABLES = {
    "ticket_stream": schemas.STREAM_RECORD,
    "model_calls": schemas.MODEL_CALL,
    "workflow_documents": schemas.WORKFLOW_DOCUMENT,
    "workflow_runs": schemas.WORKFLOW_RUN,
    "current_tickets": schemas.CURRENT_TICKET,
    "archive_files": schemas.ARCHIVE_FILE,
    "processed_tickets": schemas.PROCESSED_TICKET,
    "export_lines": schemas.EXPORT_LINE,
    "reply_grades": schemas.REPLY_GRADE,
    "issue_catalog": schemas.ISSUE_SCENARIO,
    "product_terms": schemas.PRODUCT_TERM,
    "subscriber_lists": schemas.SUBSCRIBER_LIST,
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def get_table_stream_source(data_dir: str, name: str) -> StreamSource:
    """Return a streaming source that reads a table from the beginning."""
    return StreamSource(table_location(data_dir, name))


def get_packed_archive_source(data_dir: str) -> ArchiveSource:
    """Return a source for the ticket files in the ``archive_files`` table."""
    return ArchiveSource(table_location(data_dir, "archive_files"), "packed")


def get_packed_export_source(data_dir: str) -> ExportSource:
    """Return a source for the JSON Lines files in the ``export_lines`` table."""
    return ExportSource(table_location(data_dir, "export_lines"), packed=True)
