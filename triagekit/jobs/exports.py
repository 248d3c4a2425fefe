"""Export tickets with ungraded replies."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructField

from triagekit.functions.encoding import to_json_with_nulls
from triagekit.functions.times import format_iso_timestamp
from triagekit.jobs.warehouse import read_warehouse
from triagekit.operators.rows import latest
from triagekit.schemas import DOUBLE, PROCESSED_TICKET, TIMESTAMP_NTZ
from triagekit.sources.exports import ExportSource, export_table, read_grades


def export_ungraded(
    spark: SparkSession, warehouse_path: str, grades_path: str, target_path: str
) -> ExportSource:
    """Overwrite the export at ``target_path`` with one JSON line per ticket that has a reply but no saved grade.

    Uses the latest warehouse row per ticket. NaN and infinite scores are not valid JSON, so they are written as null.
    """
    graded_ids = read_grades(spark, grades_path).select("ticket_id").distinct()
    latest_tickets = latest(
        read_warehouse(spark, warehouse_path), ["ticket_id"], ["processed_at"]
    )
    ungraded_tickets = latest_tickets.filter("response_text IS NOT NULL").join(
        graded_ids, "ticket_id", "left_anti"
    )
    json_line = to_json_with_nulls(
        struct(*(_to_json_value(field).alias(field.name) for field in PROCESSED_TICKET))
    )
    export_table(spark, target_path).replace(
        ungraded_tickets.select(json_line.alias("value"))
    )
    return ExportSource(target_path)


def _to_json_value(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == DOUBLE:
        return when(F.abs(value) < float("inf"), value)
    return format_iso_timestamp(value) if field.dataType == TIMESTAMP_NTZ else value
