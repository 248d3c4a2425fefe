"""Archive audits: data quality per load window, schema drift and reconciliation with the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, VariantType

from triagekit.functions.columns import matching_names_csv
from triagekit.functions.encoding import json_type, parse_json_object
from triagekit.functions.times import (
    HOUR,
    to_calendar_date,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from triagekit.operators.quality import all_not_null
from triagekit.operators.records import cast_to_schema, parse_tickets
from triagekit.operators.rows import latest, repartition_small_input, top_n_per_key
from triagekit.operators.sequences import explode_slots
from triagekit.schemas import CURRENT_TICKET, PROCESSED_TICKET, REQUIRED_COLUMNS, STRING

LOAD_INTERVAL_SECONDS = 2 * HOUR


def with_load_window(
    files: DataFrame, interval_seconds: int = LOAD_INTERVAL_SECONDS
) -> DataFrame:
    """Add ``window_start``, the start of the load interval in which each file was written."""
    return files.withColumn("window_start", floor_time("modified_at", interval_seconds))


def compute_window_quality(tickets: DataFrame) -> DataFrame:
    """Compute the metrics used by the null policies for each ``window_start`` of parsed tickets, in one pass.

    ``lenient_rows`` have both required fields before casting and ``complete_rows`` have all 19 fields after
    it. ``null_counts`` maps each column to its null count after casting, and ``null_cells`` is their total.
    """
    columns = PROCESSED_TICKET.names
    typed_df = cast_to_schema(
        tickets.withColumn("lenient", all_not_null(REQUIRED_COLUMNS))
    )
    null_counts = expr(
        "map({})".format(
            ", ".join(f"'{name}', count(*) - count({name})" for name in columns)
        )
    )
    return (
        typed_df.groupBy("window_start")
        .agg(
            count("*").alias("files"),
            count_if(~col("readable")).alias("unreadable"),
            count_if("lenient").alias("lenient_rows"),
            count_if(all_not_null(columns)).alias("complete_rows"),
            null_counts.alias("null_counts"),
        )
        .withColumn(
            "null_cells",
            expr(
                "aggregate(map_values(null_counts), 0L, (total, nulls) -> total + nulls)"
            ),
        )
    )


def audit_load_windows(
    files: DataFrame, interval_seconds: int = LOAD_INTERVAL_SECONDS
) -> DataFrame:
    """Report the outcome of a strict load for every window from the first file to the last, including empty ones."""
    slot = time_bucket_index("modified_at", interval_seconds)
    slot_range = files.agg(F.min(slot).alias("first"), F.max(slot).alias("last"))
    slots = explode_slots(slot_range, "first", "last", "slot")
    windows = slots.select(
        time_bucket_start("slot", interval_seconds).alias("window_start")
    )
    count_cols = ["files", "unreadable", "lenient_rows", "null_cells", "complete_rows"]
    outcome = (
        when(col("files") == 0, "empty")
        .when(col("null_cells") > 0, "rejected")
        .otherwise("loaded")
    )
    tickets = parse_tickets(
        with_load_window(repartition_small_input(files), interval_seconds)
    )
    return (
        windows.join(compute_window_quality(tickets), "window_start", "left")
        .select("window_start", *count_cols)
        .fillna(0, count_cols)
        .withColumn("outcome", outcome)
        .withColumn("rows_written", expr("if(outcome = 'loaded', files, 0)"))
    )


def list_source_files(files: DataFrame, limit: int = 10) -> DataFrame:
    """List the first ``limit`` files by name for each ``window_start``, with a count of the remaining files."""
    totals = files.groupBy("window_start").agg(count("*").alias("files"))
    first_files = top_n_per_key(
        files.select("window_start", "object_key"),
        ["window_start"],
        ["object_key"],
        limit,
        "file_rank",
    )
    remaining_count = greatest(col("files") - limit, lit(0)).alias("more_files")
    return first_files.join(totals, "window_start").select(
        "window_start", "file_rank", "object_key", "files", remaining_count
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report the archive's top-level keys and JSON types per day, and whether each key is in the warehouse schema."""
    entries = map_entries(parse_json_object("body", MapType(STRING, VariantType())))
    fields = transform(
        entries,
        lambda entry: struct(
            entry.key.alias("field_name"), json_type(entry.value).alias("json_type")
        ),
    )
    return (
        files.select("modified_at", inline(array_distinct(fields)))
        .groupBy(
            to_calendar_date("modified_at").alias("modified_date"),
            "field_name",
            "json_type",
        )
        .agg(
            count("*").alias("files"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(PROCESSED_TICKET.names))
    )


def reconcile(current_tickets: DataFrame, files: DataFrame) -> DataFrame:
    """Return tickets that differ between the keyed table and their latest archive file, or exist in only one.

    Long text columns are compared by SHA-256 digest to avoid shuffling the full text from either store.
    """
    compare_cols = [
        field.name
        for field in CURRENT_TICKET
        if field.dataType == STRING and field.name != "ticket_id"
    ]
    long_text_cols = ("description", "response_text", "priority_reasoning")
    values = struct(
        *(
            (
                expr(f"unhex(sha2({name}, 256)) AS {name}")
                if name in long_text_cols
                else name
            )
            for name in compare_cols
        )
    )
    archived = (
        parse_tickets(files)
        .filter("ticket_id IS NOT NULL")
        .withColumn("customer_name", coalesce("customer_full_name", "customer_name"))
        .select("ticket_id", "modified_at", "object_key", values.alias("archived"))
    )
    mismatched_cols = matching_names_csv(
        {name: expr(f"NOT (item.{name} <=> archived.{name})") for name in compare_cols}
    )
    finding = (
        when(col("archived").isNull(), "only_current")
        .when(col("item").isNull(), "only_archive")
        .when(col("item") != col("archived"), "differs")
    )
    return (
        current_tickets.select("ticket_id", values.alias("item"))
        .join(
            latest(archived, ["ticket_id"], ["modified_at", "object_key"]),
            "ticket_id",
            "full",
        )
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .withColumn("differing", when(col("finding") == "differs", mismatched_cols))
        .select("ticket_id", "finding", "object_key", "differing")
    )
