"""Traffic metrics for stream submissions. Inputs must contain each stream record at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from triagekit.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    parse_iso,
)
from triagekit.operators.catalog import with_category

LAG_CLASSES = ("no_time", "ahead", "on_time", "late", "very_late")

SURGE_WINDOW_SECONDS = HOUR
SURGE_SLIDE_SECONDS = 15 * MINUTE
MIN_SURGE_RECORDS = 3


def with_wording(submissions: DataFrame) -> DataFrame:
    """Add ``wording``, a SHA-256 hash for comparing descriptions without rereading the full text."""
    return submissions.withColumn("wording", unhex(sha2("description", 256)))


def deduplicate_submissions(submissions: DataFrame, *columns: str) -> DataFrame:
    """Return ``sequence_no`` and ``columns`` from each ticket's first record, with a count of ``resends``.

    ``changed_resends`` counts those whose ``wording`` hash differs from the first; see :func:`with_wording`.
    """
    record = struct("sequence_no", *columns)
    first_per_hash = submissions.groupBy("ticket_id", "wording").agg(
        count("*").alias("records"), min_by(record, "sequence_no").alias("kept")
    )
    return (
        first_per_hash.groupBy("ticket_id")
        .agg(
            F.sum("records").alias("records"),
            min_by(struct("kept", "records"), "kept.sequence_no").alias("first"),
        )
        .selectExpr(
            "ticket_id",
            "first.kept.*",
            "records - 1 AS resends",
            "records - first.records AS changed_resends",
        )
    )


def compute_arrival_lag(submissions: DataFrame) -> DataFrame:
    """Return record counts by lag class and the maximum lag (arrival minus event time) per arrival hour."""
    lag = col("lag_us")
    lag_class = (
        when(lag.isNull(), "no_time")
        .when(lag < 0, "ahead")
        .when(lag <= MINUTE * MICROS_PER_SECOND, "on_time")
        .when(lag <= HOUR * MICROS_PER_SECOND, "late")
        .otherwise("very_late")
    )
    return (
        submissions.withColumn(
            "lag_us", micros_between(parse_iso("submitted_at"), "arrived_at")
        )
        .groupBy(floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            *(count_if(lag_class == name).alias(name) for name in LAG_CLASSES),
            F.max(lag).alias("max_lag_us"),
        )
    )


def detect_product_surges(
    submissions: DataFrame, catalog: DataFrame, min_records: int = MIN_SURGE_RECORDS
) -> DataFrame:
    """Return the one-hour sliding windows in which a product has at least ``min_records`` records."""
    window = F.window(
        "arrived_at",
        f"{SURGE_WINDOW_SECONDS} seconds",
        f"{SURGE_SLIDE_SECONDS} seconds",
    )
    surges = (
        submissions.filter("product IS NOT NULL")
        .groupBy("product", window)
        .agg(count("*").alias("records"), count_distinct("ticket_id").alias("tickets"))
        .filter(col("records") >= min_records)
    )
    return with_category(surges, catalog).selectExpr(
        "product", "window.start AS window_start", "category", "records", "tickets"
    )
