"""Ticket volume, sentiment and priority by product and over time. Each report expects one row per ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    grouping_id,
    lit,
    struct,
    unix_date,
    when,
)

from triagekit.functions.text import normalize_key, normalize_label
from triagekit.functions.times import to_calendar_date, week_start
from triagekit.operators.catalog import with_category
from triagekit.operators.rows import top_n_per_key
from triagekit.schemas import PRIORITIES
from triagekit.workspace import materialize


def compute_volume_rollup(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up ticket, HIGH ticket and exact distinct customer counts from issue type (``depth`` 3) to total (0)."""
    dimensions = ["category", "product", "issue_type"]
    return (
        with_category(
            tickets.withColumn("customer", normalize_key("customer_email")), catalog
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            F.count("*").alias("tickets"),
            _count_high_priority(),
            count_distinct("customer").alias("customers"),
        )
        .select("depth", *dimensions, "tickets", "high_tickets", "customers")
    )


def build_sentiment_priority_matrix(tickets: DataFrame) -> DataFrame:
    """Count tickets of each priority by week and sentiment, ignoring case and surrounding spaces in labels."""
    priority_counts = {
        name.lower(): count_if(normalize_label("priority") == name)
        for name in ("CRITICAL", *PRIORITIES)
    }
    total = F.count("*")
    return tickets.groupBy(
        week_start("submitted_at").alias("week_start"),
        normalize_label("sentiment").alias("sentiment"),
    ).agg(
        *(count.alias(name) for name, count in priority_counts.items()),
        (total - sum(priority_counts.values())).alias("other"),
        total.alias("tickets"),
        ((priority_counts["critical"] + priority_counts["high"]) / total).alias(
            "urgent_share"
        ),
    )


def compute_sentiment_trend(tickets: DataFrame) -> DataFrame:
    """Compute each product's daily negative ticket count and rolling 7-day share of negative tickets."""
    negative_score = col("sentiment_score_negative")
    rolling_window = _product_day_window(-6, 0)
    return (
        tickets.filter("product IS NOT NULL")
        .groupBy("product", to_calendar_date("submitted_at").alias("submitted_date"))
        .agg(
            F.count("*").alias("tickets"),
            count_if(col("sentiment") == "NEGATIVE").alias("negative_tickets"),
            avg(when(negative_score.between(0, 1), negative_score)).alias(
                "mean_negative_score"
            ),
        )
        .withColumns(
            {
                "tickets_7d": F.sum("tickets").over(rolling_window),
                "negative_share_7d": F.sum("negative_tickets").over(rolling_window)
                / F.sum("tickets").over(rolling_window),
            }
        )
    )


def top_issues_weekly(tickets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` product and issue pairs by ticket count, with the previous week's count."""
    previous_week_window = (
        Window.partitionBy("product", "issue_type")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_counts = (
        tickets.filter("product IS NOT NULL AND issue_type IS NOT NULL")
        .groupBy(
            week_start("submitted_at").alias("week_start"), "product", "issue_type"
        )
        .agg(F.count("*").alias("tickets"), _count_high_priority())
        .withColumn(
            "previous_tickets",
            coalesce(F.sum("tickets").over(previous_week_window), lit(0)),
        )
    )
    ranked = top_n_per_key(
        weekly_counts,
        ["week_start"],
        [desc("tickets"), "product", "issue_type"],
        top_n,
        "issue_rank",
    )
    return ranked.select(
        "week_start",
        "issue_rank",
        "product",
        "issue_type",
        "tickets",
        "high_tickets",
        "previous_tickets",
    )


def detect_volume_spikes(
    tickets: DataFrame, baseline_days: int = 14, factor: int = 3, min_tickets: int = 5
) -> DataFrame:
    """Find days when a product's volume exceeds ``factor`` times its trailing daily mean, with the top issue type.

    Days too close to the start of the data to have a full baseline are excluded.
    """
    issue_counts = (
        tickets.filter("product IS NOT NULL")
        .groupBy(
            "product",
            to_calendar_date("submitted_at").alias("submitted_date"),
            "issue_type",
        )
        .count()
    )
    top_issue = F.min(
        when(col("issue_type").isNotNull(), struct(-col("count"), "issue_type"))
    )
    daily_counts = materialize(
        issue_counts.groupBy("product", "submitted_date").agg(
            F.sum("count").alias("tickets"),
            top_issue["issue_type"].alias("top_issue_type"),
        ),
        "daily-volume",
    )
    first_eligible_date = daily_counts.select(
        date_add(F.min("submitted_date"), baseline_days)
    ).scalar()
    return (
        daily_counts.withColumn(
            "before",
            coalesce(
                F.sum("tickets").over(_product_day_window(-baseline_days, -1)), lit(0)
            ),
        )
        .filter(
            (col("tickets") >= min_tickets)
            & (col("tickets") * baseline_days > col("before") * factor)
        )
        .filter(col("submitted_date") >= first_eligible_date)
        .select(
            "product",
            "submitted_date",
            "tickets",
            (col("before") / baseline_days).alias("baseline"),
            "top_issue_type",
        )
    )


def _count_high_priority() -> Column:
    return count_if(col("priority") == "HIGH").alias("high_tickets")


def _product_day_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-product range window over calendar days. Expects at most one row per product and day."""
    return (
        Window.partitionBy("product")
        .orderBy(unix_date("submitted_date"))
        .rangeBetween(start_offset, end_offset)
    )
