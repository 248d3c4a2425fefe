"""Customer identity resolution and analytics. Tickets have no customer ID, so the email address is the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from triagekit.functions.columns import is_true
from triagekit.functions.sketches import (
    DEFAULT_PRECISION,
    estimate_distinct_count,
    distinct_sketch,
)
from triagekit.functions.text import normalize_key
from triagekit.functions.times import MINUTE, week_start
from triagekit.operators.graphs import connected_components
from triagekit.operators.joins import with_group_totals
from triagekit.operators.records import select_document_columns
from triagekit.operators.rows import get_latest_tickets
from triagekit.operators.sequences import summarize_streaks, sessionize
from triagekit.workspace import materialize

SESSION_GAP_SECONDS = 30 * MINUTE
SESSION_KEY = ("customer", "first_arrived_at", "last_arrived_at")


def find_at_risk_customers(tickets: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find customers with at least ``min_streak`` consecutive NEGATIVE tickets, with their longest and current streak."""
    is_negative = is_true(col("sentiment") == "NEGATIVE").alias("negative")
    sentiments = get_latest_tickets(
        tickets, "submitted_at", _customer_key(), is_negative
    ).filter("customer IS NOT NULL")
    summary = summarize_streaks(
        sentiments, "customer", "submitted_at", "negative", ["ticket_id"]
    )
    return summary.withColumnRenamed("rows", "tickets").filter(
        col("longest_streak") >= min_streak
    )


def resolve_identities(documents: DataFrame) -> DataFrame:
    """Group email addresses that are transitively linked by a shared name and company.

    The minimum address for each name and company acts as its hub, which avoids generating all address
    pairs. Only hubs that share an address take part in the connected components search.
    """
    fields = ["email", "full_name", "company"]
    contacts = (
        select_document_columns(documents, "execution_id", *fields)
        .withColumns({name: normalize_key(name) for name in fields})
        .filter("email IS NOT NULL")
        .groupBy(
            "email",
            expr(
                "if(full_name IS NULL OR company IS NULL, array(email), array(full_name, company)) AS identity"
            ),
        )
        .agg(count_distinct("execution_id").alias("documents"))
    )
    contacts = materialize(
        with_group_totals(contacts, ["identity"], "email", hub=(F.min, "email")),
        "contacts",
    )
    edges = with_group_totals(
        contacts, ["email"], "hub", other=(F.min, "hub")
    ).selectExpr("hub AS node", "other")
    addresses = (
        contacts.groupBy("email")
        .agg(F.sum("documents").alias("documents"), F.min("hub").alias("node"))
        .join(connected_components(edges), "node", "left")
        .withColumn("group_email", coalesce("component", "node"))
    )
    return with_group_totals(
        addresses,
        ["group_email"],
        "email",
        group_addresses=(F.sum, lit(1)),
        group_documents=(F.sum, "documents"),
    ).select("email", "group_email", "group_addresses", "group_documents")


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a customer's partial sessions into one row per session and ``product``, summing ``records``.

    An input row can be a single record or a previous output row, so sessions can be built incrementally.
    """
    sessionized = sessionize(partial_sessions, *SESSION_KEY, gap_seconds)
    return sessionized.groupBy(*SESSION_KEY, "product").agg(
        F.sum("records").alias("records")
    )


def aggregate_sessions(product_sessions: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_sessions` to one row per session."""
    return product_sessions.groupBy(*SESSION_KEY).agg(
        F.sum("records").alias("records"), count("product").alias("products")
    )


def estimate_affected_customers(
    tickets: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate distinct customers per product and week; a null denotes all products or all weeks.

    One HyperLogLog sketch is built per product and week, then merged for the subtotals and grand total.
    """
    sketches = (
        tickets.select(
            "product", week_start("submitted_at").alias("week_start"), _customer_key()
        )
        .filter("product IS NOT NULL AND customer IS NOT NULL")
        .groupBy("product", "week_start")
        .agg(distinct_sketch("customer", precision).alias("sketch"))
    )
    merged = sketches.cube("product", "week_start").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return merged.select(
        "product", "week_start", estimate_distinct_count("sketch").alias("customers")
    )


def find_heavy_hitters(tickets: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find customers that account for at least ``min_share`` of the rows with a non-null customer.

    A frequent-items summary with ``2 / min_share`` counters has no false negatives. A second pass
    counts only those candidates, which avoids shuffling the full set of customers.
    """
    customers = tickets.select(_customer_key()).filter("customer IS NOT NULL")
    candidates = customers.freqItems(["customer"], min_share / 2).select(
        explode("customer_freqItems").alias("candidate")
    )
    counts = (
        customers.join(
            broadcast(candidates), col("customer") == col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
    )
    return (
        counts.agg(
            collect_list(struct("candidate", "count")).alias("counts"),
            F.sum("count").alias("total_rows"),
        )
        .select(inline("counts").alias("customer", "estimated_rows"), "total_rows")
        .filter(
            col("customer").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_share)
        )
    )


def _customer_key() -> Column:
    return normalize_key("customer_email").alias("customer")
