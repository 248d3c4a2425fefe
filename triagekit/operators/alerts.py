"""Alerts for HIGH tickets: creation, fan-out to recipients and throttling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from triagekit.functions.text import normalize_label, strip
from triagekit.functions.tickets import ALERT_SUBJECT, alert_message
from triagekit.functions.times import MINUTE, add_seconds, time_bucket_index
from triagekit.operators.graphs import find_reachable_nodes
from triagekit.operators.joins import fits_broadcast, lookup_join
from triagekit.operators.records import select_document_columns
from triagekit.operators.sequences import with_next_event
from triagekit.workspace import materialize

ALERT_LEVELS = ("HIGH",)
URGENT_LEVELS = ("HIGH", "CRITICAL")
COOLDOWN_SECONDS = 30 * MINUTE


def filter_high_priority(
    tickets: DataFrame, levels: Sequence[str] = ALERT_LEVELS
) -> DataFrame:
    """Return the tickets whose ``priority`` exactly matches one of ``levels``."""
    return tickets.filter(col("priority").isin(list(levels)))


def build_ticket_alerts(
    tickets: DataFrame, levels: Sequence[str] = ALERT_LEVELS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one notification per high-priority row of flattened tickets, with a deterministic ``alert_id``."""
    return filter_high_priority(tickets, levels).select(
        concat(lit("ticket/"), col("execution_id").cast("string")).alias("alert_id"),
        lit("ticket").alias("kind"),
        "execution_id",
        "ticket_id",
        lit(None).cast("string").alias("workflow"),
        col("processed_at").alias("raised_at"),
        lit(ALERT_SUBJECT).alias("subject"),
        alert_message("ticket_id", "submitted_at", "priority_reasoning").alias(
            "message"
        ),
        *keep,
    )


def build_document_alerts(
    documents: DataFrame, levels: Sequence[str] = ALERT_LEVELS
) -> DataFrame:
    """Apply :func:`build_ticket_alerts` to workflow documents."""
    columns = (
        "execution_id",
        "processed_at",
        "ticket_id",
        "submitted_at",
        "priority",
        "priority_reasoning",
    )
    return build_ticket_alerts(select_document_columns(documents, *columns), levels)


def subscribers(mailing_lists: DataFrame) -> DataFrame:
    """Split the comma-separated ``emails`` into trimmed, deduplicated ``recipient`` rows."""
    entries = mailing_lists.select(explode(split("emails", ",")).alias("entry"))
    return (
        entries.select(strip("entry").alias("recipient"))
        .filter("recipient != ''")
        .distinct()
    )


def fan_out(
    alerts: DataFrame, recipients: DataFrame, page_size: int = 10_000
) -> DataFrame:
    """Return one row per alert and recipient.

    If the recipients are small enough to broadcast, tasks receive them as a single array and the alerts
    are not shuffled. Otherwise they are hashed into pages, and each alert is joined with each page.
    """
    if fits_broadcast(recipients):
        return alerts.withColumn(
            "recipient", explode(recipients.agg(collect_list("recipient")).scalar())
        )
    num_pages = 1 + recipients.count() // page_size
    page = pmod(F.hash("recipient"), lit(num_pages)).alias("_page")
    pages = recipients.groupBy(page).agg(collect_list("recipient").alias("recipient"))
    replicated_alerts = alerts.withColumn(
        "_page", explode(sequence(lit(0), lit(num_pages - 1)))
    )
    return (
        lookup_join(replicated_alerts, pages, ["_page"], "inner")
        .withColumn("recipient", explode("recipient"))
        .drop("_page")
    )


def find_missed_urgent_tickets(
    documents: DataFrame, levels: Sequence[str] = ALERT_LEVELS
) -> DataFrame:
    """Find tickets whose normalized priority was urgent but whose raw priority never triggered an alert."""
    report_cols = ["execution_id", "processed_at", "priority", "customer_email"]
    return (
        select_document_columns(documents, "ticket_id", *report_cols)
        .filter(
            col("ticket_id").isNotNull()
            & normalize_label("priority").isin(*URGENT_LEVELS)
        )
        .distinct()
        .groupBy("ticket_id")
        .agg(
            count("*").alias("urgent_documents"),
            bool_or(col("priority").isin(*levels)).alias("alerted"),
            min_by(struct(*report_cols), struct("processed_at", "execution_id")).alias(
                "first"
            ),
        )
        .filter("NOT alerted")
        .select("ticket_id", "urgent_documents", "first.*")
    )


def product_group_key() -> Column:
    """Wrap ``product`` in an array to form a null-safe join key named ``group``."""
    return array("product").alias("group")


def throttle(
    alerts: DataFrame,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    fold_limit: int = 200_000,
) -> DataFrame:
    """Keep each product's first alert, then only those raised once the last sent alert's cooldown has elapsed.

    Takes and returns ``execution_id``, ``product``, ``ticket_id`` and ``processed_at``, and adds
    ``held_back``, the number of alerts each one suppressed. Every decision depends on the previous one.
    Products with at most ``fold_limit`` distinct alert timestamps use a single fold over an array;
    hot keys above that limit use distributed pointer jumping, which gives the same result.
    """
    alert_times = materialize(
        alerts.groupBy(product_group_key(), "processed_at").agg(
            count("*").alias("alerts"),
            F.min(struct("execution_id", "ticket_id")).alias("first"),
        ),
        "alert-times",
    )
    hot_keys = alert_times.groupBy("group").agg(
        count("*").alias("times"), F.min("processed_at").alias("opening")
    )
    hot_keys = hot_keys.filter(col("times") > fold_limit)
    if hot_keys.isEmpty():
        sent_alerts = _throttle_by_fold(alert_times, cooldown_seconds)
    else:
        hot_keys = materialize(hot_keys, "busy-products")
        sent_alerts = _throttle_by_fold(
            lookup_join(alert_times, hot_keys, ["group"], "left_anti"), cooldown_seconds
        ).unionByName(
            _throttle_by_pointer_jumping(
                lookup_join(alert_times, hot_keys, ["group"], "inner"), cooldown_seconds
            )
        )
    return _count_suppressed(
        alert_times, materialize(sent_alerts, "sent-alerts"), cooldown_seconds
    )


def _count_suppressed(
    alert_times: DataFrame, sent_alerts: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Count the alerts suppressed during each sent alert's cooldown, which spans at most two time buckets."""
    slot = time_bucket_index("sent_at", cooldown_seconds)
    cooldowns = sent_alerts.withColumn(
        "quiet_until", add_seconds("sent_at", cooldown_seconds)
    )
    cooldowns = cooldowns.withColumn("slot", explode(array(slot, slot + 1)))
    bucketed_times = alert_times.withColumn(
        "slot", time_bucket_index("processed_at", cooldown_seconds)
    )
    return (
        lookup_join(bucketed_times, cooldowns, ["group", "slot"], "inner")
        .filter("sent_at <= processed_at AND processed_at < quiet_until")
        .groupBy(col("group")[0].alias("product"), "sent_at")
        .agg(
            min_by("first", "processed_at").alias("first"),
            (F.sum("alerts") - 1).alias("held_back"),
        )
        .selectExpr(
            "first.execution_id",
            "product",
            "first.ticket_id",
            "sent_at AS processed_at",
            "held_back",
        )
    )


def _throttle_by_fold(alert_times: DataFrame, cooldown_seconds: int) -> DataFrame:
    def append_if_cooldown_elapsed(acc: Column, timestamp: Column) -> Column:
        cooldown_elapsed = timestamp >= add_seconds(
            element_at(acc, -1), cooldown_seconds
        )
        return when(cooldown_elapsed, concat(acc, array(timestamp))).otherwise(acc)

    timelines = alert_times.groupBy("group").agg(
        sort_array(collect_list("processed_at")).alias("times")
    )
    sent_times = aggregate("times", F.slice("times", 1, 1), append_if_cooldown_elapsed)
    return timelines.select("group", explode(sent_times).alias("sent_at"))


def _throttle_by_pointer_jumping(
    alert_times: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Link each alert time to the next one outside its cooldown and return those reachable from the group's first."""
    cooldown_end = add_seconds("processed_at", cooldown_seconds)
    probes = alert_times.select(
        "group", "processed_at", "opening", cooldown_end.alias("time")
    )
    events = alert_times.selectExpr("group", "processed_at AS time")
    edges = with_next_event(
        probes, events, "group", "time", "following", inclusive=True
    ).selectExpr(
        "struct(group, processed_at AS sent_at) AS node",
        "if(following IS NULL, NULL, struct(group, following AS sent_at)) AS next",
        "processed_at = opening AS reached",
    )
    return find_reachable_nodes(edges).select("node.*")
