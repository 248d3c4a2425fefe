"""SLA deadlines for a specialist to contact the customer, and the backlog of open tickets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_add,
    when,
)

from triagekit.functions.columns import ColumnOrName, translate
from triagekit.functions.times import (
    HOUR,
    add_business_days,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
)


@dataclass(frozen=True)
class ContactWindow:
    """An SLA to make contact within ``earliest`` to ``latest`` clock hours or business days."""

    earliest: int
    latest: int
    business_days: bool

    def __str__(self) -> str:
        return f"{self.earliest}-{self.latest} {'business days' if self.business_days else 'hours'}"


# Contact SLA for each priority.
DEFAULT_POLICY = {
    "HIGH": ContactWindow(2, 4, business_days=False),
    "MEDIUM": ContactWindow(1, 2, business_days=True),
    "NORMAL": ContactWindow(2, 3, business_days=True),
}

Policy = Mapping[str, ContactWindow]


def promised_window(priority: ColumnOrName, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the contact window as worded in replies, or null if the priority is not in the policy."""
    return translate(priority, {name: str(window) for name, window in policy.items()})


def with_deadlines(tickets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``promised_window``, ``contact_from`` and ``contact_by``, relative to ``submitted_at``."""

    def get_policy_value(attribute: str) -> Column:
        return translate(
            "priority",
            {name: getattr(window, attribute) for name, window in policy.items()},
        )

    def compute_deadline(offset: Column) -> Column:
        business_day_deadline = add_business_days("submitted_at", offset)
        return when(get_policy_value("business_days"), business_day_deadline).otherwise(
            add_seconds("submitted_at", offset * HOUR)
        )

    return tickets.withColumns(
        {
            "promised_window": promised_window("priority", policy),
            "contact_from": compute_deadline(get_policy_value("earliest")),
            "contact_by": compute_deadline(get_policy_value("latest")),
        }
    )


def compute_hourly_backlog(
    tickets: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report open tickets, those due within the hour and the oldest submission, per priority and hour boundary.

    A ticket is open from submission until its contact deadline. Tickets open over the same hours are
    pre-aggregated into cohorts, so only the few cohort rows are exploded by hour.
    """

    def last_hour_before(time_col: str) -> Column:
        return time_bucket_index(timestamp_add("MICROSECOND", lit(-1), time_col), HOUR)

    cohorts = (
        with_deadlines(tickets.filter(col("priority").isin(list(policy))), policy)
        .groupBy(
            "priority",
            (last_hour_before("submitted_at") + 1).alias("first_hour"),
            last_hour_before("contact_by").alias("last_hour"),
        )
        .agg(count("*").alias("tickets"), F.min("submitted_at").alias("oldest"))
    )
    hours = when(
        col("first_hour") <= col("last_hour"), sequence("first_hour", "last_hour")
    )
    return (
        cohorts.withColumn("hour", explode(hours))
        .groupBy("priority", time_bucket_start("hour", HOUR).alias("hour_start"))
        .agg(
            F.sum("tickets").alias("open_tickets"),
            F.sum(expr("if(hour = last_hour, tickets, 0)")).alias("due_within_hour"),
            F.min("oldest").alias("oldest_submitted_at"),
        )
    )
