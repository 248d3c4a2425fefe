"""Ticket processing costs."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, create_map, explode, lit

# Dollars per 100 processed tickets, by service component.
DEFAULT_RATE_CARD = {
    "functions": "0.008",
    "language_model": "0.310",
    "stream": "0.012",
    "workflow": "0.025",
    "keyed_store": "0.002",
    "object_store": "0.001",
    "monitoring": "0.003",
}


def cost_breakdown(
    tickets: DataFrame,
    rate_card: Mapping[str, str | float | Decimal] = DEFAULT_RATE_CARD,
    group_col: str = "product",
) -> DataFrame:
    """Compute the processing cost per group and component, in exact micro-dollars and as a formatted label."""
    unit_rate_literals = (
        lit(item)
        for name, rate in rate_card.items()
        for item in (name, Decimal(str(rate)) / 100)
    )
    cost_usd = col("processings") * col("rate")
    return (
        tickets.groupBy(group_col)
        .agg(count_distinct("ticket_id", "processed_at").alias("processings"))
        .select(
            "*", explode(create_map(*unit_rate_literals)).alias("component", "rate")
        )
        .select(
            group_col,
            "component",
            "processings",
            F.round(cost_usd * 1_000_000).cast("long").alias("cost_micro_usd"),
            concat(lit("$"), cost_usd.cast("decimal(30,3)").cast("string")).alias(
                "cost_label"
            ),
        )
    )
