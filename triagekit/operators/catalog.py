"""Ticket enrichment and validation using the scenario catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, min_by, size

from triagekit.operators.joins import lookup_join
from triagekit.operators.rows import earliest

# A first reply gives two or three troubleshooting steps.
MIN_STEPS = 2
MAX_STEPS = 3


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``category`` of the product's first scenario, or null if the product has no scenario."""
    categories = catalog.groupBy("product").agg(
        min_by("category", "scenario_id").alias("category")
    )
    return lookup_join(df, categories, ["product"])


def with_playbook(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``scenario_id`` and ``steps`` from the first scenario with enough steps for the product and issue type."""
    steps = F.slice(array_compact("playbook"), 1, MAX_STEPS).alias("steps")
    valid_scenarios = catalog.select(
        "product", "issue_type", "scenario_id", steps
    ).filter(size("steps") >= MIN_STEPS)
    return lookup_join(
        df,
        earliest(valid_scenarios, ["product", "issue_type"], ["scenario_id"]),
        ["product", "issue_type"],
    )


def nullify_unknown_issue_types(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set ``issue_type`` to null where it has no exact match in the catalog."""
    known_types = catalog.selectExpr("issue_type", "issue_type AS _known").distinct()
    return (
        lookup_join(df, known_types, ["issue_type"])
        .withColumn("issue_type", col("_known"))
        .select(*df.columns)
    )
