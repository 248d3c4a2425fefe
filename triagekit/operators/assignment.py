"""Deterministic assignment of scenarios, moods, new IDs and samples, independent of row order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least, lit

from triagekit.functions.draws import (
    DEFAULT_SEED,
    seeded_hash,
    sample_index,
    sample_weighted_label,
)
from triagekit.functions.tickets import id_prefix, ticket_id
from triagekit.functions.times import format_iso_timestamp
from triagekit.operators.joins import join_null_safe, lookup_join
from triagekit.operators.rows import (
    get_latest_tickets,
    top_n_per_key,
    with_dense_index,
    with_sparse_index,
)

# Typical distribution of moods across support tickets.
MOOD_WEIGHTS = {
    "NEGATIVE": 0.22,
    "SLIGHTLY NEGATIVE": 0.28,
    "NEUTRAL": 0.30,
    "SLIGHTLY POSITIVE": 0.12,
    "POSITIVE": 0.08,
}


def assign_scenarios(
    df: DataFrame, catalog: DataFrame, key: str = "ticket_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``scenario_id``, ``product`` and ``issue_type`` from a uniformly sampled catalog row."""
    indexed_catalog, num_scenarios = with_dense_index(
        catalog.select("scenario_id", "product", "issue_type"), "scenario_id", "_number"
    )
    if num_scenarios == 0 and not df.isEmpty():
        raise ValueError("the catalog has no scenario to assign")
    assigned_df = df.withColumn(
        "_number", sample_index(key, num_scenarios, "scenario", seed)
    )
    return lookup_join(assigned_df, indexed_catalog, ["_number"]).drop("_number")


def assign_moods(
    df: DataFrame,
    weights: Mapping[str, float] = MOOD_WEIGHTS,
    key: str = "ticket_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``mood`` sampled according to ``weights``."""
    return df.withColumn("mood", sample_weighted_label(key, weights, "mood", seed))


def generate_ticket_ids(tickets: DataFrame) -> DataFrame:
    """Map each distinct (``ticket_id``, ``submitted_at``) pair to a unique date-based ID."""
    key_cols = ["ticket_id", "submitted_at"]
    submissions = (
        tickets.select(*key_cols)
        .distinct()
        .withColumn("id_prefix", id_prefix("submitted_at"))
    )
    return with_sparse_index(submissions, ["id_prefix"], key_cols, "ordinal").select(
        *submissions.columns,
        ticket_id("submitted_at", "ordinal").alias("new_ticket_id"),
        format_iso_timestamp("submitted_at").alias("submitted_text"),
    )


def stratified_sample(
    df: DataFrame, stratum: str, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller stratum, and add the sampling ``weight``."""
    sampled_df = top_n_per_key(
        df, [stratum], [seeded_hash(key, "sample", seed), key], size, "slot"
    )
    stratum_sizes = df.groupBy(stratum).agg(count(key).alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return join_null_safe(sampled_df, stratum_sizes, [stratum]).withColumn(
        "weight", weight
    )


def grading_sample(
    tickets: DataFrame,
    grades: DataFrame,
    per_product: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a sample of ungraded replies, stratified by product."""
    replied = get_latest_tickets(
        tickets, "product", expr("response_text IS NOT NULL AS replied")
    ).filter("replied")
    ungraded = replied.join(
        grades.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )
    sample = stratified_sample(ungraded, "product", "ticket_id", per_product, seed)
    return sample.select("product", "slot", "ticket_id", "stratum_size", "weight")
