"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least

from triagekit.files import HadoopDirectory
from triagekit.operators.joins import join_salted, with_group_totals
from triagekit.workspace import generate_scratch_path, write_and_reread


def find_roots(edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` to the (``node``, ``parent``) edges of a forest.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance
    covered. The join is salted to avoid skew from ancestors with many descendants.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestors = state.selectExpr(
            "node AS root",
            "root AS further",
            "depth AS more",
            "settled AS further_settled",
        )
        joined_df = join_salted(
            state.filter("NOT settled"), ancestors, ["root"], "node"
        )
        return state.filter("settled").unionByName(
            joined_df.selectExpr(
                "node",
                "parent",
                "coalesce(further, root) AS root",
                "depth + coalesce(more, 0) AS depth",
                "coalesce(further_settled, true) AS settled",
            )
        )

    initial_state = edges.selectExpr(
        "node", "parent", "parent AS root", "1 AS depth", "false AS settled"
    )
    return _iterate_until_converged(
        initial_state,
        jump_pointers,
        lambda state: state.filter("NOT settled").isEmpty(),
    ).drop("settled")


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes reachable along ``node`` -> ``next`` edges from those where ``reached`` is true.

    Each iteration marks the successors of reached nodes and then applies pointer jumping. Unreached
    nodes with no incoming edge are unreachable and are pruned, so the state shrinks as paths merge.
    """

    def jump_pointers(state: DataFrame) -> DataFrame:
        edges_by_target = state.filter("next IS NOT NULL").groupBy(
            col("next").alias("node")
        )
        target_flags = edges_by_target.agg(bool_or("reached").alias("marked"))
        candidates = state.join(target_flags, "node", "left").filter(
            "reached OR marked IS NOT NULL"
        )
        candidates = candidates.selectExpr(
            "node", "next", "reached OR marked IS TRUE AS reached"
        )
        successors = state.selectExpr("node AS next", "next AS further")
        advanced_df = join_salted(
            candidates, successors, ["next"], "node", "inner"
        ).selectExpr("node", "further AS next", "reached")
        return candidates.filter("next IS NULL").unionByName(advanced_df)

    def has_converged(state: DataFrame) -> bool:
        return state.filter("reached AND next IS NOT NULL").isEmpty()

    return (
        _iterate_until_converged(
            edges.select("node", "next", "reached"), jump_pointers, has_converged
        )
        .filter("reached")
        .select("node")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (``node``, ``other``) edges with its ``component``'s minimum node.

    The minimum nodes themselves are omitted from the result. Uses the alternating large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """

    def symmetrize(edges_df: DataFrame) -> DataFrame:
        return edges_df.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )

    def with_neighborhood_min(edges_df: DataFrame) -> DataFrame:
        return with_group_totals(
            edges_df, ["node"], "other", least=(F.min, least("node", "other"))
        )

    def apply_star_steps(edges_df: DataFrame) -> DataFrame:
        large_star = (
            with_neighborhood_min(symmetrize(edges_df))
            .filter("other > node")
            .selectExpr("other AS node", "least AS other")
        )
        small_star = with_neighborhood_min(large_star.distinct())
        return small_star.selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        ).distinct()

    def is_star_forest(edges_df: DataFrame) -> bool:
        degrees = (
            symmetrize(edges_df)
            .groupBy("node")
            .agg(F.count("*").alias("links"), F.min("other").alias("least"))
        )
        return degrees.filter("links > 1 AND least < node").isEmpty()

    initial_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return _iterate_until_converged(
        initial_edges.distinct(), apply_star_steps, is_star_forest
    ).withColumnRenamed("other", "component")


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``has_converged`` is true. Only the final state is retained in shared storage."""
    spark = state.sparkSession
    scratch_dir = HadoopDirectory(spark, generate_scratch_path(spark, "graph"))
    with scratch_dir.staging() as staging_dir:
        for iteration in count():
            state = write_and_reread(
                state, scratch_dir.child(f"{staging_dir}/{iteration}")
            )
            if has_converged(state):
                break
            state = step(state)
        scratch_dir.publish(f"{staging_dir}/{iteration}", "result")
    return spark.read.schema(state.schema).parquet(scratch_dir.child("result"))
