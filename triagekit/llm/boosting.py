"""Gradient-boosted decision trees that are trained by aggregations and applied as one SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
)

from triagekit.workspace import materialize, scratch

# The bins of one feature in one node, in ascending order: upper bound, sum of gradients, sum of curvatures.
Histogram = list[tuple[float, float, float]]


@dataclass(frozen=True)
class BoostingParams:
    """How trees are grown. ``smoothing`` is the L2 penalty on leaf values."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    smoothing: float = 1.0
    least_gain: float = 0.5


@dataclass
class Tree:
    """Node 1 is the root. Rows at or below the threshold of node ``n`` go to ``2n``, the others to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, of_leaf: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return of_leaf(node)
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(of_leaf, 2 * node)}, {self.sql(of_leaf, 2 * node + 1)})"

    def value_sql(self) -> str:
        return self.sql(lambda leaf: f"{self.values[leaf]!r}D")


@dataclass
class TreeEnsemble:
    """Log-odds that are the sum of a base value and one leaf of every tree."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit the boolean ``label`` on numeric ``features``, none of them null, under logistic loss.

    All examples count. They are binned by quantiles and reduced to counts per combination of bins.
    Each level of a tree then takes one aggregation, of which only a histogram per node and feature
    is collected. Boosting ends early when no split is worth making.
    """
    with scratch(examples.sparkSession):
        stored = materialize(
            examples.select(label, *(col(name).cast("double") for name in features)),
            "examples",
        )
        shares = [step / boosting.bins for step in range(boosting.bins)]
        rows, positives, *quantiles = stored.agg(
            count("*"),
            count_if(label),
            *(percentile_approx(name, shares) for name in features),
        ).first()
        ensemble = TreeEnsemble(math.log((positives + 0.5) / (rows - positives + 0.5)))
        if positives in (0, rows):
            return ensemble
        binned = stored.groupBy(
            *(
                _bin_upper_bound(name, cuts)
                for name, cuts in zip(features, quantiles, strict=True)
            )
        )
        cells = materialize(
            binned.agg(count("*").alias("_rows"), count_if(label).alias("_positives")),
            "cells",
        )
        while (
            len(ensemble.trees) < boosting.trees
            and (tree := _grow_tree(cells, features, ensemble, boosting)).splits
        ):
            ensemble.trees.append(tree)
        return ensemble


def _bin_upper_bound(feature: str, cuts: list[float]) -> Column:
    """A value rounded up to the next cut, so that a tree reads bins and raw values alike."""
    cases = " ".join(
        f"WHEN `{feature}` <= {cut!r}D THEN {cut!r}D" for cut in sorted(set(cuts))
    )
    return expr(f"CASE {cases} ELSE double('inf') END").alias(feature)


def _grow_tree(
    cells: DataFrame,
    features: Sequence[str],
    ensemble: TreeEnsemble,
    boosting: BoostingParams,
) -> Tree:
    residuals = cells.withColumn("_chance", ensemble.probability()).selectExpr(
        "*",
        "_rows * _chance - _positives AS _gradient",
        "_rows * _chance * (1 - _chance) AS _curvature",
    )
    tree = Tree()
    for level in range(boosting.depth):
        before = len(tree.splits)
        growing = residuals.withColumn("_node", expr(tree.sql(str))).filter(
            col("_node") >= 2**level
        )
        for node, histograms in _compute_histograms(growing, features).items():
            _split_node(tree, node, histograms, boosting)
        if len(tree.splits) == before:
            break
    return tree


def _compute_histograms(
    rows: DataFrame, features: Sequence[str]
) -> dict[int, dict[str, Histogram]]:
    long = rows.select(
        "_node",
        "_gradient",
        "_curvature",
        posexplode(array(*features)).alias("feature", "limit"),
    )
    # Rounded, so that the order in which tasks finish cannot break a tie between splits.
    totals = (F.round(F.sum(name), 6) for name in ("_gradient", "_curvature"))
    sums = long.groupBy("_node", "feature", "limit").agg(*totals)
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, *entry in sorted(sums.collect()):
        histograms[node][features[feature]].append(tuple(entry))
    return histograms


def _split_node(
    tree: Tree, node: int, histograms: dict[str, Histogram], boosting: BoostingParams
) -> None:
    """Split a node where the loss falls most, if it falls enough. The first of equally good splits wins."""

    def worth(gradient: float, curvature: float) -> float:
        return gradient**2 / (curvature + boosting.smoothing) / 2

    best = boosting.least_gain
    for feature, bins in histograms.items():
        whole = sum(entry[1] for entry in bins), sum(entry[2] for entry in bins)
        left = 0.0, 0.0
        for limit, gradient, curvature in bins[:-1]:
            left = left[0] + gradient, left[1] + curvature
            right = whole[0] - left[0], whole[1] - left[1]
            if (gain := worth(*left) + worth(*right) - worth(*whole)) > best:
                best = gain
                tree.splits[node] = feature, limit
                for child, (slope, bend) in enumerate([left, right], 2 * node):
                    tree.values[child] = (
                        -boosting.learning_rate * slope / (bend + boosting.smoothing)
                    )
