"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart. Vectors
are sorted by their cell in an epsilon-wide grid over the leading principal axes, and two intervals of the
sorted sequence are compared only if their bounding boxes are within epsilon of each other.

Pruning is data-dependent. If the leading axes explain little of the variance, no interval can be pruned
and the total work is quadratic in the row count, though still spread evenly across bounded tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    transform,
)

from triagekit.llm.frames import DIGEST_TYPE, bounded_sample, digest
from triagekit.llm.grid_order import (
    join_intervals,
    compute_principal_axes,
    project,
    normalize_vectors,
)
from triagekit.llm.groups import UnionFind, with_component_leaders
from triagekit.operators.joins import join_salted
from triagekit.workspace import materialize

COSINE_THRESHOLD = 0.9
# Maximum number of vector elements per block (32 MiB in double precision).
BLOCK_VALUES = 2**22

_FAN_OUT = 16
_FEWEST_BLOCK_ROWS = 2**12
_MOST_BLOCK_ROWS = 2**17
# Prevents rounding error in the projection from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-7
_IS_VALID_EMBEDDING = "(forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)) IS TRUE"


def embedding_groups(
    df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    num_axes: int = 8,
    block_rows: int | None = None,
    axis_sample: int = 2048,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` (degree) and ``component_id`` (minimum id in its connected component).

    Rows are linked if their ``embedding`` cosine similarity is at least ``threshold`` in double precision.
    The ``num_axes`` grid axes are fitted on at most ``axis_sample`` vectors, which affects only performance.
    Each task holds two blocks of ``block_rows`` vectors (default: :func:`rows_per_block`) and returns link
    counts and one edge per vector instead of all pairs. Exact duplicates are compared only once.

    Vectors that are null, empty or zero, or contain a null, NaN or infinity, are never linked, and
    neither are vectors of different dimensions. Duplicate rows are all returned and link to each other.
    Rows with a null id are linked too; ``component_id`` is null only if every id in the component is null.
    """
    input_df = df.select("vec_id", "embedding")
    valid_df = input_df.filter(_IS_VALID_EMBEDDING).withColumn(
        "node", digest("embedding")
    )
    distinct_df = materialize(
        valid_df.groupBy("node", "embedding").agg(count("*").alias("copies")), "vectors"
    )
    num_vectors, max_dim = distinct_df.agg(count("*"), F.max(size("embedding"))).first()
    sample = (
        bounded_sample(distinct_df, "node", num_vectors, axis_sample)
        .select("embedding")
        .toArrow()["embedding"]
    )
    basis = compute_principal_axes(sample.combine_chunks(), num_axes)
    epsilon = math.sqrt(max(0.0, 2 - 2 * threshold)) + _TOLERANCE

    cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1,
        math.ceil(
            num_vectors
            / (block_rows or rows_per_block(num_vectors, max_dim or 1, cores))
        ),
    )
    ordered = _with_grid_order(
        distinct_df, basis, epsilon, max(1, math.ceil(num_vectors / num_blocks))
    )
    pairs = _find_candidate_block_pairs(ordered, num_blocks, num_axes, epsilon)
    edges = materialize(
        _join_blocks(ordered, pairs, basis, threshold, epsilon), "vector-links"
    )

    duplicates = distinct_df.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS n_links"
    )
    degrees = (
        edges.select("node", "n_links")
        .union(duplicates)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members = materialize(
        join_salted(valid_df.select("vec_id", "node"), degrees, ["node"], "vec_id"),
        "vector-degrees",
    )
    components = with_component_leaders(
        members, edges.select("node", "other"), "vec_id"
    )
    result_df = components.selectExpr(
        "vec_id", "coalesce(n_links, 0) AS n_links", "leader AS component_id"
    )
    invalid_df = input_df.filter(f"NOT ({_IS_VALID_EMBEDDING})").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return result_df.unionByName(invalid_df)


def rows_per_block(num_vectors: int, length: int, cores: int) -> int:
    """Return the largest block size that fits in a task and still gives each core two block pairs.

    ``length`` is the vector dimension. A vector is shuffled once per nearby block, so larger blocks
    reduce the shuffle size.
    """
    num_blocks = math.ceil(2 * math.sqrt(cores))
    target_rows = max(_FEWEST_BLOCK_ROWS, math.ceil(num_vectors / num_blocks))
    return max(1, min(target_rows, _MOST_BLOCK_ROWS, BLOCK_VALUES // length))


def _with_grid_order(
    df: DataFrame, basis: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add the projected ``coordinates``, the global ``rank`` in grid order and the ``block`` of consecutive ranks."""

    def project_batch(embeddings: pa.Array) -> pa.Array:
        coordinates = project(embeddings, basis)
        offsets = np.arange(len(coordinates) + 1, dtype=np.int32) * basis.shape[1]
        return pa.ListArray.from_arrays(offsets, coordinates.ravel())

    projected = df.withColumn(
        "coordinates", arrow_udf(project_batch, "array<double>")("embedding")
    )
    with_cells = projected.withColumn(
        "cell", transform("coordinates", lambda value: floor(value / epsilon))
    )
    sort_cols = "cell", "coordinates", "node"
    sorted_df = (
        with_cells.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("cell")
    )
    index_cols = {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(index_cols), "grid-order")

    # The global window sees only one row per partition, regardless of the number of vectors.
    partition_stats = indexed_df.groupBy("part").agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    rank_offset = F.sum("rows").over(Window.orderBy("part")) - 1 - col("last")
    ranked = indexed_df.join(
        broadcast(partition_stats.select("part", rank_offset.alias("shift"))), "part"
    )
    return ranked.selectExpr(
        *projected.columns,
        "place + shift AS rank",
        f"(place + shift) div {block_rows} AS block",
    )


def _find_candidate_block_pairs(
    ordered: DataFrame, num_blocks: int, num_axes: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``first``, ``second``) that may contain near duplicates.

    Starts by pairing the whole sequence with itself. Each iteration splits both intervals of every
    remaining pair, then prunes the pairs whose bounding boxes are more than ``epsilon`` apart.
    """

    def compute_bounding_boxes(
        df: DataFrame, span: int, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(expr(f"block div {span} AS block")).agg(
            array(*(F.min(col(low_col)[axis]) for axis in range(num_axes))).alias(
                "low"
            ),
            array(*(F.max(col(high_col)[axis]) for axis in range(num_axes))).alias(
                "high"
            ),
        )

    block_boxes = materialize(
        compute_bounding_boxes(ordered, 1, "coordinates", "coordinates"), "boxes"
    )
    squared_distance_sql = " + ".join(
        f"pow(greatest(first_low[{axis}] - second_high[{axis}], second_low[{axis}] - first_high[{axis}], 0), 2)"
        for axis in range(num_axes)
    )
    span = 1
    while span < num_blocks:
        span *= _FAN_OUT
    pairs = ordered.sparkSession.range(1).selectExpr("id AS first", "id AS second")
    while span := span // _FAN_OUT:
        intervals = compute_bounding_boxes(block_boxes, span, "low", "high")
        for side in ("first", "second"):
            child_ids = explode(
                sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, child_ids).join(
                intervals.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        candidates = pairs.filter("first <= second").filter(
            expr(squared_distance_sql) <= epsilon**2
        )
        pairs = materialize(candidates.select("first", "second"), "intervals")
    return pairs


def _join_blocks(
    ordered: DataFrame,
    pairs: DataFrame,
    basis: np.ndarray,
    threshold: float,
    epsilon: float,
) -> DataFrame:
    """Join each block pair, returning every matched ``node`` with its ``n_links`` and local root (``other``)."""

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        embeddings = table["embedding"].combine_chunks()
        copies = table["copies"].to_numpy()
        in_first_block = table["block"].to_numpy() == table["first"].to_numpy()
        coords = project(embeddings, basis)
        union_find = UnionFind(len(table))
        n_links = np.zeros(len(table), np.int64)
        for indices, unit_vectors in normalize_vectors(embeddings):
            left = slice(0, int(in_first_block[indices].sum()))
            right = left if in_first_block.all() else slice(left.stop, len(indices))
            for left_idx, right_idx in join_intervals(
                unit_vectors, coords[indices], left, right, threshold, epsilon
            ):
                np.add.at(n_links, indices[left_idx], copies[indices[right_idx]])
                np.add.at(n_links, indices[right_idx], copies[indices[left_idx]])
                union_find.connect(indices[left_idx], indices[right_idx])
        matched_idx = np.flatnonzero(n_links)
        nodes = table["node"]
        roots = nodes.take(union_find.roots(matched_idx))
        return pa.table(
            {
                "node": nodes.take(matched_idx),
                "other": roots,
                "n_links": n_links[matched_idx],
            }
        )

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("first", "second")))
    )
    grouped = (
        ordered.drop("coordinates")
        .join(pair_blocks, "block")
        .groupBy("first", "second")
    )
    return grouped.applyInArrow(
        join_block_pair, f"node {DIGEST_TYPE}, other {DIGEST_TYPE}, n_links long"
    )
