"""Training batch construction: bucket sequences by length to minimize padding, then batch to a token budget."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from triagekit.llm.tokens import Encoder, token_count, token_ids
from triagekit.workspace import materialize

MAX_LENGTH = 4096
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536

_LANE_BITS = 10


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Count the tokens in each document's full text once, then assign batches with :func:`pack_lengths`."""
    lengths = materialize(
        docs.select("doc_id", token_count("text", encoder).alias("n_tokens")), "lengths"
    )
    return pack_lengths(lengths, max_length, buckets, token_budget)


def build_padded_batches(
    docs: DataFrame,
    encoder: Encoder,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return one row per :func:`pack_documents` batch, with padded token ids ready for training.

    ``input_ids`` has one array per slot, padded to ``bucket_length`` with ``pad_id``. The parallel arrays
    ``doc_ids``, ``pieces`` and ``lengths`` describe each slot. Each text is encoded once, and no row
    exceeds ``token_budget`` ids. Null and empty texts have no tokens and are excluded. Long texts,
    duplicate rows and null ids are handled as in :func:`pack_lengths`.
    """
    _validate_packing_params(max_length, buckets, token_budget)
    split_expr = f"""transform(sequence(0L, greatest(size(ids) - 1, 0) div {max_length}),
        piece -> struct(piece, slice(ids, int(piece * {max_length} + 1), {max_length})))"""
    pieces = docs.select("doc_id", token_ids("text", encoder).alias("ids")).selectExpr(
        "doc_id", f"inline({split_expr}) AS (piece, ids)"
    )
    sequences = materialize(
        pieces.withColumn("n_tokens", F.size("ids").cast("long")), "sequences"
    )
    batched = _assign_batches(
        sequences.filter("n_tokens > 0"), max_length, buckets, token_budget
    )
    slots = sort_array(
        collect_list(struct("slot", "doc_id", "piece", "n_tokens", "ids"))
    ).alias("slots")
    pad_expr = f"transform(slots.ids, ids -> concat(ids, array_repeat({pad_id}, int(bucket_length - size(ids)))))"
    return (
        batched.groupBy("batch_id", "bucket_length")
        .agg(slots)
        .selectExpr(
            "batch_id",
            "bucket_length",
            "slots.doc_id AS doc_ids",
            "slots.piece AS pieces",
            "slots.n_tokens AS lengths",
            f"{pad_expr} AS input_ids",
        )
    )


def pack_lengths(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches and return one row per sequence.

    Documents longer than ``max_length`` are split, never truncated: sequence ``piece`` contains
    ``n_tokens`` tokens starting at ``token_start``. Each sequence needs ``padding`` tokens to reach its
    ``bucket_length`` and occupies row ``slot`` of batch ``batch_id``. A batch contains as many padded
    sequences from one bucket as fit in ``token_budget``; only a bucket's last batch can be partial.

    Sequences within a bucket are ordered by a hash of id, piece and length, giving a reproducible
    pseudorandom order. A document with a null or zero token count gets one row with no bucket or batch.
    Duplicate rows and rows with a null id are packed normally, each in its own slot.
    """
    _validate_packing_params(max_length, buckets, token_budget)
    sequences = _split_into_sequences(lengths, max_length)
    batched = _assign_batches(
        sequences.filter("n_tokens > 0"), max_length, buckets, token_budget
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``buckets`` length buckets that minimize padding.

    ``histogram`` maps each length to its sequence count. Uses dynamic programming: the minimum cost of
    covering the shortest ``end`` lengths with one more bucket is the optimal cost of a shorter prefix
    plus the cost of one bucket for the remainder. Ties are broken in favour of the widest last bucket.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = cumulative_counts * np.array([0, *lengths])
    split_points = np.zeros((min(buckets, len(lengths)), len(cost)), int)
    for row in split_points[1:]:
        previous_cost = cost.copy()
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                previous_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            row[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[row[end]]
    boundaries, end = [], len(lengths)
    for row in split_points[::-1]:
        if end:
            boundaries.append(lengths[end - 1])
            end = row[end]
    return boundaries[::-1]


def _validate_packing_params(max_length: int, buckets: int, token_budget: int) -> None:
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of the greatest length"
        )


def _assign_batches(
    sequences: DataFrame, max_length: int, buckets: int, token_budget: int
) -> DataFrame:
    """Add ``bucket_length``, ``padding``, ``batch_id`` and ``slot``.

    The length histogram collected to the driver has at most ``max_length`` rows.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets) or [max_length]

    bucket_sizes = [
        sum(histogram.get(n, 0) for n in range(low + 1, high + 1))
        for low, high in pairwise([0, *boundaries])
    ]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    batch_offsets = list(
        accumulate(
            (
                -(-size // batch_size)
                for size, batch_size in zip(bucket_sizes, batch_sizes, strict=True)
            ),
            initial=0,
        )
    )
    bucket_index = sum(
        ((col("n_tokens") > boundary).cast("int") for boundary in boundaries[:-1]),
        lit(0),
    )

    def lookup_by_bucket(values: list[int]) -> Column:
        return lit(values).cast("array<long>")[col("bucket")]

    ranked = _with_rank(sequences.withColumn("bucket", bucket_index)).withColumn(
        "per_batch", lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *sequences.columns,
        lookup_by_bucket(boundaries).alias("bucket_length"),
        (lookup_by_bucket(boundaries) - col("n_tokens")).alias("padding"),
        (lookup_by_bucket(batch_offsets) + expr("rank div per_batch")).alias(
            "batch_id"
        ),
        expr("rank % per_batch AS slot"),
    )


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    totals = lengths.select(
        "doc_id", greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    )
    pieces = totals.withColumn(
        "piece", expr(f"explode(sequence(0L, greatest(total - 1, 0) div {max_length}))")
    )
    start_expr = f"piece * {max_length}"
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"{start_expr} AS token_start",
        f"least(total - {start_expr}, {max_length}) AS n_tokens",
    )


def _with_rank(sequences: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each bucket.

    Each bucket is split into hash ranges (``lane``) that are sorted independently. Only their row
    counts are combined to compute the rank offsets.
    """
    hashed = sequences.withColumn("draw", xxhash64("doc_id", "piece", "n_tokens"))
    with_lanes = hashed.withColumn("lane", shiftright("draw", 64 - _LANE_BITS))
    lane_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("lane")
    ) - col("count")
    # Safe to broadcast: at most one row per bucket and lane, regardless of the number of sequences.
    offsets = broadcast(
        with_lanes.groupBy("bucket", "lane")
        .count()
        .select("bucket", "lane", lane_offset.alias("before"))
    )
    rank_in_lane = row_number().over(
        Window.partitionBy("bucket", "lane").orderBy("draw", *sequences.columns)
    )
    return with_lanes.join(offsets, ["bucket", "lane"]).withColumn(
        "rank", col("before") + rank_in_lane - 1
    )
