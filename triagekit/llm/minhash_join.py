"""Near-duplicate detection with MinHash LSH, verifying candidates by exact Jaccard similarity.

A bucket (the texts sharing a signature band) is never expanded into all of its pairs. Each text is first
compared with the bucket's pivot, which resolves a bucket of near duplicates in linear time. Only texts
still outside the pivot's component are then compared with the rest of the bucket, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from triagekit.llm.batches import make_text_udf
from triagekit.llm.frames import DIGEST_TYPE, digest
from triagekit.llm.groups import UnionFind, with_component_leaders
from triagekit.llm.minhash import MinHasher
from triagekit.operators.graphs import connected_components
from triagekit.operators.joins import join_salted, split_by_key_bitmap
from triagekit.workspace import materialize

JACCARD_THRESHOLD = 0.8
BAND_SIZE = 6
BLOCK_SHINGLES = 500_000


def minhash_groups(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = JACCARD_THRESHOLD,
    band_size: int = BAND_SIZE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the minimum id in its connected component.

    Pairs below ``threshold`` never get an edge. With the default 21 bands of 6 values, a pair with
    similarity 0.8 shares a band with probability 0.998, and is then guaranteed to be in the same
    component. Signatures are computed map-side. Only texts that share a band, plus false positives
    from the bitmap filter, are shuffled.

    Identical texts are compared once, and null, empty and blank texts form one component. Duplicate rows
    are preserved. Rows with a null id are also matched; ``component_id`` is null only if every id in the
    component is null.
    """
    hashed_docs = docs.select("doc_id", "text", digest("text").alias("node"))
    band_keys = _band_keys("text", hasher, band_size).alias("keys")
    banded_docs = materialize(hashed_docs.select("doc_id", "node", band_keys), "bands")
    buckets = materialize(
        _find_candidate_buckets(banded_docs.select("node", "keys").distinct()),
        "buckets",
    )
    shingle_sets = materialize(
        _compute_shingle_sets(hashed_docs, buckets.select("node"), hasher), "shingles"
    )

    pivot_edges = materialize(
        _find_pivot_edges(buckets, shingle_sets, threshold), "links"
    )
    components = buckets.join(connected_components(pivot_edges), "node", "left")
    components = materialize(
        components.withColumn("component", coalesce("component", "node")), "buckets"
    )
    edges = pivot_edges.union(
        _find_probe_edges(components, shingle_sets, threshold, block_shingles)
    )
    return with_component_leaders(banded_docs.drop("keys"), edges, "doc_id").selectExpr(
        "doc_id", "leader AS component_id"
    )


def _band_keys(text_col: str, hasher: MinHasher, band_size: int) -> Column:
    def hash_bands(text: bytes) -> list[int]:
        signature = hasher.signature(text).tobytes()
        band_bytes = 4 * band_size
        starts = range(0, len(signature) - band_bytes + 1, band_bytes)
        return [
            xxhash.xxh3_64_intdigest(signature[start : start + band_bytes], start) >> 1
            for start in starts
        ]

    return make_text_udf(hash_bands, "array<long>")(text_col)


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the distinct ``shingles`` of each candidate ``node``. Each task shuffles at most one copy of a text."""
    _, prefiltered = split_by_key_bitmap(docs, candidates, ["node"])
    texts = (
        prefiltered.groupBy("node")
        .agg(first("text").alias("text"))
        .join(candidates.distinct(), "node", "left_semi")
    )
    shingle_set_udf = make_text_udf(
        lambda text: np.unique(hasher.shingles(text).view(np.int64)), "array<long>"
    )
    return texts.select("node", shingle_set_udf("text").alias("shingles"))


def _find_candidate_buckets(banded_docs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's minimum node) for buckets with multiple texts."""
    bands = banded_docs.select("node", explode("keys").alias("bucket"))
    bucket_stats = bands.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("texts")
    )
    return join_salted(
        bands,
        bucket_stats.filter("texts > 1").drop("texts"),
        ["bucket"],
        "node",
        "inner",
    )


def _find_pivot_edges(
    buckets: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = (
        buckets.filter("node != pivot").selectExpr("node", "pivot AS other").distinct()
    )
    joined = join_salted(
        pairs, shingle_sets.toDF("other", "others"), ["other"], "node", "inner"
    ).join(shingle_sets, "node")
    overlap = size(array_intersect("shingles", "others"))
    return joined.filter(
        overlap / (size("shingles") + size("others") - overlap) >= threshold
    ).select("node", "other")


def _find_probe_edges(
    buckets: DataFrame, shingle_sets: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Compare probes (texts outside the pivot's component) with their entire bucket, one block pair at a time."""
    pivot_components = buckets.filter("node = pivot").selectExpr(
        "bucket", "component AS home"
    )
    flagged = join_salted(buckets, pivot_components, ["bucket"], "node").withColumn(
        "outside", expr("component != home")
    )
    with_sizes = materialize(
        flagged.join(
            shingle_sets.select("node", size("shingles").alias("size")), "node"
        ),
        "outsiders",
    )
    block_counts = with_sizes.groupBy("bucket").agg(
        ceil(F.sum(expr("if(outside, size, 0)")) / block_shingles).alias("across"),
        ceil(F.sum("size") / block_shingles).alias("down"),
    )
    candidates = join_salted(
        with_sizes, block_counts.filter("across > 0"), ["bucket"], "node", "inner"
    ).join(shingle_sets, "node")

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col).alias(count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1)).alias(count_col)

    columns = "bucket", "node", "shingles"
    probes = candidates.filter("outside").select(
        *columns,
        lit(True).alias("probe"),
        assign_block("across"),
        explode_blocks("down"),
    )
    targets = candidates.select(
        *columns,
        lit(False).alias("probe"),
        explode_blocks("across"),
        assign_block("down"),
    )
    block_pairs = probes.unionByName(targets).groupBy("bucket", "across", "down")
    return block_pairs.applyInArrow(
        lambda table: _verify_candidates(table, threshold),
        f"node {DIGEST_TYPE}, other {DIGEST_TYPE}",
    )


def _verify_candidates(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return spanning edges for similar probes and targets, using an inverted index of the target shingles."""
    is_probe = block_pair["probe"].to_numpy()
    shingle_sets = block_pair["shingles"].combine_chunks()
    set_sizes = shingle_sets.value_lengths().to_numpy()
    shingles = shingle_sets.flatten().to_numpy()
    row_ids = np.repeat(np.arange(len(block_pair)), set_sizes)
    target_indices = np.flatnonzero(~is_probe[row_ids])
    target_indices = target_indices[shingles[target_indices].argsort()]
    shingles = shingles[target_indices]
    row_ids = row_ids[target_indices]
    union_find = UnionFind(len(block_pair))
    for probe in np.flatnonzero(is_probe):
        probe_shingles = shingle_sets[probe].values.to_numpy()
        starts = shingles.searchsorted(probe_shingles)
        counts = shingles.searchsorted(probe_shingles, side="right") - starts
        postings = np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(
            counts.sum()
        )
        overlap = np.bincount(row_ids[postings], minlength=len(block_pair))
        matches = np.flatnonzero(
            overlap / (set_sizes + len(probe_shingles) - overlap) >= threshold
        )
        union_find.connect(np.full(len(matches), probe), matches)
    return union_find.links(block_pair["node"])
