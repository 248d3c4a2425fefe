"""Near-duplicate detection with SimHash, using exact Hamming distance search in sharded vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, isnull, struct, xxhash64

from triagekit.llm.batches import make_text_udf
from triagekit.llm.frames import bounded_sample
from triagekit.llm.groups import UnionFind, with_component_leaders
from triagekit.llm.vantage import ShardTree, find_close_pairs
from triagekit.operators.joins import MARK_WORDS, split_by_key_bitmap
from triagekit.operators.rows import top_n_per_key
from triagekit.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_ROWS = 50_000
# Fingerprints sampled per shard to build the shard tree, and the cap on the total sample size. The
# sample only affects shard balance; all fingerprints are still routed and compared.
SAMPLE_PER_SHARD = 256
SAMPLE_LIMIT = 500_000
# Above this many duplicates, the bitmap filter excludes too few texts to justify a second scan.
MOST_MARKED = 64 * MARK_WORDS

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_MIN_SAMPLES_PER_SHARD = 32


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null, empty and blank
    texts have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with a null id
    are also matched; ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node")),
        "fingerprints",
    )
    components = with_component_leaders(
        fingerprints, _spanning_edges(fingerprints, max_distance, shard_rows), "doc_id"
    )
    return components.selectExpr(
        "doc_id", "node AS fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` component, preserving all columns.

    Keeps the row with the minimum id, with nulls ordered last. Ties are broken by a hash of the text,
    and an arbitrary row is kept among those with the same id and text.

    A bounded bitmap filter of the duplicates lets most other texts skip the shuffle. Above ``MOST_MARKED``
    duplicates, all texts are shuffled once, with the same result. Each task shuffles only one copy of a row.
    """
    doc_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    hashed_docs = docs.select(
        doc_key.alias("identity"), simhash("text", shingle_words).alias("node")
    )
    fingerprints = materialize(hashed_docs, "fingerprints")
    components = with_component_leaders(
        fingerprints,
        _spanning_edges(fingerprints, max_distance, shard_rows),
        "identity",
    )
    key_counts = components.groupBy(
        "identity", expr("identity = leader AS leads")
    ).count()
    duplicates = materialize(key_counts.filter("count > 1 OR NOT leads"), "duplicates")

    def deduplicate(df: DataFrame) -> DataFrame:
        distinct_docs = top_n_per_key(df, ["identity"], ["identity"], 1, "copy")
        return distinct_docs.join(
            duplicates.filter("NOT leads"), "identity", "left_anti"
        ).select("row.*")

    keyed_docs = docs.select(doc_key.alias("identity"), struct("*").alias("row"))
    if duplicates.count() > MOST_MARKED:
        return deduplicate(keyed_docs)
    unique_docs, candidates = split_by_key_bitmap(keyed_docs, duplicates, ["identity"])
    return unique_docs.select("row.*").union(deduplicate(candidates))


def fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``low``, ``high`` and ``distance`` for all ``fingerprint`` pairs within ``max_distance``.

    Fingerprints are deduplicated and nulls are dropped before pairing.
    """

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["node"].to_numpy())
        low, high = map(
            np.concatenate,
            zip(*find_close_pairs(points.view(np.uint64), max_distance), strict=True),
        )
        return pa.table({"low": points[low], "high": points[high]})

    shards = _group_into_shards(
        fingerprints.selectExpr("fingerprint AS node").dropna(),
        max_distance,
        shard_rows,
    )
    pairs = shards.applyInArrow(find_shard_pairs, "low long, high long").distinct()
    return pairs.withColumn("distance", expr("bit_count(low ^ high)"))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a signed long; see :func:`fingerprint`."""
    return make_text_udf(partial(fingerprint, shingle_words=shingle_words), "long")(
        text
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as the bitwise strict majority of the shingles' XXH64 hashes, including duplicates.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Text shorter than the shingle size
    produces a single shingle, and text with no words produces none.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return edges that preserve the connectivity of all close pairs, at most one per fingerprint per shard."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        union_find = UnionFind(len(shard))
        for left, right in find_close_pairs(
            shard["node"].to_numpy().view(np.uint64), max_distance
        ):
            union_find.connect(left, right)
        return union_find.links(shard["node"])

    return _group_into_shards(fingerprints, max_distance, shard_rows).applyInArrow(
        find_shard_edges, "node long, other long"
    )


def _group_into_shards(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> GroupedData:
    """Group the distinct fingerprints into overlapping shards of about ``shard_rows`` rows.

    Once the sample limit is reached, shard size grows instead of shard count: 30 billion fingerprints
    produce shards of two million rows, or 16 MB.
    """
    points = materialize(
        fingerprints.select("node").distinct(), "distinct-fingerprints"
    )
    num_points = points.count()
    sample_size = min(
        SAMPLE_LIMIT, num_points, num_points * SAMPLE_PER_SHARD // shard_rows
    )
    sample = (
        bounded_sample(points, "node", num_points, sample_size)
        .toArrow()["node"]
        .to_numpy()
        .view(np.uint64)
    )
    tree = ShardTree(
        sample,
        max_distance,
        max(_MIN_SAMPLES_PER_SHARD, sample_size * shard_rows / max(num_points, 1)),
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, shards, nodes = zip(
                *tree.route(
                    batch["node"].to_numpy().view(np.uint64), batch["draw"].to_numpy()
                ),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "leaf": np.repeat(leaves, list(map(len, nodes))),
                    "shard": np.concatenate(shards),
                    "node": np.concatenate(nodes).view(np.int64),
                }
            )

    sharded = points.withColumn("draw", xxhash64("node")).mapInArrow(
        assign_shards, "leaf long, shard long, node long"
    )
    return sharded.groupBy("leaf", "shard")
