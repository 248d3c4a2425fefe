"""Test that SimHash groups match a brute-force comparison regardless of how fingerprints are sharded."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    compute_component_ids,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.llm.groups import UnionFind
from triagekit.llm.queries import simhash_near_duplicates
from triagekit.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_pairs,
    simhash_groups,
)
from triagekit.llm.vantage import ShardTree, find_close_pairs


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(
    num_clusters: int, cluster_size: int, num_flips: int
) -> np.ndarray:
    rng = np.random.default_rng(num_clusters)
    points = np.repeat(rng.integers(0, 2**64, num_clusters, np.uint64), cluster_size)
    for _ in range(num_flips):
        points ^= np.uint64(1) << rng.integers(0, 64, len(points), np.uint64)
    return np.unique(points)


def brute_force_hamming_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            ).tolist(),
        )
    )


def test_fingerprint_matches_reference_for_long_and_repetitive_texts():
    for text in (generate_text(1, 70_000), "la " * 70_000, "a b c d"):
        assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("centres", "each", "flips", "reach"),
    [(900, 5, 1, 2), (1, 4000, 3, 2), (40, 60, 3, 6)],
)
def test_tree_search_matches_brute_force(centres, each, flips, reach):
    points = generate_clustered_fingerprints(centres, each, flips)
    actual = {
        pair
        for pair_batch in find_close_pairs(points, reach)
        for pair in zip(*map(list, pair_batch), strict=True)
    }
    assert actual == brute_force_hamming_pairs(points, reach) != set()


@pytest.mark.parametrize(
    ("centres", "each", "flips"), [(900, 5, 1), (1, 3000, 2), (1, 500, 1)]
)
def test_shards_have_bounded_size_and_colocate_close_pairs(centres, each, flips):
    points = generate_clustered_fingerprints(centres, each, flips)
    tree = ShardTree(points[::2], 2, len(points) / 16)
    points_by_shard = defaultdict(set)
    for leaf, shards, routed_points in tree.route(points, np.arange(len(points))):
        for shard, point in zip(shards, routed_points, strict=True):
            points_by_shard[leaf, shard].add(point)
    assert max(map(len, points_by_shard.values())) < len(points) / 3
    for left, right in brute_force_hamming_pairs(points, 2):
        assert any(
            points[left] in shard and points[right] in shard
            for shard in points_by_shard.values()
        )


def test_sharded_search_returns_each_close_pair_once(spark):
    points = np.sort(generate_clustered_fingerprints(700, 6, 1).view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in [*points.tolist() * 2, None]], "fingerprint long"
    )
    expected = [
        (points[left], points[right])
        for left, right in brute_force_hamming_pairs(points.view(np.uint64), 2)
    ]
    assert_same_rows(
        fingerprint_pairs(fingerprints_df, 2, shard_rows=400).select("low", "high"),
        expected,
    )


def test_union_find_merges_long_chains():
    nodes = np.random.default_rng(0).permutation(5000)
    union_find = UnionFind(5001)
    union_find.connect(nodes[:-1], nodes[1:])
    assert union_find.roots(np.arange(5001)).tolist() == [0] * 5000 + [5000]


def test_groups_match_brute_force(spark, sample_data, tmp_path):
    near_duplicates = [
        replace_random_words(generate_text(5, 900), seed, 2) for seed in range(40)
    ]
    texts = [
        *load_sample_texts(sample_data).values(),
        *EDGE_CASE_TEXTS,
        *near_duplicates,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    component_ids = compute_component_ids(
        ids,
        (
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ),
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 2
        for doc_id in ids
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in ids
    ]
    assert_same_rows(simhash_near_duplicates(spark, str(tmp_path)), expected)


@pytest.fixture(params=["with a bitmap", "without a bitmap"])
def either_plan(request, monkeypatch):
    if request.param == "without a bitmap":
        monkeypatch.setattr("triagekit.llm.simhash.MOST_MARKED", 0)


def test_heavily_duplicated_row_is_reduced_before_shuffle(spark):
    unique_rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(1, 200)]
    deduped_df = drop_near_duplicates(
        documents(spark, unique_rows + [(None, generate_text(0, 30))] * 100)
    )
    assert_same_rows(deduped_df, [*unique_rows, (None, generate_text(0, 30))])
    assert (
        "row_number(), 1, Partial"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, either_plan):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (4, None),
        (3, ""),
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a.upper()),
        (7, text_b),
        (None, text_c),
        (1, text_d),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (4, 3),
        (3, 3),
        (None, 7),
        (7, 7),
        (7, 7),
        (9, 7),
        (7, 7),
        (None, None),
        (1, 1),
    ]
    assert_same_rows(simhash_groups(docs).select("doc_id", "component_id"), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    extra_values = tuple(docs.first()[2:])
    assert_same_rows(
        deduped_df,
        [
            row + extra_values
            for row in [(3, ""), (7, text_a), (7, text_b), (None, text_c), (1, text_d)]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash_groups(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )
