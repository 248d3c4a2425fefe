"""Test MinHash estimates and near-duplicate groups against exact Jaccard similarity."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    compute_component_ids,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from triagekit.llm.minhash import MinHasher, estimate_jaccard, minhash
from triagekit.llm.minhash_join import minhash_groups
from triagekit.llm.queries import minhash_near_duplicates


def shingle_set(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_groups(texts: dict[int, str]) -> list[tuple[int, int]]:
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in combinations(shingles_by_id, 2)
        if jaccard(*map(shingles_by_id.get, pair)) >= 0.8
    )
    return list(compute_component_ids(shingles_by_id, edges).items())


def test_signatures_estimate_jaccard_similarity(spark):
    texts = [generate_text(seed, 400) for seed in range(60)]
    pairs = [
        (text, replace_random_words(text, num_edits, num_edits))
        for num_edits, text in enumerate(texts)
    ]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {"x": minhash("a"), "y": minhash("b")}
    )
    rows = signatures_df.select("a", "b", estimate_jaccard("x", "y")).collect()
    errors = [
        estimate - jaccard(shingle_set(a), shingle_set(b)) for a, b, estimate in rows
    ]
    assert errors[0] == 0 and abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_signature_covers_entire_long_text():
    hasher = MinHasher()
    words = generate_text(1, 100_000).encode().split()
    half_signatures = [
        hasher.signature(b" ".join(half)) for half in (words[:50_004], words[50_000:])
    ]
    assert (
        hasher.signature(b"\n".join(words).upper()) == np.minimum(*half_signatures)
    ).all()
    assert (hasher.signature(b"a b") != hasher.signature(b"b a")).all()


@pytest.mark.parametrize("block_shingles", [1500, 500_000])
def test_finds_similar_pairs_not_connected_through_bucket_pivot(spark, block_shingles):
    base_text = generate_text(1, 300)
    variants = [replace_random_words(base_text, seed, 6) for seed in range(25)]
    texts = variants + [
        replace_random_words(text, 100 + seed, 1 + seed % 9)
        for seed, text in enumerate(variants * 2)
    ]
    expected = brute_force_groups(dict(enumerate(texts)))
    assert 10 < len({group for _, group in expected}) < 60
    # With only a few short LSH bands, most texts land in buckets whose pivot is below the similarity threshold.
    groups_df = minhash_groups(
        documents(spark, enumerate(texts)), MinHasher(6), 0.8, 1, block_shingles
    )
    assert_same_rows(groups_df, expected)


def test_corpus_groups_match_brute_force(spark, sample_data):
    groups_df = minhash_near_duplicates(spark, str(sample_data / "sf0.001"))
    assert_same_rows(groups_df, brute_force_groups(load_sample_texts(sample_data)))


def test_groups_edge_case_rows_and_pair_at_exact_threshold(spark):
    words = generate_text(1, 9).split()
    five_shingles, four_shingles, three_shingles = (
        " ".join(words[:size]) for size in (9, 8, 7)
    )
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (None, five_shingles),
        (6, five_shingles),
        (6, five_shingles),
        (5, four_shingles),
        (1, three_shingles),
        (None, "alone"),
    ]
    expected = [
        (3, 2),
        (2, 2),
        (4, 2),
        (None, 5),
        (6, 5),
        (6, 5),
        (5, 5),
        (1, 1),
        (None, None),
    ]
    assert_same_rows(
        minhash_groups(with_conflicting_columns(documents(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash_groups(documents(spark, [])).count() == 0
