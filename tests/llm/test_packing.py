"""Test that bucket boundaries minimize padding and batches contain every token once within the token budget."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.llm.packing import (
    find_optimal_boundaries,
    pack_documents,
    pack_lengths,
    build_padded_batches,
)
from triagekit.llm.queries import length_bucket_batches
from triagekit.llm.tokens import build_hf_encoder, resolve_tokenizer_path


def padding(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * (min(bound for bound in boundaries if bound >= size) - size)
        for size, count in histogram.items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = [
        (*inner, longest)
        for size in range(num_buckets)
        for inner in combinations(shorter, size)
    ]
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert tuple(boundaries) in candidates
    assert padding(histogram, boundaries) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_tie_break_prefers_widest_last_bucket():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_batches_are_full_and_contain_every_token_once(spark):
    rng = random.Random(3)
    token_counts = {
        doc_id: 17 if doc_id % 3 == 0 else int(rng.lognormvariate(3, 1.3)) + 1
        for doc_id in range(3000)
    }
    lengths_df = spark.createDataFrame(
        list(token_counts.items()), "doc_id long, n_tokens int"
    )
    packed_rows = pack_lengths(
        lengths_df, max_length=128, buckets=5, token_budget=1000
    ).collect()

    token_offsets = Counter()
    for row in sorted(packed_rows):
        assert row.token_start == token_offsets[row.doc_id] == 128 * row.piece
        token_offsets[row.doc_id] += row.n_tokens
    assert token_offsets == token_counts
    histogram = Counter(row.n_tokens for row in packed_rows)
    assert sum(row.padding for row in packed_rows) == padding(
        histogram, find_optimal_boundaries(histogram, 5)
    )

    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in packed_rows:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (_, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 1000
        partial_batch_counts[length] += len(slots) < 1000 // length
    assert max(partial_batch_counts.values()) <= 1
    assert_same_rows(pack_lengths(lengths_df.repartition(7), 128, 5, 1000), packed_rows)


def test_packing_retains_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, "a " * 100_001),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    encoder = build_hf_encoder(spark, resolve_tokenizer_path())
    packed_df = pack_documents(
        docs, encoder, max_length=50_000, buckets=2, token_budget=100_000
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "n_tokens", "bucket_length", "batch_id"
    ) == [
        (None, 0, 2, 2, 0),
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, 0, 2, 2, 0),
        (3, 0, 2, 2, 0),
        (4, 0, 50_000, 50_000, 1),
        (4, 1, 50_000, 50_000, 1),
        (4, 2, 1, 2, 0),
    ]
    assert (
        packed_df.dropna(subset="slot").select("batch_id", "slot").distinct().count()
        == 6
    )
    assert pack_documents(docs.limit(0), encoder).count() == 0


def test_padded_batches_match_packing_plan_and_token_ids(spark):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    encoder = build_hf_encoder(spark, resolve_tokenizer_path())
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(num_words, num_words) for num_words in range(1, 40)),
                generate_text(0, 3000),
            ]
        )
    )
    texts[None] = "no id"
    docs = with_conflicting_columns(documents(spark, [*texts.items(), (20, texts[20])]))
    batched_rows = []
    for batch in build_padded_batches(
        docs, encoder, -1, max_length=64, buckets=4, token_budget=256
    ).collect():
        sequences = zip(
            batch.doc_ids, batch.pieces, batch.lengths, batch.input_ids, strict=True
        )
        for slot, (doc_id, piece, length, ids) in enumerate(sequences):
            expected_ids = tokenizer.encode(
                texts[doc_id], add_special_tokens=False
            ).ids[64 * piece : 64 * (piece + 1)]
            assert ids == expected_ids + [-1] * (
                batch.bucket_length - len(expected_ids)
            )
            batched_rows.append((doc_id, piece, length, batch.batch_id, slot))
    plan_df = pack_documents(docs, encoder, 64, 4, 256).filter("n_tokens > 0")
    assert_same_rows(
        plan_df.select("doc_id", "piece", "n_tokens", "batch_id", "slot"), batched_rows
    )
    assert build_padded_batches(docs.limit(0), encoder, -1).count() == 0


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_lengths(
            spark.createDataFrame([], "doc_id long, n_tokens int"),
            max_length=10,
            token_budget=9,
        )


def test_packed_token_counts_match_reference_tokenizer(spark, sample_data):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    expected = [
        (doc_id, len(tokenizer.encode(text)))
        for doc_id, text in load_sample_texts(sample_data).items()
    ]
    packed_df = length_bucket_batches(spark, str(sample_data / "sf0.001"))
    assert_same_rows(packed_df.groupBy("doc_id").sum("n_tokens"), expected)
