"""Test that repeated passages are removed at any position and all other text is preserved."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from triagekit.llm.chunking import GEAR, GEAR_SHIFT, Chunker, gear_hashes
from triagekit.llm.queries import repeated_passages
from triagekit.llm.substrings import remove_repeated_passages

WORD_STRATEGY = st.tuples(
    st.text("abé", min_size=1, max_size=3), st.sampled_from([" "] * 4 + ["  ", "\n"])
).map("".join)


def get_span_texts(text: str) -> set[bytes]:
    return {
        text.encode()[start:end]
        for start, end in zip(*Chunker().stretches(text.encode()), strict=True)
    }


def deduplicate_texts(spark, texts: list[str]) -> list[str]:
    return [
        text
        for _, text in sorted(
            remove_repeated_passages(documents(spark, enumerate(texts))).collect()
        )
    ]


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            ((rolling_hashes[-1] << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(WORD_STRATEGY, min_size=50, max_size=50),
    st.lists(st.lists(WORD_STRATEGY, max_size=25), min_size=4, max_size=4),
)
def test_texts_with_common_fifty_word_passage_share_a_span(passage, contexts):
    text_a = "".join(contexts[0] + passage + contexts[1])
    text_b = "".join(contexts[2] + passage + contexts[3])
    assert get_span_texts(text_a) & get_span_texts(text_b)
    assert all(
        len(span.split()) >= Chunker().stretch_words for span in get_span_texts(text_a)
    )


def test_insertion_changes_only_nearby_spans():
    prefix = generate_text(1, 1000)
    suffix = generate_text(2, 1000)
    original_spans = get_span_texts(f"{prefix} {suffix}")
    assert (
        len(original_spans - get_span_texts(f"new {prefix} some more words {suffix}"))
        < 15
        < len(original_spans) / 20
    )


def test_rejects_chunks_too_long_to_guarantee_detection():
    with pytest.raises(ValueError):
        Chunker(passage_words=20, chunk_words=10)


def test_removes_entire_repeated_line_and_keeps_first_occurrence(spark):
    passage = generate_text(0, 51) + " déjà"
    lines = [generate_text(seed, 60) for seed in range(1, 9)]
    texts = [
        f"{lines[0]}\n{passage}\n{lines[1]}",
        f" {lines[2]}\n\n{passage}\n{lines[3]}\n",
        f"{passage}\n{lines[4]}",
        f"{lines[5]}\r\n{passage}",
        passage,
        f"{lines[6]}\n{lines[7]}\n{lines[6]}",
    ]
    expected = [
        texts[0],
        f" {lines[2]}\n\n{lines[3]}\n",
        lines[4],
        lines[5],
        "",
        f"{lines[6]}\n{lines[7]}",
    ]
    assert deduplicate_texts(spark, texts) == expected


def test_removes_inline_passage_and_preserves_surrounding_text(spark):
    passage = generate_text(0, 60)
    short_passage = generate_text(999, 26)
    contexts = [
        (
            generate_text(seed, 20 + seed),
            f"{generate_text(seed + 500, 30)}\n{short_passage}",
        )
        for seed in range(1, 200)
    ]
    first, *others = deduplicate_texts(
        spark, [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts]
    )
    assert passage in first
    residual_word_counts = []
    for text, (prefix, suffix) in zip(others, contexts[1:], strict=True):
        assert text.startswith(prefix + " ") and text.endswith(" " + suffix)
        residual_word_counts.append(
            len(text.split()) - len(f"{prefix} {suffix}".split())
        )
    assert max(residual_word_counts) <= 23 and np.mean(residual_word_counts) < 13


def test_removed_spans_match_sequential_reference(spark, sample_data):
    texts = load_sample_texts(sample_data)
    seen = set()
    expected = []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        masked = bytearray(data)
        for start, end in sorted(zip(*Chunker().stretches(data), strict=True)):
            if data[start:end] in seen:
                masked[start:end] = b" " * (end - start)
            seen.add(data[start:end])
        expected.append((doc_id, bytes(masked).split(), masked != data))
    result = repeated_passages(spark, str(sample_data / "sf0.001")).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text.encode().split(), row.removed_bytes > 0)
            for row in result
        ],
        expected,
    )
    assert all(row.text == texts[row.doc_id] for row in result if not row.removed_spans)
    assert any(row.removed_spans for row in result)


@pytest.mark.parametrize("partitions", [1, 7])
def test_edge_case_results_are_independent_of_partitioning(spark, partitions):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    long_text = generate_text(3, 150_000)
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 100))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b),
        (6, text_b),
        (7, long_text),
        (8, f"{long_text}\nend"),
        *edge_case_rows,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(partitions)
    deduped_df = remove_repeated_passages(docs)
    expected = [
        (None, ""),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, ""),
        (6, ""),
        (7, long_text),
        (8, "end"),
        *edge_case_rows,
    ]
    assert deduped_df.dtypes == docs.dtypes
    extra_values = tuple(docs.first()[2:])
    assert_same_rows(deduped_df, [row + extra_values for row in expected])


@pytest.mark.parametrize("partitions", [1, 9])
def test_frequent_passage_is_kept_once_regardless_of_partitioning(spark, partitions):
    passage = generate_text(0, 120)
    unique_texts = [generate_text(seed, 40) for seed in range(1, 301)]
    texts = [
        f"{passage}\n{text}\n{passage}" if doc_id % 3 == 0 else text
        for doc_id, text in enumerate(unique_texts)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)).repartition(partitions)
    )
    assert_same_rows(
        deduped_df,
        list(enumerate([f"{passage}\n{unique_texts[0]}", *unique_texts[1:]])),
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []
