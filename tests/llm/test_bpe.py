"""Test that the streaming BPE encoder and decoder match the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
import struct
from functools import cache
from itertools import count, islice

import pyarrow as pa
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
from tests.support.compare import assert_same_rows
from triagekit.llm.bpe import (
    TokenByteTable,
    StreamingDecoder,
    StreamingEncoder,
    bpe_decode,
    bpe_encode,
)
from triagekit.llm.queries import bpe_round_trip
from triagekit.llm.tokens import WordCache, resolve_tokenizer_path
from triagekit.llm.transducer import MergeTransducer, compute_lookahead

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@cache
def loaded(name: str) -> tuple[Tokenizer, StreamingEncoder, TokenByteTable]:
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        StreamingEncoder(tokenizer_json),
        TokenByteTable(tokenizer_json),
    )


def apply_merges_sequentially(symbols: list[int], merges) -> list[int]:
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if symbol == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return symbols


def test_streaming_matches_sequential_merges_for_random_rules():
    for seed in range(400):
        rng, merges = random.Random(seed), {}
        for _ in range(rng.randint(0, 14)):
            next_id = 3 + len(merges)
            merges.setdefault(
                (int(next_id * rng.random() ** 2), int(next_id * rng.random() ** 2)),
                next_id,
            )
        rules = [(*pair, merged) for pair, merged in merges.items()]
        symbols = rng.choices(range(3), [5, 2, 1], k=300)
        assert list(
            MergeTransducer(rules).tokens(symbols)
        ) == apply_merges_sequentially(symbols, rules)


def test_lookahead_covers_chain_where_last_symbol_determines_first_token():
    rules = [(symbol - 1, symbol, 100 + symbol) for symbol in range(9, 0, -1)]
    assert (
        apply_merges_sequentially(list(range(9)), rules)[0]
        != apply_merges_sequentially(list(range(10)), rules)[0]
    )
    assert compute_lookahead(rules) == 9
    with pytest.raises(ValueError):
        compute_lookahead([(5, 0, 6), (0, 1, 5)])


def test_infinite_stream_emits_tokens_with_bounded_delay():
    transducer = MergeTransducer([(0, 1, 2), (2, 2, 3)])
    positions = count()
    assert (
        list(islice(transducer.tokens(position % 2 for position in positions), 1000))
        == [3] * 1000
    )
    assert next(positions) <= 4000 + 2 * transducer.lookahead + 1


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=200, deadline=None, database=None)
@given(text=st.text() | st.text("aAs'1 .\n<|>é\u0301"))
def test_encode_and_decode_match_reference_tokenizer(name, text):
    tokenizer, encoder, byte_table = loaded(name)
    ids = list(encoder.encode(text))
    decoder = StreamingDecoder(byte_table)
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    streamed_text = "".join(decoder.push([token]) for token in ids) + decoder.finish()
    assert streamed_text == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encodes_words_much_longer_than_lookahead(name):
    tokenizer, encoder, _ = loaded(name)
    for word in (
        generate_text(1, 8000).replace(" ", ""),
        "a" * 20_001,
        "-=" * 9000,
        "語" * 5000,
    ):
        assert len(word) > 5 * encoder.transducer.lookahead
        assert (
            list(encoder.encode(word))
            == tokenizer.encode(word, add_special_tokens=False).ids
        )


def test_decoder_buffers_partial_utf8_and_replaces_truncated_sequence():
    tokenizer, _, byte_table = loaded(BYTES)
    *prefix, last = tokenizer.encode("🦜").ids
    decoder = StreamingDecoder(byte_table)
    assert [
        decoder.push(prefix),
        decoder.push([last]),
        decoder.push(prefix),
        decoder.finish(),
    ] == ["", "🦜", "", "�"]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(resolve_tokenizer_path(BYTES).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError):
        StreamingEncoder(json.dumps(config))


@pytest.mark.parametrize("capacity", [0, 2**20])
def test_word_cache_preserves_token_ids(capacity):
    tokenizer, encoder, _ = loaded(WORDS)
    word_cache = WordCache(encoder.encode_all, capacity)
    texts = pa.array([generate_text(1, 99), *EDGE_CASE_TEXTS, generate_text(1, 200)])
    for batch in (texts[:4], texts[1:3], texts[2:], texts):
        assert word_cache.encode(batch).to_pylist() == [
            tokenizer.encode(text or "").ids for text in batch.to_pylist()
        ]


def test_byte_level_bpe_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 60_000)),
    ]
    path = resolve_tokenizer_path(BYTES)
    docs = with_conflicting_columns(documents(spark, rows))
    decoded_col = bpe_decode(spark, "ids", path)
    encoded_df = docs.withColumn("ids", bpe_encode(spark, "text", path))
    assert_same_rows(
        encoded_df.select("doc_id", decoded_col),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encoded_df.limit(0).select(decoded_col).collect() == []


def test_decode_as_text_skips_null_and_unknown_ids(spark):
    ids = loaded(WORDS)[0].encode("Naïve  reader").ids
    ids_df = spark.createDataFrame(
        [([-1, *ids, None, 10**6],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        bpe_decode(spark, "ids", resolve_tokenizer_path(WORDS), as_text=True)
    )
    assert_same_rows(decoded_df, [("naïve reader",), ("",), ("",)])


def test_corpus_digests_match_reference_tokenizer(spark, sample_data, tmp_path):
    tokenizer, expected = loaded(WORDS)[0], []
    texts = [*load_sample_texts(sample_data).values(), *EDGE_CASE_TEXTS, "ab" * 30_000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(bpe_round_trip(spark, str(tmp_path)), expected)
