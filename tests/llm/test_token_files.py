"""Tests for token file round trips, document ordering and the Elias-Fano index."""

from __future__ import annotations

import io
import math
import struct
import zlib

import numpy as np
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
from triagekit.llm.elias_fano import EliasFano, encode
from triagekit.llm.queries import token_file_round_trip
from triagekit.llm.token_files import read_token_files, write_token_files
from triagekit.llm.token_shards import ShardReader, ShardWriter
from triagekit.llm.tokens import build_hf_encoder, resolve_tokenizer_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 30), max_size=900))
def test_elias_fano_round_trips_sorted_lists(values):
    index = EliasFano(encode(np.array(sorted(values), np.uint64)))
    assert index.select(np.arange(len(index))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_size_is_near_optimal_with_large_gap():
    gaps = np.random.default_rng(0).integers(1, 2000, 100_000)
    gaps[50_000] = 10**8
    offsets = gaps.cumsum()
    encoded = encode(offsets)
    assert 8 * len(encoded) / len(offsets) < math.log2(gaps.mean()) + 2.25
    assert (EliasFano(encoded).select(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_rejects_unsorted_input_and_out_of_range_positions():
    with pytest.raises(ValueError):
        encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano(encode(np.array([1, 2]))).select([2])


def test_shard_reader_looks_up_documents_by_id_and_detects_truncation():
    buffer = io.BytesIO()
    doc_ids = [None, -(2**63), 5, 5, 2**63 - 1]
    writer = ShardWriter(buffer, vocabulary_size=100_000)
    writer.append(
        pa.array(doc_ids), np.array([1, 2, 1, 0, 1]), np.array([1, 2, 3, 99_999, 5])
    )
    writer.finish()
    reader = ShardReader(buffer)
    assert reader.doc_ids(0, 5).to_pylist() == doc_ids and reader.offsets(
        1, 4
    ).tolist() == [1, 3, 4, 4]
    assert [reader.document(doc_id).tolist() for doc_id in doc_ids[1:]] == [
        [2, 3],
        [99_999],
        [99_999],
        [5],
    ]
    with pytest.raises(KeyError):
        reader.document(6)
    # Deliberately corrupt the shard: missing tail, missing head and empty file.
    for truncated in (buffer.getvalue()[:-1], buffer.getvalue()[4:], b""):
        with pytest.raises(ValueError):
            ShardReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, setting, ids_of
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(1, 60_000)),
    ]
    rows += [(10**12 + i**3, generate_text(i, 30)) for i in range(60)]
    output_dir = tmp_path / "token files"
    encoder = build_hf_encoder(spark, resolve_tokenizer_path())
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(output_dir), encoder, end_id=2, file_tokens=500)
    files = sorted(output_dir.glob("*.tokens"))
    assert len(files) > 6
    assert np.memmap(files[0], "<u2", "r", shape=3).tolist() == ids_of("no id")

    (output_dir / "000000-0000-lost.tokens").write_bytes(
        b"what a failed attempt left behind"
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, ids_of(text)) for doc_id, text in rows
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), encoder, end_id=2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "none"),
        build_hf_encoder(spark, resolve_tokenizer_path()),
        2,
    )
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert not list(tmp_path.glob("none/*.tokens"))


def test_round_trip_checksums_match_reference_tokenizer(spark, sample_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_data).items()):
        token_ids = ids_of(text)
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        start += len(token_ids)
    assert_same_rows(
        token_file_round_trip(spark, str(sample_data / "sf0.001")), expected
    )
