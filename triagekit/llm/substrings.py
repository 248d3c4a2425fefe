"""Substring deduplication: remove passages whose content-defined chunks occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from triagekit.llm.batches import iter_text_bytes, slice_texts_by_bytes
from triagekit.llm.chunking import Chunker
from triagekit.llm.frames import unique_column_name
from triagekit.session import set_default_arrow_batch_size
from triagekit.workspace import materialize

# `place` packs the start offset (high 32 bits) and length (low 32 bits). Known duplicates have a null digest.
_CHUNK_SCHEMA = "doc_id long, content int, place long, high long, low long"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_LOCAL_DEDUP_BYTES = 8 * 2**20


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker(), spans: str | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each chunk from ``text``, preserving all rows and columns.

    Occurrences are ordered by document id, then by offset. Duplicates of at least
    ``chunker.passage_words`` words are always detected, and those shorter than
    ``chunker.stretch_words`` are never removed. Complete lines are removed in full; if a passage starts
    or ends mid-line, the words beyond its outermost chunk boundary are kept. ``spans`` names an optional
    output column with the ``start`` and ``end`` of each removed span, as byte offsets in the original UTF-8.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty. Null ids are
    ordered last, and ties on id are broken by a hash of the text. Rows with the same id and text are
    treated as one document, so they are not deduplicated against each other.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs, "identity")
    found_col = unique_column_name(docs, "found")
    doc_key = struct("doc_id", F.hash("text").alias("content"))
    duplicates = materialize(_find_duplicate_chunks(docs, chunker), "repeats").toDF(
        temp_col, found_col
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text string, spans array<struct<start: int, end: int>>"
    )
    joined = docs.withColumn(temp_col, doc_key).join(duplicates, temp_col, "left")
    # Only send texts with duplicates to Python. asNondeterministic stops Spark inlining the UDF into later filters.
    result = remove_spans_udf.asNondeterministic()(
        when(col(found_col).isNotNull(), col("text")), found_col
    )
    with_result = joined.withColumn(temp_col, result).drop(found_col)
    span_columns = {spans: col(temp_col)["spans"]} if spans else {}
    return with_result.withColumns(
        {"text": coalesce(col(temp_col)["text"], "text"), **span_columns}
    ).drop(temp_col)


def _find_duplicate_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the sorted, packed spans of chunks whose digest occurred earlier, for each document that has any.

    Each task first deduplicates its chunks locally, several megabytes of text at a time, so each slice
    contributes only one candidate per digest, however many documents share a passage. The other chunks are
    known duplicates, which are merged into one row per passage and spread evenly across shuffle partitions.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _LOCAL_DEDUP_BYTES):
                yield from _iter_chunk_batches(batch[row_slice], chunker)

    chunks = docs.select("doc_id", F.hash("text").alias("content"), "text").mapInArrow(
        hash_chunks, _CHUNK_SCHEMA
    )
    salted = chunks.withColumn(
        "high", coalesce("high", xxhash64("doc_id", "content", "place"))
    )
    digest_window = Window.partitionBy("high", "low").orderBy(
        asc_nulls_last("doc_id"), "content", "place"
    )
    duplicates = salted.withColumn("turn", rank().over(digest_window)).filter(
        "low IS NULL OR turn > 1"
    )
    duplicates_by_doc = duplicates.groupBy("doc_id", "content").agg(
        sort_array(collect_set("place")).alias("found")
    )
    return duplicates_by_doc.select(
        struct("doc_id", "content").alias("identity"), "found"
    )


def _iter_chunk_batches(
    docs: pa.RecordBatch, chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's first occurrence in ``docs`` with its 128-bit digest, then the merged duplicate spans."""
    docs = docs.sort_by([("doc_id", "ascending"), ("content", "ascending")])
    doc_keys = zip(docs["doc_id"].to_pylist(), docs["content"].to_pylist(), strict=True)
    starts = []
    ends = []
    digests = []
    previous_key = None
    for doc_index, (doc_key, text) in enumerate(
        zip(doc_keys, iter_text_bytes(docs["text"]), strict=True)
    ):
        start, end = chunker.stretches(b"" if doc_key == previous_key else text)
        chunks = map(text.__getitem__, map(slice, start.tolist(), end.tolist()))
        digests.append(b"".join(map(xxhash.xxh3_128_digest, chunks)))
        # Pack the document index into the high 32 bits so all documents share one ordered offset space.
        starts.append((doc_index << 32) + start)
        ends.append((doc_index << 32) + end)
        previous_key = doc_key
    start = np.concatenate(starts)
    end = np.concatenate(ends)
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    order = np.lexsort((start, high))
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    yield _build_chunk_batch(
        docs,
        start[is_first],
        end[is_first],
        pa.array(high[is_first]),
        pa.array(low[is_first]),
    )
    start, end = _merge_intervals(start[~is_first], end[~is_first])
    null_digests = pa.nulls(len(start), pa.int64())
    yield _build_chunk_batch(docs, start, end, null_digests, null_digests)


def _build_chunk_batch(
    docs: pa.RecordBatch,
    start: np.ndarray,
    end: np.ndarray,
    high: pa.Array,
    low: pa.Array,
) -> pa.RecordBatch:
    doc_index, offset = np.divmod(start, 2**32)
    key_columns = {
        "doc_id": docs["doc_id"].cast(pa.int64()).take(doc_index),
        "content": docs["content"].take(doc_index),
    }
    return pa.record_batch(
        key_columns | {"place": (offset << 32) + end - start, "high": high, "low": low}
    )


def _merge_intervals(
    start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in ascending order."""
    start, end = np.sort(start), np.sort(end)
    gaps = np.flatnonzero(start[1:] > end[:-1])
    return np.concatenate([start[:1], start[gaps + 1]]), np.concatenate(
        [end[gaps], end[-1:]]
    )


def _remove_spans_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    starts, lengths = np.divmod(found.values.to_numpy(), 2**32)
    ends = starts + lengths
    for text, (first, stop) in zip(
        iter_text_bytes(texts), pairwise(found.offsets.to_numpy().tolist()), strict=True
    ):
        spans = _merged(
            text,
            zip(starts[first:stop].tolist(), ends[first:stop].tolist(), strict=True),
        )
        cleaned_texts.append(_remove_spans(text, spans) if spans else None)
        removed_spans.append(spans)
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(removed_spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def _merged(
    text: bytes, chunk_spans: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are separated only by whitespace."""
    spans: list[tuple[int, int]] = []
    for start, end in chunk_spans:
        if spans and not text[spans[-1][1] : start].strip():
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove ``spans`` from ``text``, keeping the whitespace from whichever side of a span has more newlines."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    output_parts: list[bytes] = []
    for start, end in zip(boundaries[::2], boundaries[1::2], strict=True):
        segment = text[start:end]
        stripped = segment.lstrip()
        if stripped and output_parts:
            previous = output_parts.pop()
            previous_stripped = previous.rstrip()
            separator = max(
                previous[len(previous_stripped) :],
                segment[: -len(stripped)],
                key=lambda space: space.count(b"\n"),
            )
            output_parts += [previous_stripped, separator, stripped]
        elif stripped:
            output_parts.append(stripped if start else segment)
    cleaned_text = b"".join(output_parts)
    return cleaned_text if text[spans[-1][1] :].strip() else cleaned_text.rstrip()
