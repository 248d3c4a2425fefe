"""Store a tokenised corpus as binary files sorted by document id. See ``token_shards`` for the format.

Executors access the files through Arrow, so the location must be a shared mount, HDFS or a cloud store
that Arrow supports.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from triagekit.files import HadoopDirectory
from triagekit.llm.batches import slice_by_size, slice_texts_by_bytes
from triagekit.llm.token_shards import ShardReader, ShardWriter
from triagekit.llm.tokens import ENCODE_BATCH_BYTES, Encoder, pack_ids

TOKENS_PER_FILE = 2**28

_MANIFEST_SCHEMA = "part long, number long, file string, documents long, tokens long"
_DOCUMENTS_AT_ONCE, _TOKENS_AT_ONCE = 2**14, 2**20


def write_token_files(
    docs: DataFrame,
    location: str,
    encoder: Encoder,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Encode each text in full, append ``end_id``, and write the token ids to the new directory ``location``.

    The texts are range-partitioned by id in a single shuffle, and each task streams its partition into
    files of about ``file_tokens`` tokens; a document is never split. Each task attempt uses unique file
    names, and Spark commits a manifest listing only the files of successful attempts, so orphaned files
    from a lost executor are never read.

    A null or empty text is written as just the end id. Rows with a null id sort first, ties on id are
    broken by a hash of the text, and duplicate rows are kept. Empty input produces no token files.
    """
    directory = HadoopDirectory(docs.sparkSession, location)
    if directory.exists():
        raise FileExistsError(location)
    directory.create()
    uri = directory.uri()
    vocabulary_size = max(encoder.vocabulary_size, end_id + 1)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in slice_texts_by_bytes(
                batch["text"], min(ENCODE_BATCH_BYTES, file_tokens)
            ):
                ids = encoder.encode(batch["text"][rows])
                lengths = ids.value_lengths().to_numpy()
                yield batch["doc_id"][rows], lengths + 1, np.insert(
                    ids.flatten().to_numpy(), lengths.cumsum(), end_id
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        chunks = encode_batches(batches)
        for file_index, chunk in enumerate(chunks):
            name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.tokens"
            with filesystem.open_output_stream(f"{path}/{name}") as file:
                shard = ShardWriter(file, vocabulary_size)
                shard.append(*chunk)
                while shard.tokens < file_tokens and (next_chunk := next(chunks, None)):
                    shard.append(*next_chunk)
                shard.finish()
            entry = {
                "part": partition_id,
                "number": file_index,
                "file": name,
                "documents": shard.documents,
                "tokens": shard.tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    hashed_df = docs.select("doc_id", xxhash64("text").alias("content"), "text")
    sorted_df = hashed_df.repartitionByRange("doc_id", "content").sortWithinPartitions(
        "doc_id", "content"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        directory.child("manifest")
    )


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian 32-bit integers. Only
    the manifest, with one row per file, is shuffled.
    """
    directory = HadoopDirectory(spark, location)
    uri = directory.uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_document_batches(
                    ShardReader(file), entry["before"], packed
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        directory.child("manifest")
    )
    base_offset = F.sum("tokens").over(Window.orderBy("part", "number")) - col("tokens")
    files_df = manifest_df.select("file", base_offset.alias("before")).repartition(
        max(1, manifest_df.count())
    )
    return files_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _iter_document_batches(
    shard: ShardReader, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(shard), _DOCUMENTS_AT_ONCE):
        stop = min(start + _DOCUMENTS_AT_ONCE, len(shard))
        doc_ids = shard.doc_ids(start, stop)
        offsets = shard.offsets(start, stop)
        for rows in slice_by_size(np.diff(offsets), _TOKENS_AT_ONCE):
            boundaries = offsets[rows.start : rows.stop + 1]
            tokens = shard.tokens(boundaries[0], boundaries[-1]).astype(np.int32)
            ids = pa.ListArray.from_arrays(
                (boundaries - boundaries[0]).astype(np.int32), tokens
            )
            metadata = {
                "doc_id": doc_ids[rows],
                "start": base_offset + boundaries[:-1],
                "n_tokens": np.diff(boundaries),
            }
            yield pa.record_batch(metadata | {"ids": pack_ids(ids) if packed else ids})


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
