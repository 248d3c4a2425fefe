"""Build training batches from raw documents: filter toxicity, deduplicate documents and passages, then pack.

Every stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from triagekit.llm.frames import unique_column_name
from triagekit.llm.packing import pack_documents
from triagekit.llm.queries import train_corpus_toxicity_model, read_corpus_table
from triagekit.llm.simhash import drop_near_duplicates
from triagekit.llm.substrings import remove_repeated_passages
from triagekit.llm.tokens import build_hf_encoder, resolve_tokenizer_path
from triagekit.llm.toxicity import drop_toxic
from triagekit.workspace import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.3, using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. The score depends only on the text, so duplicate rows get the same
    result and nulls in other columns have no effect.
    """
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Groups are connected components of SimHashes (3-word shingles) within Hamming distance 2.
    Duplicate rows collapse to one row, as do all null, empty and blank texts together. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, keeping the first by id and position, and drop documents that become empty.

    ``n_chars`` is recomputed where the text changed. All other rows pass through unchanged, including
    null and empty texts. Duplicate rows get the same result, and null ids sort last.
    """
    spans_col = unique_column_name(docs, "removed")
    is_modified = size(spans_col) > 0
    deduped_df = remove_repeated_passages(docs, spans=spans_col)
    updated_df = deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    return updated_df.filter(~is_modified | (col("text") != "")).drop(spans_col)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with its length bucket and batch; see ``packing.pack_lengths``.

    Long texts are split into multiple sequences, duplicate rows are packed once per occurrence, and a
    text with no tokens gets a row with a null batch id.
    """
    return pack_documents(docs, build_hf_encoder(spark, resolve_tokenizer_path()))


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
