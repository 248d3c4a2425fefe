"""Queries that run each operator with production settings on a directory of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from triagekit.llm import toxicity
from triagekit.llm.bpe import bpe_encode_and_decode
from triagekit.llm.embeddings import embedding_groups
from triagekit.llm.license_templates import KEY_PHRASES
from triagekit.llm.licenses import scan_licenses
from triagekit.llm.minhash_join import minhash_groups
from triagekit.llm.packing import pack_documents
from triagekit.llm.simhash import simhash_groups
from triagekit.llm.substrings import remove_repeated_passages
from triagekit.llm.token_files import read_token_files, write_token_files
from triagekit.llm.tokens import build_hf_encoder, resolve_tokenizer_path
from triagekit.llm.toxicity_training import train_toxicity
from triagekit.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_policy,
    train_url_model,
)
from triagekit.sources.datasets import table_location
from triagekit.workspace import generate_scratch_path

END_OF_DOCUMENT_ID = 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_location(data_dir, table_name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions and the labels of matched key phrases and full notices.

    ``score`` is the fraction of the document's words covered by licence matches.
    """
    key_phrase_labels = [label for label, _ in KEY_PHRASES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    with_key_phrases = scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["label"].isin(key_phrase_labels)),
    )
    return with_key_phrases.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "covered_words / greatest(n_words, 1) AS score",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus the removed span and byte counts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, spans="removed").selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS removed_spans",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_corpus_toxicity_model(spark, data_dir))
    predicted = (
        (col("score") >= toxicity.DEFAULT_TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "n_hits", "n_misspelled", "n_quoted"
    )


def train_corpus_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the evaluation holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sequence's source document, token range, bucket, batch and slot."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        build_hf_encoder(spark, resolve_tokenizer_path()),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count, the minimum id in its group and whether deduplication keeps it."""
    groups = embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to a tree model trained on the policy."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages, URL_RULES, train_url_model(label_by_policy(pages, URL_RULES))
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's group, using verified Jaccard >= 0.8 on five-word shingles."""
    return minhash_groups(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        bpe_encode_and_decode(spark, "text", resolve_tokenizer_path()).alias("coded"),
    ).selectExpr(
        "doc_id",
        "length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.text, 256) AS decoded_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and token id checksum."""
    output_path = generate_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_path,
        build_hf_encoder(spark, resolve_tokenizer_path()),
        END_OF_DOCUMENT_ID,
    )
    tokenized_docs = read_token_files(spark, output_path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
