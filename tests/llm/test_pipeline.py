"""Test that each corpus pipeline stage processes the previous stage's output."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows
from triagekit.llm.tokens import resolve_tokenizer_path
from triagekit.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels) -> str:
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 30_000)
    # The toxic terms are made up for this test.
    toxic = [
        (doc_id, f"{passage}\n{generate_text(doc_id + 50, 20)} quoxwit jaxworm")
        for doc_id in range(8)
    ]
    clean = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 140)] + [
        (None, generate_text(2, 80)),
        (20, None),
        (22, long_text),
    ]
    duplicates = [
        (21, ""),
        (23, long_text + " more"),
        clean[0],
        (141, clean[1][1].upper()),
    ]
    overlapping = [
        (doc_id, f"{generate_text(doc_id, 300)}\n{passage}") for doc_id in range(30, 40)
    ]
    passage_only = [(40, passage)]
    labels = [(doc_id, 1) for doc_id in range(6)] + [
        (doc_id, 0) for doc_id in [*range(30, 41), *range(100, 140)]
    ]
    sf_dir = write_tables(
        spark, tmp_path, toxic + clean + duplicates + overlapping + passage_only, labels
    )

    final_rows = (
        clean
        + overlapping[:1]
        + [(doc_id, generate_text(doc_id, 300)) for doc_id in range(31, 40)]
    )
    expected_by_stage = [
        clean + duplicates + overlapping + passage_only,
        clean + overlapping + passage_only,
        final_rows,
    ]
    docs = source_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, sf_dir), name)
        assert docs.dtypes == source_df.dtypes
        assert_same_rows(docs.select("doc_id", "text"), expected)
    assert (
        docs.filter(
            "n_chars != length(text) OR identity != 'identity' OR removed != 'removed'"
        ).count()
        == 0
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    token_counts = [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in final_rows
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, sf_dir).groupBy("doc_id").sum("n_tokens"),
        token_counts,
    )


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
