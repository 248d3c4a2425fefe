"""Test that the CLI runs a corpus job, writes its output and cleans up intermediate files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_same_rows
from triagekit.files import HadoopDirectory
from triagekit.llm import __main__ as command
from triagekit.workspace import get_checkpoint_dir


def test_job_writes_output_without_overwriting_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    text = generate_text(1, 60)
    output_path = str(tmp_path / "result")
    checkpoint_dir = HadoopDirectory(spark, get_checkpoint_dir(spark))
    documents(spark, [(1, text), (2, f"{text}\nmore")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    initial_entries = checkpoint_dir.names()
    command.main(["repeated_passages", str(tmp_path), output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        command.main(["license_scan", str(tmp_path), output_path])
    assert_same_rows(
        spark.read.parquet(output_path).select("doc_id", "text"),
        [(1, text), (2, "more")],
    )
    assert checkpoint_dir.names() == initial_entries
