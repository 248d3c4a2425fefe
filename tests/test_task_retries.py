"""Tests that a task retry repeats few model calls. Runs in a subprocess because it needs a session with task retries enabled."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

from triagekit.inference.calls import CallSettings
from triagekit.inference.model import Model, run_inference
from triagekit.inference.prompts import Prompt
from triagekit.schemas import STRING, record
from triagekit.session import build_session

NUM_ROWS = 60


def run_inference_with_task_failure(work_dir: str) -> None:
    call_log_path = Path(work_dir, "calls")

    def fake_model(request) -> str:
        with call_log_path.open("a") as log:
            print(request.prompt, file=log)
        if len(call_log_path.read_text().split()) == NUM_ROWS - 1:
            raise RuntimeError("planted failure")
        return f'{{"output": {{"echo": "{request.prompt}"}}}}'

    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{work_dir}/shared",
    }
    input_df = (
        build_session("local[2,2]", spark_conf)
        .range(NUM_ROWS)
        .selectExpr("string(id) AS id")
    )
    prompt = Prompt("Repeat this.", "{id}", record(echo=STRING))
    result_df = run_inference(
        input_df,
        Model(lambda: fake_model),
        prompt,
        CallSettings(0, 9, tasks=1, chunk_rows=10),
    )
    assert result_df.filter("output.echo = id").count() == result_df.count() == NUM_ROWS


def test_task_retry_reprocesses_only_in_flight_chunk(tmp_path):
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(
        [sys.executable, __file__, tmp_path], env=environment, check=True, timeout=300
    )
    call_counts = Counter((tmp_path / "calls").read_text().split())
    assert (
        len(call_counts) == NUM_ROWS
        and max(call_counts.values()) == 2
        and call_counts.total() <= NUM_ROWS + 20
    )


if __name__ == "__main__":
    run_inference_with_task_failure(sys.argv[1])
