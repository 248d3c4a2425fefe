"""Tests for prompts, model calls and retries. All models, responses and tokens are fake."""

from __future__ import annotations

import io
import json
import tracemalloc
import urllib.error
from dataclasses import replace
from unittest.mock import Mock, patch

import pytest

from tests.support.build import (
    make_envelope,
    make_df,
    read_rows,
    make_stream_record,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from triagekit.inference.calls import (
    CallSettings,
    ModelError,
    Request,
    RetryPolicy,
    call_with_retries,
)
from triagekit.inference.hosted import ChatEndpoint, configured_endpoint
from triagekit.inference.model import Model, run_inference
from triagekit.inference.prompts import Prompt
from triagekit.plans import enrichment
from triagekit.plans.statements import load_statement
from triagekit.schemas import LONG, STRING, record

REQUEST = Request("Be brief.", "Hello", temperature=0.5, max_tokens=9)


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        (["answer"], ("answer", 1, None)),
        (
            [ModelError("service"), ModelError("throttled"), "answer"],
            ("answer", 3, None),
        ),
        ([ModelError("runtime"), ModelError("denied"), "unused"], (None, 2, "denied")),
        ([ModelError("client")] * 5, (None, 4, "client")),
    ],
)
def test_retries_only_transient_errors_with_exponential_backoff(outcomes, expected):
    with patch("time.sleep") as mock_sleep:
        assert (
            call_with_retries(
                Mock(side_effect=outcomes), REQUEST, RetryPolicy(jitter=False)
            )
            == expected
        )
    assert [call.args[0] for call in mock_sleep.call_args_list] == [1, 2, 4][
        : expected[1] - 1
    ]


def test_backoff_uses_full_jitter():
    delays = [RetryPolicy().wait_seconds(2) for _ in range(500)]
    assert 0 <= min(delays) < 1 < 3 < max(delays) <= 4


def test_unexpected_client_exception_propagates():
    with pytest.raises(KeyError):
        call_with_retries(Mock(side_effect=KeyError), REQUEST, RetryPolicy())


def test_inference_calls_model_once_per_row_and_matches_responses_to_rows(
    spark, tmp_path
):
    def echo(request):
        word = request.prompt.split()[1]
        (tmp_path / word).touch(exist_ok=False)
        return f"Sure: {json.dumps({'output': {'echo': f'{request.system_message} {word}'}})}"

    prompt = Prompt(
        "Echo", "Say {word} {{in braces}}. {format_instructions}", record(echo=STRING)
    )
    input_df = make_df(
        spark, "word string", [(f"{{w{i}}}",) for i in range(40)] + [("skipped",)]
    )
    result_df = run_inference(
        input_df,
        Model(lambda: echo),
        prompt,
        CallSettings(0, 9, tasks=2, threads=4),
        where="word != 'skipped'",
    )
    responses = collect_sorted_rows(
        result_df.filter("problem IS NULL AND attempts = 1"), "word", "output.echo"
    )
    assert len(responses) == len(list(tmp_path.iterdir())) == 40
    assert all(response == f"Echo {word}" for word, response in responses)


def test_prompt_memory_per_task_is_bounded(spark):
    def measure_peak_memory(request):
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return json.dumps(
            {"output": {"held": peak_bytes, "length": len(request.prompt)}}
        )

    def connect():
        tracemalloc.start()
        return measure_peak_memory

    input_df = (
        spark.newSession()
        .range(1000)
        .selectExpr("id", "rpad(string(id), 40000, '.') AS text")
    )
    prompt = Prompt("Measure", "{text}", record(held=LONG, length=LONG))
    result_df = run_inference(
        input_df, Model(connect), prompt, CallSettings(0, 9, tasks=1)
    )
    ids, lengths, peak_bytes = zip(
        *collect_sorted_rows(result_df, "id", "output.length", "output.held"),
        strict=True,
    )
    assert sorted(ids) == list(range(1000))
    assert set(lengths) == {40000}
    assert 0 < max(peak_bytes) < 16 * 2**20


def test_endpoint_sends_request_with_token_from_environment(monkeypatch):
    monkeypatch.setenv("DESK_TOKEN", "made-up-token")
    mock_send = Mock(
        return_value=io.BytesIO(b'{"choices": [{"message": {"content": "Hi"}}]}')
    )
    assert (
        ChatEndpoint(
            "https://models.example/chat", "small", "DESK_TOKEN", send=mock_send
        ).complete(REQUEST)
        == "Hi"
    )
    [http_request] = mock_send.call_args.args
    assert http_request.get_header("Authorization") == "Bearer made-up-token"
    assert json.loads(http_request.data) == {
        "model": "small",
        "temperature": 0.5,
        "max_tokens": 9,
        "messages": [
            {"role": "system", "content": "Be brief."},
            {"role": "user", "content": "Hello"},
        ],
    }


@pytest.mark.parametrize(
    ("outcome", "error_code"),
    [
        (urllib.error.HTTPError("", 429, "", None, None), "throttled"),
        (urllib.error.HTTPError("", 503, "", None, None), "service"),
        (urllib.error.HTTPError("", 403, "", None, None), "denied"),
        (urllib.error.HTTPError("", 400, "", None, None), "rejected"),
        (urllib.error.URLError("refused"), "client"),
        (TimeoutError(), "timeout"),
        (io.BytesIO(b"<html>"), "runtime"),
    ],
)
def test_endpoint_failures_map_to_call_log_error_codes(outcome, error_code):
    with pytest.raises(ModelError, match=error_code):
        ChatEndpoint(
            "https://models.example/chat", "small", send=Mock(side_effect=[outcome])
        ).complete(REQUEST)


def test_enrichment_calls_configured_endpoint_for_sentiment_then_reply(
    spark, tmp_path, setting
):
    def fake_send(request, timeout):
        prompt = json.loads(request.data)["messages"][1]["content"]
        if "SentimentScore" in prompt:
            output = {
                "Sentiment": "MIXED",
                "SentimentScore": {
                    "Mixed": 1,
                    "Negative": 0,
                    "Neutral": 0,
                    "Positive": 0,
                },
            }
        else:
            output = {
                "customer_response": str("Sentiment: MIXED" in prompt),
                "priority": "HIGH",
                "priority_reasoning": "-",
            }
        content = (
            "I cannot say." if "baffling" in prompt else json.dumps({"output": output})
        )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": content}}]}).encode()
        )

    tickets = [
        make_envelope("A"),
        make_envelope("B", description="baffling"),
        make_envelope(None),
    ]
    write_table(
        tmp_path,
        "ticket_stream",
        [make_stream_record(*item) for item in enumerate(tickets)],
    )
    setting("spark.triagekit.model.url", "https://models.example/chat")
    setting("spark.triagekit.model.name", "small")
    setting("spark.triagekit.model.concurrentCalls", 2)
    with patch.object(
        enrichment,
        "configured_endpoint",
        return_value=replace(configured_endpoint(spark), send=fake_send),
    ):
        enriched_df = enrichment.hosted_model_enrichment(spark, tmp_path)
    assert collect_sorted_rows(
        enriched_df,
        "ticket_id",
        "sentiment",
        "response_text",
        "failed_step",
        "reason",
        "answered_by",
    ) == [
        ("A", "MIXED", "True", None, None, "small"),
        ("B", None, None, "sentiment", "bad_completion", "small"),
    ]


def test_enrichment_without_endpoint_falls_back_to_logged_responses(
    spark, awkward_data
):
    enriched_df = enrichment.hosted_model_enrichment(spark, awkward_data)
    columns = ["sequence_no", "attempts", "response_text", "priority"]
    expected_sql = f"SELECT {', '.join(columns)}, 'cue phrases', 'call log' FROM ({load_statement('ticket_triage_with_model')})"
    assert_same_rows(
        enriched_df.select(*columns, "sentiment_by", "answered_by"),
        run_sql(expected_sql, awkward_data),
    )


def test_reply_prompts_include_full_ticket_context_verbatim(spark, awkward_data):
    documents = {
        row["execution_id"]: row
        for row in read_rows(awkward_data, "workflow_documents")
    }
    rendered = enrichment.render_reply_prompts(spark, awkward_data).collect()
    assert len(rendered) == len(documents)
    assert len({row.system_message for row in rendered}) == 1
    for row in rendered:
        ticket = documents[row.execution_id]["ticket"]
        sentiment_result = documents[row.execution_id]["sentiment_result"] or {}
        data = ticket["data"] or {}
        fields = (
            data
            | (data.get("customer_contact_information") or {})
            | (data.get("product_issue_information") or {})
        )
        expected_context = {
            "Subject": fields.get("subject"),
            "Description": fields.get("description"),
            "Customer Full Name": fields.get("full_name"),
            "Company": fields.get("company"),
            "Sentiment": sentiment_result.get("Sentiment") or "NEUTRAL",
            "Product": fields.get("product"),
            "Issue Type": fields.get("issue_type"),
            "Ticket ID": ticket["ticketId"],
        }
        assert row.ticket_context == "\n".join(
            f"{label}: {value or ''}" for label, value in expected_context.items()
        )
        parts = [
            row.ticket_context,
            "Guidelines",
            "Examples",
            '"output"',
            "customer_response",
            "priority_reasoning",
        ]
        assert sorted(parts, key=row.prompt.index) == parts


def test_grading_prompts_include_subject_description_and_reply_for_complete_lines(
    spark, awkward_data
):
    texts_sql = f"SELECT line_id, subject, description, response_text FROM ({load_statement('shared/exported_tickets')})"
    complete_lines = {
        line_id: texts
        for line_id, *texts in run_sql(texts_sql, awkward_data)
        if None not in texts
    }
    prompts = dict(
        collect_sorted_rows(
            enrichment.render_grading_prompts(spark, awkward_data), "line_id", "prompt"
        )
    )
    assert prompts.keys() == complete_lines.keys()
    assert all(
        "Subject: {}\nDescription: {}\nReply: {}\n".format(*complete_lines[line_id])
        in prompts[line_id]
        for line_id in prompts
    )


def test_ticket_prompts_include_assigned_scenario_and_mood(spark, awkward_data):
    rendered = enrichment.render_ticket_prompts(spark, awkward_data).collect()
    assert sorted(row.ticket_id for row in rendered) == sorted(
        {row["ticket_id"] for row in read_rows(awkward_data, "processed_tickets")}
    )
    assert all(
        f'"{row.issue_type}" in the product "{row.product}"' in row.prompt
        for row in rendered
    )
    assert all(f"mood is {row.mood}." in row.prompt for row in rendered)
