"""Batch inference with a pluggable language model and request deduplication."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pandas_udf,
    pmod,
    sha2,
    to_json,
    when,
    xxhash64,
)

from triagekit.inference.calls import CallSettings, Client, Request, call_with_retries
from triagekit.inference.completions import parse_completions
from triagekit.inference.prompts import Prompt
from triagekit.schemas import INT, STRING, record
from triagekit.session import set_default_arrow_batch_size
from triagekit.sources.tables import AppendTable, generate_batch_name
from triagekit.workspace import materialize, generate_scratch_path

_RESPONSE_SCHEMA = record(completion=STRING, attempts=INT, error_code=STRING)
_JOURNAL_ENTRY_SCHEMA = record(_RESPONSE_SCHEMA, request=STRING)

_journal_location: ContextVar[str | None] = ContextVar("journal_location", default=None)


@dataclass(frozen=True)
class Model:
    """A pluggable model backend.

    Attributes:
        connect: Client factory, called once per task on the executor.
        attach: Optional hook that adds a ``context`` string column, which is passed with each request.
    """

    connect: Callable[[], Client]
    attach: Callable[[DataFrame, CallSettings], DataFrame] | None = None


@contextmanager
def answers_kept_in(location: str) -> Iterator[None]:
    """Store the :func:`run_inference` response journal at ``location`` so a restarted job can resume from it."""
    reset_token = _journal_location.set(location)
    try:
        yield
    finally:
        _journal_location.reset(reset_token)


def run_inference(
    df: DataFrame,
    model: Model,
    prompt: Prompt,
    settings: CallSettings,
    where: str = "true",
) -> DataFrame:
    """Eagerly run inference on the rows matching ``where`` and parse the completions.

    Adds ``attempts``, ``error_code`` for failed calls, the parsed ``output`` and ``problem`` for parse
    errors. Requests are deduplicated and sent in chunks. Each chunk's responses are checkpointed to a
    journal, and journaled requests are never resent, so a failed task repeats only its partition of the
    current chunk. Python holds only a few megabytes in memory at a time, regardless of chunk size.
    """
    spark = df.sparkSession
    set_default_arrow_batch_size(spark)
    context_df = (
        model.attach(df, settings)
        if model.attach
        else df.withColumn("context", lit(None).cast(STRING))
    )
    request_json = to_json(
        array(lit(prompt.system_message), prompt.render(), "context")
    )
    keyed_df = materialize(
        context_df.withColumn("request", when(expr(where), sha2(request_json, 256))),
        "requests",
    )
    requests = keyed_df.filter("request IS NOT NULL").select(
        "request", prompt.render().alias("prompt"), "context"
    )

    journal = AppendTable(
        spark,
        _journal_location.get() or generate_scratch_path(spark, "answers"),
        _JOURNAL_ENTRY_SCHEMA,
    )
    pending_requests = requests.join(
        journal.read(), "request", "left_anti"
    ).dropDuplicates(["request"])
    response_col = _make_inference_udf(model.connect, prompt.system_message, settings)(
        "prompt", "context"
    ).alias("answer")
    for chunk in _split_into_chunks(
        pending_requests, math.ceil(requests.count() / settings.chunk_rows)
    ):
        partitioned_chunk = (
            chunk.repartition(settings.tasks, "request") if settings.tasks else chunk
        )
        journal.append(
            partitioned_chunk.select("request", response_col).select(
                "request", "answer.*"
            ),
            generate_batch_name(),
        )

    responses = keyed_df.join(journal.read(), "request", "left").select(
        *df.columns, *_RESPONSE_SCHEMA.names
    )
    return parse_completions(responses.fillna({"attempts": 0}), prompt.output).drop(
        "completion"
    )


def _split_into_chunks(requests: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Hash-partition requests into roughly equal chunks, stored sorted by chunk to enable data skipping."""
    chunked_df = requests.withColumn(
        "chunk", pmod(xxhash64("request"), lit(num_chunks))
    )
    if num_chunks > 1:
        chunked_df = materialize(
            chunked_df.repartition("chunk").sortWithinPartitions("chunk"), "chunks"
        )
    return (
        chunked_df.filter(col("chunk") == chunk_id) for chunk_id in range(num_chunks)
    )


def _make_inference_udf(
    connect: Callable[[], Client], system_message: str, settings: CallSettings
):
    response_columns = _RESPONSE_SCHEMA.names

    def predict_batches(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        client = connect()

        def call_model(prompt: str | None, context: str | None) -> tuple:
            if prompt is None:
                return None, 0, None
            request = Request(
                system_message,
                prompt,
                settings.temperature,
                settings.max_tokens,
                context,
            )
            return call_with_retries(client, request, settings.retry)

        with ThreadPoolExecutor(settings.threads) as pool:
            map_fn = pool.map if settings.threads > 1 else map
            for prompts, contexts in batches:
                yield pd.DataFrame(
                    list(map_fn(call_model, prompts, contexts)),
                    columns=response_columns,
                )

    # Mark the UDF nondeterministic so Spark does not duplicate or re-evaluate it within a plan.
    return pandas_udf(predict_batches, _RESPONSE_SCHEMA).asNondeterministic()
