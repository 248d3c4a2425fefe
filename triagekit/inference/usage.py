"""Usage and latency reports built from the model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, percentile_approx

from triagekit.functions.columns import translate
from triagekit.functions.times import HOUR, to_calendar_date, floor_time
from triagekit.inference.calls import TASK_SETTINGS, TRANSIENT_ERRORS

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def summarize_model_usage(calls: DataFrame) -> DataFrame:
    """Count calls, errors, tokens and completions that hit the token limit, per task and hour."""
    token_limit = translate(
        "task", {task: settings.max_tokens for task, settings in TASK_SETTINGS.items()}
    )
    return calls.groupBy("task", floor_time("called_at", HOUR).alias("hour_start")).agg(
        count("*").alias("calls"),
        count("error_code").alias("errors"),
        count_if(col("error_code").isin(*TRANSIENT_ERRORS)).alias("retryable_errors"),
        *(
            coalesce(F.sum(token_col), lit(0)).alias(token_col)
            for token_col in ("input_tokens", "output_tokens")
        ),
        count_if(col("output_tokens") >= token_limit).alias("at_limit"),
    )


def summarize_model_latency(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency quantiles of successful calls per task and day, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        calls.filter("error_code IS NULL AND latency_ms IS NOT NULL")
        .groupBy("task", to_calendar_date("called_at").alias("called_date"))
        .agg(
            count("*").alias("calls"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )
