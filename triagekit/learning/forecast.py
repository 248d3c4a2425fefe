"""Forecast hourly ticket volume as the product of trend, weekday, hour-of-day and priority factors.

The factors are the main effects of a Poisson model, which reduce to ratios of totals. Only the
first aggregation scans the tickets; later steps work on one row per priority and hour.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from triagekit.functions.times import (
    HOUR,
    time_bucket_index,
    time_bucket_start,
    time_literal,
)
from triagekit.operators.sequences import explode_slots
from triagekit.schemas import PRIORITIES
from triagekit.workspace import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY
# Full weeks of history required before the trend is applied.
_MIN_TREND_WEEKS = 3


def forecast_volume(
    tickets: DataFrame,
    start: date,
    hours: int = 2 * _HOURS_PER_WEEK,
    growth_limit: float = 2.0,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` ticket counts per priority and hour from ``start``, fitted on earlier tickets.

    The trend multiplier is clamped between ``1 / growth_limit`` and ``growth_limit``.
    """
    origin = time_bucket_index(time_literal(datetime.combine(start, time())), HOUR)
    counts = materialize(
        tickets.filter(col("priority").isin(*PRIORITIES))
        .groupBy(
            "priority", (time_bucket_index("submitted_at", HOUR) - origin).alias("hour")
        )
        .agg(count("*").alias("actual"))
        .filter(col("hour") < hours),
        "hourly-volume",
    )
    first_day = least(floor(F.min("hour") / _HOURS_PER_DAY), lit(0))
    calendar = explode_slots(
        counts.agg((first_day * _HOURS_PER_DAY).alias("first")),
        "first",
        lit(hours - 1),
        "hour",
    )
    grid = calendar.select(
        "first", "hour", explode(lit(list(PRIORITIES))).alias("priority")
    )
    grid = grid.join(counts, ["priority", "hour"], "left").fillna(0, ["actual"])
    grid = grid.selectExpr(
        "*",
        "if(hour < 0, actual, NULL) AS past",
        f"pmod(hour, {_HOURS_PER_DAY}) AS hour_of_day",
        f"pmod(floor(hour / {_HOURS_PER_DAY}), 7) AS weekday",
        f"floor(hour / {_HOURS_PER_WEEK}) AS week",
    )

    future = grid.filter("hour >= 0").withColumn("overall", _fit_level_and_trend(grid))
    for effect in ("priority", "hour_of_day", "weekday"):
        future = future.join(
            broadcast(grid.groupBy(effect).agg(avg("past").alias(f"by_{effect}"))),
            effect,
        )
    seasonality_sql = " * ".join(
        f"coalesce(try_divide(by_{season}, overall.mean), 1)"
        for season in ("hour_of_day", "weekday")
    )
    fitted = expr(
        "try_divide(overall.intercept + overall.slope * week, overall.weekly_mean)"
    )
    trend = coalesce(
        when(col("first") <= -_MIN_TREND_WEEKS * _HOURS_PER_WEEK, fitted), lit(1.0)
    )
    growth = greatest(least(trend, lit(growth_limit)), lit(1 / growth_limit))
    forecast = coalesce(
        col("by_priority") * expr(seasonality_sql) * growth, lit(0.0)
    ).alias("forecast")
    return future.select(
        "priority",
        time_bucket_start(origin + col("hour"), HOUR).alias("hour_start"),
        "actual",
        forecast,
    )


def _fit_level_and_trend(grid: DataFrame) -> Column:
    """Return a struct of the historical mean, plus the linear trend and mean computed over full weeks only."""
    volume = when(col("week") * _HOURS_PER_WEEK >= col("first"), col("past"))
    coefficients = regr_intercept(volume, "week").alias("intercept"), regr_slope(
        volume, "week"
    ).alias("slope")
    return grid.agg(
        struct(
            avg("past").alias("mean"), *coefficients, avg(volume).alias("weekly_mean")
        )
    ).scalar()
