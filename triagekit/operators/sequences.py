"""Order-dependent, per-key operations that avoid sorting all of a key's rows in one task.

Rows are range-partitioned by key and time into ranges of roughly equal size, so a hot key spans many
ranges even if its rows share a timestamp. Rows are sorted only within their range. State that crosses
range boundaries is computed from one summary row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from triagekit.functions.columns import ColumnOrName, is_true
from triagekit.functions.times import MINUTE, add_seconds, time_bucket_index
from triagekit.workspace import materialize

SLOT_SECONDS = 15 * MINUTE
_SLOTS_PER_ARRAY = 4096


def explode_slots(
    df: DataFrame, first_slot: ColumnOrName, last_slot: ColumnOrName, output_col: str
) -> DataFrame:
    """Explode each row into one row per slot from ``first_slot`` to ``last_slot``, in chunks to bound array size."""
    chunks = df.withColumn(
        "_page", explode(sequence(first_slot, last_slot, lit(_SLOTS_PER_ARRAY)))
    )
    chunk_end = least(col("_page") + _SLOTS_PER_ARRAY - 1, last_slot)
    return chunks.withColumn(output_col, explode(sequence("_page", chunk_end))).drop(
        "_page"
    )


def with_range_bucket(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_ranges: int | None = None
) -> DataFrame:
    """Add ``_range``, a range partition id that is non-decreasing in ``order_by`` and roughly balanced.

    ``num_ranges`` defaults to the number of shuffle partitions. Range boundaries are sampled, so the
    result is materialized to keep the ids stable across reads.
    """
    partitioned = (
        df.repartitionByRange(num_ranges, *order_by)
        if num_ranges
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("_range", spark_partition_id()), "ranges")


def find_value_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tiebreakers: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Find maximal runs of equal ``value_col`` per non-null key, ordered by ``time_col`` and ``tiebreakers``.

    Returns ``key``, ``run_no`` (1-based), ``value_col``, ``started_at``, ``next_started_at`` (null for
    the last run) and ``length``. Values are compared with null-safe equality.
    """
    running_window = (
        Window.partitionBy(key, "_range")
        .orderBy(time_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_value = lag(struct(value_col)).over(
        Window.partitionBy(key, "_range").orderBy(time_col, *tiebreakers)
    )
    partial_runs = (
        with_range_bucket(
            df.select(key, time_col, *tiebreakers, value_col).dropna(
                subset=[key, time_col]
            ),
            [key, time_col, *tiebreakers],
            num_ranges,
        )
        .withColumn("_opens", ~struct(value_col).eqNullSafe(previous_value))
        .withColumn("_piece", count_if("_opens").over(running_window))
        .groupBy(key, "_range", "_piece", value_col)
        .agg(F.min(time_col).alias("started_at"), count("*").alias("length"))
        .withColumn(
            "_next",
            lead("started_at").over(
                Window.partitionBy(key, "_range").orderBy("_piece")
            ),
        )
    )

    cross_range_window = Window.partitionBy(key).orderBy("_range")
    continues_run = col("_first").eqNullSafe(lag("_last").over(cross_range_window))
    range_summaries = (
        partial_runs.groupBy(key, "_range")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min("started_at").alias("_start"),
            min_by(struct(value_col), "_piece").alias("_first"),
            max_by(struct(value_col), "_piece").alias("_last"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_run.cast("long"))
        .select(
            key,
            "_range",
            (F.sum("_new_runs").over(cross_range_window) - col("_pieces")).alias(
                "_offset"
            ),
            lead("_start").over(cross_range_window).alias("_next_range"),
        )
    )

    next_start = coalesce("_next", "_next_range")
    return (
        partial_runs.join(range_summaries, [key, "_range"])
        .groupBy(key, (col("_offset") + col("_piece")).alias("run_no"), value_col)
        .agg(
            F.min("started_at").alias("started_at"),
            max_by(next_start, "_range").alias("next_started_at"),
            F.sum("length").alias("length"),
        )
    )


def summarize_streaks(
    df: DataFrame,
    key: str,
    time_col: str,
    flag_col: str,
    tiebreakers: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Summarize each key's streaks of consecutive rows where the non-null ``flag_col`` is true.

    Returns ``key``, ``rows``, ``longest_streak``, its ``streak_started_at`` (the earliest on ties) and
    ``current_streak``, the length of the streak ending at the last row. Only three streaks per range
    affect the result: the leading, the longest and the trailing one.
    """
    running_window = (
        Window.partitionBy(key, "_range")
        .orderBy(time_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    streak = struct(
        count_if(flag_col).alias("length"),
        F.min(when(col(flag_col), col(time_col))).alias("start"),
    )
    range_summaries = (
        with_range_bucket(
            df.select(key, time_col, *tiebreakers, flag_col),
            [key, time_col, *tiebreakers],
            num_ranges,
        )
        .withColumn("breaks", count_if(~col(flag_col)).over(running_window))
        .groupBy(key, "_range", "breaks")
        .agg(count("*").alias("rows"), streak.alias("streak"))
        .groupBy(key, "_range")
        .agg(
            F.sum("rows").alias("rows"),
            expr("max(breaks) > 0 AS broken"),
            expr("max(if(breaks = 0, streak, NULL)) AS opening"),
            expr("max_by(streak, struct(streak.length, -breaks)) AS longest"),
            expr("max_by(streak, breaks) AS closing"),
        )
    )
    # A range's trailing streak shares its number with the leading streaks that continue it in later ranges.
    earlier_ranges_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unpivot_expr = "stack(3, 0, opening, rows, 1, longest, 0L, 2, closing, 0L) AS (place, streak, rows)"
    return (
        range_summaries.withColumn(
            "first_no", 2 * count_if("broken").over(earlier_ranges_window)
        )
        .selectExpr(key, "first_no", "broken", unpivot_expr)
        .filter("broken OR place = 0")
        .groupBy(key, expr("first_no + place AS streak_no"))
        .agg(
            F.sum("rows").alias("rows"),
            expr("coalesce(sum(streak.length), 0) AS length"),
            F.min("streak.start").alias("start"),
        )
        .groupBy(key)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("length").alias("longest_streak"),
            expr("max_by(start, struct(length, -streak_no)) AS streak_started_at"),
            expr("max_by(length, streak_no) AS current_streak"),
        )
    )


def with_next_event(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    inclusive: bool = False,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``output_col`` to each probe row: the time of the next event with the same key (a forward as-of join).

    An event with the same timestamp as the probe matches only if ``inclusive``. Null keys match each other.
    """
    timeline = probes.withColumn("_probe", lit(True)).unionByName(
        events.selectExpr(key, time_col, f"{time_col} AS _event", "false AS _probe"),
        allowMissingColumns=True,
    )
    # On equal timestamps, events sort after probes if the match is inclusive, and before them otherwise.
    tiebreaker = col("_probe") != inclusive
    timeline = with_range_bucket(
        timeline, [key, time_col, tiebreaker, xxhash64(*probes.columns)], num_ranges
    )

    # Each range that contains probes gets one extra event: the earliest from any later range.
    later_ranges_window = (
        Window.partitionBy(key)
        .orderBy(desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_events = (
        timeline.groupBy(key, "_range")
        .agg(F.min("_event").alias("_first"), bool_or("_probe").alias("_probed"))
        .withColumn("_event", F.min("_first").over(later_ranges_window))
        .filter("_probed AND _event IS NOT NULL")
        .selectExpr(key, "_range", "_event", f"_event AS {time_col}", "false AS _probe")
    )

    descending_window = (
        Window.partitionBy(key, "_range")
        .orderBy(desc(time_col), tiebreaker.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(boundary_events, allowMissingColumns=True)
        .withColumn(output_col, F.min("_event").over(descending_window))
        .filter("_probe")
        .select(*probes.columns, output_col)
    )


def sessionize(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Replace each interval's ``start_col`` and ``end_col`` with the bounds of its session.

    A session groups a key's intervals that are at most ``gap_seconds`` apart. Time buckets are as wide as
    the gap, so all intervals starting in the same bucket share a session and only buckets need sorting.
    """
    bucketed = intervals.withColumn("_slot", time_bucket_index(start_col, gap_seconds))
    key_window = Window.partitionBy(key).orderBy("_slot")
    session_expiry = add_seconds(
        F.max(end_col).over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap_seconds,
    )
    session_window = Window.partitionBy(key, "_session")
    session_bounds = (
        bucketed.groupBy(key, "_slot")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
        .withColumn("_opens", is_true(col(start_col) > session_expiry))
        .withColumn("_session", count_if("_opens").over(key_window))
        .select(
            key,
            "_slot",
            F.min(start_col).over(session_window).alias(start_col),
            F.max(end_col).over(session_window).alias(end_col),
        )
    )
    return (
        bucketed.drop(start_col, end_col)
        .join(session_bounds, [key, "_slot"])
        .select(*intervals.columns)
    )
