"""Grade reports: counts, pass rates, inter-grader agreement and repeatability.

All criteria are aggregated in wide format and unpivoted afterwards, so input rows are not duplicated per criterion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, expr, inline, rint, struct, try_divide

from triagekit.functions.columns import ColumnOrName, matching_names_csv
from triagekit.operators.grading import grade_replies
from triagekit.operators.rows import latest, get_latest_tickets
from triagekit.schemas import ALL_CRITERIA_MET, CRITERIA


def all_criteria_pass(missing_passes: bool = True) -> Column:
    """Return whether a reply meets all four criteria; a null grade passes if ``missing_passes`` is true."""
    predicate = "IS NOT FALSE" if missing_passes else "IS TRUE"
    return expr(" AND ".join(f"({name} {predicate})" for name in CRITERIA))


def with_appropriateness(grades: DataFrame) -> DataFrame:
    """Add the overall verdict, a strict verdict in which null grades fail, and ``failed_criteria``."""
    return grades.withColumns(
        {
            ALL_CRITERIA_MET: all_criteria_pass(),
            "strictly_appropriate": all_criteria_pass(missing_passes=False),
            "failed_criteria": matching_names_csv(
                {name: ~col(name) for name in CRITERIA}
            ),
        }
    )


def get_latest_grades(grades: DataFrame) -> DataFrame:
    """Return the four criterion grades from each ticket's latest grading."""
    latest_grades = latest(
        grades.filter("ticket_id IS NOT NULL"), ["ticket_id"], ["graded_at", "grade_id"]
    )
    return latest_grades.select("ticket_id", *CRITERIA)


def criterion_counts(
    grades: DataFrame, group_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return ``true_count`` and ``false_count`` per group for each ``criterion`` and for all four combined."""
    return _aggregate_by_criterion(
        grades.withColumn(ALL_CRITERIA_MET, all_criteria_pass()).groupBy(*group_cols),
        (*CRITERIA, ALL_CRITERIA_MET),
        true_count="count_if({0})",
        false_count="count_if(NOT {0})",
    )


def criterion_counts_long(grades: DataFrame) -> DataFrame:
    """Return :func:`criterion_counts` in long format for grouped charts: one row per criterion and ``verdict``."""
    return criterion_counts(grades).selectExpr(
        "criterion",
        "stack(2, true, true_count, false, false_count) AS (verdict, grades)",
    )


def evaluation_report(grades: DataFrame) -> DataFrame:
    """Return :func:`criterion_counts` with ``percentage_true`` rounded half-even to two decimals."""
    percentage = try_divide("true_count", col("true_count") + col("false_count")) * 100
    return criterion_counts(grades).withColumn(
        "percentage_true", rint(percentage * 100) / 100
    )


def pass_rates(grades: DataFrame, group_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Return ``graded``, ``passed`` and unrounded ``percentage_true`` per group and criterion. Supports streaming."""
    return _counts_to_rates(criterion_counts(grades, group_cols))


def compute_segment_pass_rates(
    tickets: DataFrame,
    grades: DataFrame,
    dimensions: Sequence[str] = ("product", "priority", "sentiment"),
) -> DataFrame:
    """Compute pass rates for every value of each dimension, using each ticket's latest grades."""
    graded_tickets = get_latest_tickets(tickets, *dimensions).join(
        get_latest_grades(grades), "ticket_id"
    )
    segments = graded_tickets.unpivot(
        list(CRITERIA), list(dimensions), "dimension", "segment"
    )
    return pass_rates(segments, ["dimension", "segment"])


def compute_rule_agreement(
    tickets: DataFrame, grades: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute the confusion matrix and agreement rate of rule-based versus stored grades, per criterion."""
    rule_grades = get_latest_tickets(
        grade_replies(tickets, terms), struct(*CRITERIA).alias("rule")
    )
    counts = _aggregate_by_criterion(
        rule_grades.join(get_latest_grades(grades), "ticket_id").groupBy(),
        CRITERIA,
        both_true="count_if(rule.{0} AND {0})",
        rule_only="count_if(rule.{0} AND NOT {0})",
        model_only="count_if(NOT rule.{0} AND {0})",
        both_false="count_if(NOT rule.{0} AND NOT {0})",
    )
    matches = col("both_true") + col("both_false")
    return counts.withColumn(
        "agreement", try_divide(matches, matches + col("rule_only") + col("model_only"))
    )


def compute_repeatability(grades: DataFrame) -> DataFrame:
    """Compute pairwise agreement between repeated gradings of the same ticket, per criterion.

    Pair counts are derived from each ticket's pass and fail counts, without enumerating the pairs.
    """
    verdict_counts = (
        grades.filter("ticket_id IS NOT NULL")
        .groupBy("ticket_id")
        .agg(
            *(
                expr(
                    f"struct(count_if({name}) AS yes, count_if(NOT {name}) AS no, count({name}) AS n) AS {name}"
                )
                for name in CRITERIA
            )
        )
    )
    return _aggregate_by_criterion(
        verdict_counts.groupBy(),
        CRITERIA,
        regraded_tickets="count_if({0}.n > 1)",
        flipped_tickets="count_if({0}.yes > 0 AND {0}.no > 0)",
        pairs="coalesce(sum({0}.n * ({0}.n - 1) div 2), 0)",
        agreeing_pairs="coalesce(sum({0}.n * ({0}.n - 1) div 2 - {0}.yes * {0}.no), 0)",
    ).withColumn("agreement", try_divide("agreeing_pairs", "pairs"))


def _aggregate_by_criterion(
    grouped: GroupedData, criteria: Sequence[str], **measures: str
) -> DataFrame:
    """Aggregate to one row per group and criterion. Each measure is a SQL aggregate with ``{0}`` for the criterion."""

    def build_criterion_struct(criterion: str) -> Column:
        fields = ", ".join(
            f"{measure.format(criterion)} AS {name}"
            for name, measure in measures.items()
        )
        return expr(f"struct('{criterion}' AS criterion, {fields})")

    return (
        grouped.agg(array(*map(build_criterion_struct, criteria)).alias("_rows"))
        .select("*", inline("_rows"))
        .drop("_rows")
    )


def _counts_to_rates(counts: DataFrame) -> DataFrame:
    passed = col("true_count")
    graded = passed + col("false_count")
    rates = {
        "graded": graded,
        "passed": passed,
        "percentage_true": try_divide(100 * passed, graded),
    }
    return counts.withColumns(rates).drop("true_count", "false_count")
