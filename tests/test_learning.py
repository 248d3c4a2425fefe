"""Tests for the ML models on holdout tickets and on small or edge-case datasets."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from tests.support.build import (
    append_table_file,
    make_envelope,
    make_df,
    read_rows,
    make_stream_record,
    make_warehouse_row,
    write_table,
)
from tests.support.compare import collect_sorted_rows, run_sql
from triagekit.learning.forecast import forecast_volume
from triagekit.learning.labels import predict_sentiment, train_priority, train_sentiment
from triagekit.learning.themes import discover_themes
from triagekit.learning.triage import enrich_by_learned_models
from triagekit.plans import learning
from triagekit.plans.intake import ticket_triage_learned
from triagekit.plans.statements import load_statement
from triagekit.schemas import CRITERIA, PRIORITIES, PROCESSED_TICKET, SCORE_COLUMNS
from triagekit.sources.datasets import read_table
from triagekit.sources.streams import StreamSource
from triagekit.streaming.intake import run_intake

HOLDOUT = pd.Timestamp(learning.HOLDOUT_START)


def read_latest_tickets(data_dir) -> pd.DataFrame:
    tickets_pdf = pd.DataFrame(read_rows(data_dir, "processed_tickets"))
    return tickets_pdf.sort_values("processed_at").drop_duplicates(
        "ticket_id", keep="last"
    )


def compute_lift(predictions_pdf: pd.DataFrame) -> float:
    """Return the accuracy gain over a majority-class baseline."""
    return (
        predictions_pdf.actual == predictions_pdf.predicted
    ).mean() - predictions_pdf.actual.value_counts(normalize=True).max()


def test_sentiment_model_beats_majority_baseline(spark, sample_data):
    predictions_pdf = learning.learn_sentiment(spark, sample_data / "sf0.01").toPandas()
    scores_pdf = predictions_pdf[list(SCORE_COLUMNS.values())]
    assert compute_lift(predictions_pdf) > 0.3
    assert scores_pdf.sum(axis=1).tolist() == pytest.approx([1] * len(predictions_pdf))
    assert (
        scores_pdf.idxmax(axis=1).str.removeprefix("sentiment_score_").str.upper()
        == predictions_pdf.predicted
    ).all()
    assert (
        read_latest_tickets(sample_data / "sf0.01")
        .merge(predictions_pdf, on="ticket_id")
        .submitted_at
        >= HOLDOUT
    ).all()


def test_priority_model_beats_majority_baseline(spark, sample_data):
    predictions_pdf = learning.learn_priority(spark, sample_data / "sf0.01").toPandas()
    assert compute_lift(predictions_pdf) > 0.3
    assert (
        predictions_pdf[predictions_pdf.actual == "HIGH"].predicted == "HIGH"
    ).mean() > 0.7
    assert predictions_pdf.high_probability.between(0, 1).all()


def test_routing_model_is_accurate_and_imputes_unknown_issue_types(spark, sample_data):
    predictions_pdf = learning.learn_issue_routing(
        spark, sample_data / "sf0.01"
    ).toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="actual")
    assert (labeled_pdf.actual == labeled_pdf.predicted).mean() > 0.9
    assert len(labeled_pdf) < len(predictions_pdf)
    assert set(predictions_pdf.predicted) <= {
        row["issue_type"] for row in read_rows(sample_data / "sf0.01", "issue_catalog")
    }


def test_reply_grader_meets_balanced_accuracy_threshold(spark, sample_data):
    predictions_pdf = learning.learn_reply_grader(
        spark, sample_data / "sf0.01"
    ).toPandas()
    assert (
        len(predictions_pdf)
        == len(CRITERIA)
        * (read_latest_tickets(sample_data / "sf0.01").submitted_at >= HOLDOUT).sum()
    )
    labeled_pdf = predictions_pdf.dropna(subset="actual")
    assert (labeled_pdf.actual == labeled_pdf.predicted).groupby(
        [labeled_pdf.criterion, labeled_pdf.actual]
    ).mean().mean() > 0.75


def test_unsupervised_themes_align_with_issue_types(spark, sample_data):
    themes_pdf = learning.discover_ticket_themes(
        spark, sample_data / "sf0.01"
    ).toPandas()
    purity = themes_pdf.groupby(["theme", "issue_type"]).size().groupby(
        "theme"
    ).max().sum() / len(themes_pdf)
    assert purity > themes_pdf.issue_type.value_counts(normalize=True).max() + 0.5
    for theme, cluster_pdf in themes_pdf.merge(
        read_latest_tickets(sample_data / "sf0.01"), on="ticket_id"
    ).groupby("theme"):
        [keywords], cluster_text = set(cluster_pdf.keywords), " ".join(
            [*cluster_pdf.subject.dropna(), *cluster_pdf.description.dropna()]
        )
        assert 0 <= theme < 40
        assert set(cluster_pdf.theme_tickets) == {len(cluster_pdf)}
        assert 0 < len(keywords.split()) <= 5
        assert all(word in cluster_text.lower() for word in keywords.split())


def test_theme_model_trains_on_all_tickets_with_bounded_partition_size(spark):
    # Synthetic data: 40 MB of text in one partition, mostly duplicates of one padded ticket.
    tickets_df = spark.range(400, numPartitions=1).selectExpr(
        "id",
        "if(id < 40, 'Invoice wrong', 'Login fails') AS subject",
        "repeat('0', 100000) AS description",
    )
    original_fit = KMeans.fit
    partition_row_counts = []

    def spy_fit(estimator, features_df):
        partition_row_counts.extend(
            row["count"]
            for row in features_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, features_df)

    with patch.object(KMeans, "fit", spy_fit):
        themes_df = discover_themes(tickets_df, themes=2)
    assert sum(partition_row_counts) == 400
    assert max(partition_row_counts) * 100_000 <= 16 * 2**20
    assert sorted(themes_df.select("id", "theme_tickets", "keywords").collect()) == [
        (
            (ticket_id, 40, "invoice wrong")
            if ticket_id < 40
            else (ticket_id, 360, "fails login")
        )
        for ticket_id in range(400)
    ]


def test_discover_themes_handles_empty_input(spark):
    themes_df = discover_themes(
        make_df(spark, "id long, subject string, description string", [])
    )
    assert (themes_df.columns, themes_df.count()) == (
        ["id", "theme", "theme_tickets", "keywords"],
        0,
    )


def test_forecast_beats_mean_baseline(spark, sample_data):
    forecast_pdf = learning.forecast_ticket_volume(
        spark, sample_data / "sf0.1"
    ).toPandas()
    train_pdf = read_latest_tickets(sample_data / "sf0.1").query(
        "submitted_at < @HOLDOUT"
    )
    hourly_means = train_pdf.priority.value_counts() / (
        (HOLDOUT - train_pdf.submitted_at.min().floor("D")) / pd.Timedelta(hours=1)
    )
    baseline_error = (
        (forecast_pdf.actual - forecast_pdf.priority.map(hourly_means)).abs().sum()
    )
    assert len(forecast_pdf) == len(PRIORITIES) * 336
    assert (
        forecast_pdf.actual - forecast_pdf.forecast
    ).abs().sum() < 0.65 * baseline_error


def test_forecast_extrapolates_weekly_seasonality_and_trend(spark):
    monday_counts = {
        datetime(2025, 1, 6, 9) + timedelta(weeks=week): 10 + 2 * week
        for week in range(4)
    }
    train_rows = [
        make_warehouse_row(submitted_at=monday, priority="HIGH")
        for monday, count in monday_counts.items()
        for _ in range(count)
    ]
    holdout_spike_rows = [make_warehouse_row(submitted_at=datetime(2025, 2, 4))] * 50
    forecast_df = forecast_volume(
        make_df(spark, PROCESSED_TICKET, train_rows + holdout_spike_rows),
        date(2025, 2, 3),
        hours=168,
    )
    assert forecast_df.filter("forecast > 0 OR actual > 0").orderBy(
        "hour_start"
    ).collect() == [
        ("HIGH", datetime(2025, 2, 3, 9), 0, pytest.approx(18)),
        ("NORMAL", datetime(2025, 2, 4), 50, 0),
    ]


def test_saved_model_is_case_insensitive_and_handles_unseen_and_null_text(
    spark, tmp_path
):
    examples = [
        ("awful mess", "NEGATIVE"),
        ("lovely work", "POSITIVE"),
        ("lovely", "unknown label"),
    ] * 10
    train_sentiment(
        make_df(spark, "description string, sentiment string", examples),
        tmp_path / "model",
    )
    texts_df = make_df(
        spark,
        "description string",
        [("AWFUL",), ("awful",), ("So lovely!",), ("数据",), (None,)],
    )
    uppercase_row, lowercase_row, positive_row, *other_rows = (
        predict_sentiment(texts_df, tmp_path / "model").drop("description").collect()
    )
    assert uppercase_row == lowercase_row
    assert (lowercase_row.predicted, positive_row.predicted) == ("NEGATIVE", "POSITIVE")
    assert all(None not in row for row in other_rows)


def test_intake_runs_with_learned_models(spark, tmp_path, awkward_data):
    negative_row = make_warehouse_row(
        description="awful mess", sentiment="NEGATIVE", priority="HIGH"
    )
    train_df = make_df(
        spark,
        PROCESSED_TICKET,
        [
            negative_row,
            make_warehouse_row(description="lovely work", sentiment="POSITIVE"),
        ]
        * 10,
    )
    model_paths = {
        "sentiment_model": tmp_path / "sentiment",
        "priority_model": tmp_path / "priority",
    }
    train_sentiment(train_df, model_paths["sentiment_model"])
    train_priority(train_df, model_paths["priority_model"])

    tickets = [
        make_envelope("A", description="An awful day."),
        make_envelope("B", description="Lovely!"),
        "not json",
    ]
    source = StreamSource(
        append_table_file(
            tmp_path,
            "ticket_stream",
            [make_stream_record(*item) for item in enumerate(tickets)],
        )
    )
    enrich = partial(
        enrich_by_learned_models,
        catalog=read_table(spark, awkward_data, "issue_catalog"),
        **model_paths,
    )
    stores = run_intake(spark, source, tmp_path / "store", tmp_path / "state", enrich)
    stored_rows = collect_sorted_rows(
        stores.current.read(), "ticket_id", "sentiment", "priority"
    )
    assert stored_rows == [("A", "NEGATIVE", "HIGH"), ("B", "POSITIVE", "NORMAL")]
    assert collect_sorted_rows(stores.alerts.read(), "ticket_id") == [("A",)]


def test_holdout_tickets_do_not_leak_into_training(spark, tmp_path):
    train_rows = [
        make_warehouse_row(f"E{i}", submitted_at=datetime(2025, 2, 16, 23, 59))
        for i in range(5)
    ]
    holdout_rows = [
        make_warehouse_row(f"L{i}", submitted_at=datetime(2025, 2, 17), priority="HIGH")
        for i in range(50)
    ]
    write_table(tmp_path, "processed_tickets", train_rows + holdout_rows)
    assert {row[1:3] for row in learning.learn_priority(spark, tmp_path).collect()} == {
        ("HIGH", "NORMAL")
    }


@pytest.mark.parametrize(
    "query",
    [
        learning.learn_priority,
        learning.learn_issue_routing,
        learning.learn_reply_grader,
        learning.discover_ticket_themes,
    ],
)
def test_edge_case_tickets_get_non_null_predictions(spark, awkward_data, query):
    predictions_pdf = query(spark, awkward_data).drop("actual", "issue_type").toPandas()
    assert len(predictions_pdf) > 0
    assert predictions_pdf.notna().all(axis=None)


def test_learned_triage_agrees_with_rule_based_sentiment_and_llm_priority(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    rows = ticket_triage_learned(spark, str(data_dir)).collect()
    rule_sentiments = dict(
        run_sql(
            f"SELECT sequence_no, sentiment FROM ({load_statement('sentiment_by_cues')})",
            data_dir,
        )
    )
    assert sorted(row.sequence_no for row in rows) == sorted(rule_sentiments)
    for row in rows:
        assert abs(sum(row[3:7]) - 1) < 1e-6 and row[
            f"sentiment_score_{row.sentiment.lower()}"
        ] == max(row[3:7])
        assert (
            row.alerted == (row.priority == "HIGH")
            and row.ticket_id in row.response_text
        )
    assert (
        sum(row.sentiment == rule_sentiments[row.sequence_no] for row in rows)
        / len(rows)
        >= 0.6
    )
    priority_levels = "HIGH", "MEDIUM", "NORMAL"
    priority_pairs = [
        (row.priority, row.logged_priority)
        for row in rows
        if row.logged_priority in priority_levels
    ]
    [(majority_class,)] = run_sql(
        "SELECT mode(priority) FROM processed_tickets", data_dir
    )
    assert (
        sum(
            (predicted == logged) - (majority_class == logged)
            for predicted, logged in priority_pairs
        )
        / len(priority_pairs)
        >= 0.2
    )
