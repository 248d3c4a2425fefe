"""Tests that skew-handling operators match naive per-key implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.build import make_timestamp, make_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.operators import graphs, joins, rows, sequences
from triagekit.operators.alerts import throttle
from triagekit.operators.quantiles import exact_percentiles

EVENT_SCHEMA = "key string, time timestamp_ntz, tie int, value boolean"


def generate_skewed_events(seed: int, values: list, num_rows: int = 400) -> list[tuple]:
    """Return rows sorted by key, time and tiebreaker. About half share one hot key, and many share a timestamp."""
    rng = Random(seed)
    keys = ["hot"] * 12 + [f"key-{i}" for i in range(12)]
    return sorted(
        (
            rng.choice(keys),
            make_timestamp(rng.randrange(60) * 5),
            tiebreaker,
            rng.choice(values),
        )
        for tiebreaker in range(num_rows)
    )


def group_runs_by_key(sorted_events: list[tuple]) -> dict[str, list[list[tuple]]]:
    by_key = groupby(sorted_events, lambda row: row[0])
    return {
        key: [list(run) for _, run in groupby(group, lambda row: row[3])]
        for key, group in by_key
    }


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_find_value_runs(spark, ranges):
    events = generate_skewed_events(1, [True, True, True, False, None])
    expected = []
    for key, runs in group_runs_by_key(events).items():
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (key, i + 1, run[0][3], starts[i], starts[i + 1], len(run))
            for i, run in enumerate(runs)
        ]
    assert_same_rows(
        sequences.find_value_runs(
            make_df(spark, EVENT_SCHEMA, events),
            "key",
            "time",
            "value",
            ["tie"],
            ranges,
        ),
        expected,
    )


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_summarize_streaks(spark, ranges):
    events = [
        ("calm", make_timestamp(), 0, False),
        *generate_skewed_events(2, [True] * 5 + [False]),
    ]
    expected = []
    for key, runs in group_runs_by_key(events).items():
        longest_run = max((run for run in runs if run[0][3]), key=len, default=[])
        current_length = len(runs[-1]) if runs[-1][0][3] else 0
        expected.append(
            (
                key,
                sum(map(len, runs)),
                len(longest_run),
                longest_run[0][1] if longest_run else None,
                current_length,
            )
        )
    result_df = sequences.summarize_streaks(
        make_df(spark, EVENT_SCHEMA, events), "key", "time", "value", ["tie"], ranges
    )
    assert_same_rows(result_df, expected)


def test_hot_key_with_one_timestamp_is_split_across_range_buckets(spark):
    input_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 3000, id) AS key", "0 AS time", "id AS tie"
    )
    bucketed_rows = collect_sorted_rows(
        sequences.with_range_bucket(input_df, ["key", "time", "tie"], 12),
        "key",
        "tie",
        "_range",
    )
    bucket_ids = [bucket_id for *_, bucket_id in sorted(bucketed_rows)]
    assert len(bucket_ids) == 6000 and bucket_ids == sorted(bucket_ids)
    assert max(Counter(bucket_ids).values()) < 1000


@pytest.mark.parametrize("ranges", [1, 60])
@pytest.mark.parametrize("inclusive", [False, True])
def test_with_next_event(spark, inclusive, ranges):
    probes = [*generate_skewed_events(3, [True]), (None, make_timestamp(), 0, True)]
    events = [
        *generate_skewed_events(4, [True], 40),
        (None, make_timestamp(999), 0, True),
    ]

    def find_next_event_time(key, time):
        later_times = (
            event[1]
            for event in events
            if event[0] == key and (event[1] > time or (inclusive and event[1] == time))
        )
        return min(later_times, default=None)

    result_df = sequences.with_next_event(
        make_df(spark, EVENT_SCHEMA, probes),
        make_df(spark, EVENT_SCHEMA, events),
        "key",
        "time",
        "next",
        inclusive,
        ranges,
    )
    assert_same_rows(
        result_df, [(*probe, find_next_event_time(*probe[:2])) for probe in probes]
    )


def test_explode_slots_handles_range_spanning_multiple_arrays(spark):
    slots_df = sequences.explode_slots(
        make_df(spark, "low long, high long", [(5, 10_000), (3, 3)]),
        "low",
        "high",
        "slot",
    )
    assert collect_sorted_rows(slots_df, "slot") == [
        (slot,) for slot in [3, *range(5, 10_001)]
    ]


def test_exact_percentiles(spark):
    rng = Random(5)
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    groups = {
        "hot": [rng.randrange(200) for _ in range(700)],
        None: [9, 3],
        "flat": [4] * 100,
        "single": [0],
    }
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    result_df = exact_percentiles(
        make_df(spark, "key string, value long, count long", counts),
        ["key"],
        "value",
        percentiles,
        3,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_find_roots_handles_long_chain_and_high_degree_node(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    star = [(node, 1000) for node in range(1001, 1100)]
    expected = [(node, parent, 0, node) for node, parent in chain] + [
        (node, parent, 1000, 1) for node, parent in star
    ]
    assert_same_rows(
        graphs.find_roots(make_df(spark, "node int, parent int", chain + star)),
        expected,
    )


@pytest.mark.parametrize("size_limit", [0, 2**20])
def test_connected_components(spark, setting, size_limit):
    setting(joins.BROADCAST_LIMIT_CONF_KEY, size_limit)
    rng = Random(6)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, node) for node in range(100, 130)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    components = {node: {node} for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = components[node] | components[neighbor]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(make_df(spark, "node int, other int", edges)),
        expected,
    )


@pytest.mark.parametrize("fold_limit", [30, 10**6])
def test_throttle_with_fold_and_pointer_traversal_strategies(spark, fold_limit):
    rng = Random(7)
    alerts = [
        (
            i,
            rng.choice(["hot", "hot", None, None, f"p{i % 9}"]),
            f"T{i}",
            make_timestamp(rng.randrange(90) * 5),
        )
        for i in range(300)
    ]
    sent_by_product = defaultdict(list)
    for alert in sorted(alerts, key=lambda alert: (alert[3], alert[0])):
        sent_alerts = sent_by_product[alert[1]]
        if sent_alerts and alert[3] < sent_alerts[-1][3] + timedelta(minutes=30):
            sent_alerts[-1][4] += 1
        else:
            sent_alerts.append([*alert, 0])
    alerts_df = make_df(
        spark,
        "execution_id long, product string, ticket_id string, processed_at timestamp_ntz",
        alerts,
    )
    assert_same_rows(
        throttle(alerts_df, fold_limit=fold_limit),
        [row for group in sent_by_product.values() for row in group],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    spark, setting, how
):
    facts_df = spark.range(0, 300, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 11, 5)) AS key"
    )
    lookup_df = spark.range(7).selectExpr("id AS key", "id * 10 AS value")
    assert joins.fits_broadcast(lookup_df)
    setting(joins.BROADCAST_LIMIT_CONF_KEY, 0)
    assert not joins.fits_broadcast(lookup_df)
    assert_same_rows(
        joins.lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("size_limit", [0, 2**20])
def test_tiled_join_matches_plain_join_with_skew_on_either_side(
    spark, setting, size_limit
):
    setting(joins.BROADCAST_LIMIT_CONF_KEY, size_limit)
    row_counts = {
        "both": (40, 25),
        "left": (30, 1),
        "right": (2, 30),
        "lonely": (30, 0),
        "calm": (3, 2),
        None: (20, 20),
    }
    left_df, right_df = (
        make_df(
            spark,
            f"key string, {col_name} int",
            [(key, i // 2) for key in row_counts for i in range(row_counts[key][side])],
        )
        for side, col_name in enumerate(["one", "other"])
    )
    assert_same_rows(
        joins.join_in_tiles(left_df, right_df, ["key"], "one", "other", 8),
        left_df.join(right_df, "key"),
    )


@pytest.mark.parametrize("size_limit", [0, 2**20])
def test_with_group_totals(spark, setting, size_limit):
    setting(joins.BROADCAST_LIMIT_CONF_KEY, size_limit)
    input_df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 5) AS key", "id")
    result_df = joins.with_group_totals(
        input_df, ["key"], "id", least=(F.min, "id"), size=(F.sum, lit(1))
    )
    assert_same_rows(
        result_df,
        input_df.selectExpr(
            "*", "min(id) OVER (PARTITION BY key)", "count(*) OVER (PARTITION BY key)"
        ),
    )


def test_dense_index_is_contiguous_and_independent_of_partitioning(spark):
    indexed_df, row_count = rows.with_dense_index(spark.range(500), "id", "number")
    assert row_count == 500
    assert collect_sorted_rows(indexed_df, "number") == [(i,) for i in range(500)]
    assert_same_rows(
        indexed_df,
        rows.with_dense_index(spark.range(500).repartition(7), "id", "number")[0],
    )
