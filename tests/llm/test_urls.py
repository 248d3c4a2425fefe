"""Tests for URL filtering: rule precedence, boosted-tree predictions on unseen URLs and JVM-only execution.

All URLs are synthetic test data.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.llm import urls
from triagekit.llm.boosting import BoostingParams, fit_boosted_trees
from triagekit.llm.queries import URL_RULES, url_verdicts
from triagekit.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_policy,
    train_url_model,
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string")


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        spark.createDataFrame([("http://a.test/", None)], "url string, blocked boolean")
    )


def invented_url(number: int) -> tuple[str, bool]:
    rng, (domain, *segments) = random.Random(number), generate_text(number, 8).split()
    host = f"www.{domain}.{rng.choice(['test', 'example'])}"
    path = "/".join(segments[: rng.randint(0, 3)])
    blocked_urls = [
        f"http://{rng.getrandbits(48):x}.test/{path}",
        f"http://{domain}.invalid/{path}",
        f"http://{host}/{path}/setup.exe",
        f"http://{host}/{path}?" + "&".join(f"{key}=1" for key in segments[:5]),
    ]
    return (
        (rng.choice(blocked_urls), True)
        if number % 3 == 0
        else (f"https://{host}/{path}?page={number % 9}", False)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    expected = {
        "https://WWW.Example.COM/en/A?x=1#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/1": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://net/fr/\na://b.com/#c": ("net", "/fr/\na://b.com/", "net/fr/", BLOCK),
        "http://É.net/es": ("É.net", "/es", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = filter_urls(
        make_pages_df(spark, enumerate(expected)), URL_RULES, untrained
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *row, 0.5) for page_id, row in enumerate(expected.values())],
    )


def test_handles_edge_case_rows_and_blocks_on_tied_rules(spark, untrained):
    long_url = "http://a.test/" + "x/" * 100_000
    pages_df = with_conflicting_columns(
        make_pages_df(
            spark, [(None, long_url), (1, "http://b.test/"), (1, "http://b.test/")]
        )
    )
    verdicts_df = filter_urls(
        pages_df, [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")], untrained
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (None, BLOCK),
        (1, ALLOW),
        (1, ALLOW),
    ]
    assert collect_sorted_rows(label_by_policy(pages_df, [], ["b"]), "blocked") == [
        (False,),
        (True,),
        (True,),
    ]
    assert filter_urls(pages_df.limit(0), [], untrained).count() == 0


def test_lexical_features(spark):
    url = "https://a-1.b.test/x//y22/z.html?q=1&utm_source=f#p=3"
    features_df = urls._with_features(
        urls._parse_urls(make_pages_df(spark, [(1, url), (2, None)]), "page_id"), {}
    ).orderBy("page_id")
    url_features, null_url_features = features_df.select(
        *urls._LEXICAL_FEATURES
    ).collect()
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    assert tuple(url_features) == pytest.approx(
        (len(url), 10, 2, 1, 3, 5 / len(url), 0.1, entropy, 2, 1)
    )
    assert set(null_url_features) == {0}


def test_first_tree_matches_hand_computed_newton_step(spark):
    train_df = spark.createDataFrame(
        [(x, 7, x > 2) for x in (1, 2, 3, 4)] * 4, "x int, same int, y boolean"
    )
    ensemble = fit_boosted_trees(
        train_df, ["same", "x"], "y", BoostingParams(trees=1, learning_rate=1.0)
    )
    # Each leaf has 8 rows with |gradient| = 0.5 and Hessian = 0.25, so |leaf value| = 4 / (2 + 1).
    assert (ensemble.base, ensemble.trees[0].splits) == (0, {1: ("x", 2.0)})
    assert ensemble.trees[0].values == pytest.approx({2: -4 / 3, 3: 4 / 3})


def test_model_classifies_unseen_urls_without_python_udfs(spark):
    model = train_url_model(
        spark.createDataFrame(
            map(invented_url, range(1500)), "url string, blocked boolean"
        )
    )
    held_out = {page_id: invented_url(page_id) for page_id in range(2000, 2600)}
    verdicts_df = filter_urls(
        make_pages_df(
            spark, [(page_id, url) for page_id, (url, _) in held_out.items()]
        ),
        [],
        model,
    )
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in verdicts_df.collect()
        )
        / len(held_out)
        > 0.97
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_model_blocks_abusive_hosts_when_no_rule_matches(spark, sample_data):
    unmatched_rows = collect_sorted_rows(
        url_verdicts(spark, str(sample_data / "sf0.1")).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    abusive_verdicts = {verdict for host, verdict in unmatched_rows if "adult" in host}
    other_verdicts = [
        verdict for host, verdict in unmatched_rows if "adult" not in host
    ]
    assert (
        abusive_verdicts == {BLOCK}
        and other_verdicts.count(ALLOW) / len(other_verdicts) > 0.9
    )
