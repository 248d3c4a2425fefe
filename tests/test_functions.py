"""Tests that compare column expressions with plain Python equivalents."""

from __future__ import annotations

import base64
import itertools
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array

from tests.support.awkward import INVALID_TIMESTAMPS, INVALID_JSON_OBJECTS
from tests.support.build import evaluate_expression, make_df
from triagekit.functions import encoding, text, tickets, times
from triagekit.functions.draws import sample_weighted_label
from triagekit.schemas import STRING, record

TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 59, 59, 999999),
    datetime(2025, 11, 2, 1, 30, 0, 250000),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(9999, 12, 31, 23, 0),
]


def test_format_iso_timestamp_matches_python_and_round_trips(spark):
    iso_col = times.format_iso_timestamp("value")
    assert evaluate_expression(spark, iso_col, TIMESTAMPS, "timestamp_ntz") == [
        ts.isoformat() for ts in TIMESTAMPS
    ]
    assert (
        evaluate_expression(
            spark, times.parse_iso(iso_col), TIMESTAMPS, "timestamp_ntz"
        )
        == TIMESTAMPS
    )


def test_parse_iso_applies_offsets_and_returns_null_for_invalid_input(spark):
    with_offsets = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T04:30:00.0+02:00",
        "2025-03-08T21:00:00-05:30",
    ]
    assert evaluate_expression(
        spark, times.parse_iso("value"), with_offsets + INVALID_TIMESTAMPS
    ) == [TIMESTAMPS[0]] * 3 + [None] * len(INVALID_TIMESTAMPS)


def test_floor_time_aligns_to_midnight_in_any_session_time_zone(spark):
    expected = [
        ts.replace(hour=ts.hour // 2 * 2, minute=0, second=0, microsecond=0)
        for ts in TIMESTAMPS
    ]
    assert (
        evaluate_expression(
            spark,
            times.floor_time("value", 2 * times.HOUR),
            TIMESTAMPS,
            "timestamp_ntz",
        )
        == expected
    )


def test_add_business_days_matches_numpy(spark):
    starts = [TIMESTAMPS[0] + timedelta(days=days) for days in range(14)]
    shifted_col = array(*(times.add_business_days("value", days) for days in range(12)))
    expected = [
        [
            datetime.combine(day, start.time())
            for day in np.busday_offset(start.date(), range(12), "forward").tolist()
        ]
        for start in starts
    ]
    assert evaluate_expression(spark, shifted_col, starts, "timestamp_ntz") == expected


def test_decode_base64_strictly_validates_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("Q/=\n-", repeat=length)
    ]
    texts += [
        f"QUJD{''.join(chars)}" for chars in itertools.product("Q= é", repeat=4)
    ] + ["QQ==QUJD"]
    base64_pattern = re.compile(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    )
    expected = [
        base64.b64decode(item) if base64_pattern.fullmatch(item) else None
        for item in texts
    ]
    assert (
        evaluate_expression(spark, encoding.decode_base64("value"), texts) == expected
    )


def test_base64_round_trips(spark):
    texts = ["", 'a "quoted"\r\nline \\ 数据 🙂' * 500]
    decoded_col = encoding.decode_utf8(
        encoding.decode_base64(encoding.encode_base64("value"))
    )
    assert evaluate_expression(spark, decoded_col, texts) == texts


def test_parse_json_object_accepts_exactly_one_object(spark):
    # Synthetic malformed JSON, including inputs crafted to break out of an enclosing array.
    invalid_json = [
        *INVALID_JSON_OBJECTS,
        '{"a": "x"}]',
        '{"a": "x"}, {}',
        '{"a": "x"}, {}] x',
        '{"a": NaN}',
        '{"a": "x",}',
        '{"a": "\n"}',
    ]
    valid_json = [
        '{"a": "x"}',
        ' \n{"b": {"a": "no"}, "a": "y", "a": "x"}\t',
        '{"A": "x"}',
    ]
    parsed = evaluate_expression(
        spark,
        encoding.parse_json_object("value", record(a=STRING)),
        [*valid_json, *invalid_json, None],
    )
    assert parsed == [("x",), ("x",), (None,)] + [None] * (len(invalid_json) + 1)


def test_phrase_matching_respects_word_boundaries(spark):
    fragments = ["ha", "HA", "aha", "hat", " ", "-", "é", "1"]
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in itertools.product(fragments, repeat=length)
    ]
    texts.append("ha ha,ha " + "x" * 100_000 + " ha")
    input_df = make_df(spark, "value string", [(item,) for item in texts]).withColumn(
        "lower", text.lower_or_empty("value")
    )
    result_df = input_df.repartition(2).select(
        "value",
        text.spaced_words("value"),
        text.count_phrases(["Ha ha"], "lower"),
        text.count_phrases(["ha*", "?!"], "lower"),
        text.has_phrase(["ha"], "lower"),
    )
    for value, spaced, bigram_count, prefix_count, has_match in result_df.collect():
        words = re.findall("[a-z0-9]+", value.lower())
        assert spaced == " ".join(["", *words, ""])
        assert bigram_count == list(itertools.pairwise(words)).count(("ha", "ha"))
        assert prefix_count == sum(word.startswith("ha") for word in words)
        assert has_match == ("ha" in words)


def test_parse_number_accepts_only_decimal_strings(spark):
    values = [
        "0.5",
        " -1e2 ",
        ".5",
        "7.",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "0,5",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, text.parse_number("value"), values)
        == [0.5, -100.0, 0.5, 7.0] + [None] * 7
    )


def test_archive_key_zero_pads_date_and_prepends_root(spark):
    key_col = tickets.archive_key(
        times.time_literal(TIMESTAMPS[0]), "value", root="hdfs://desk/store/"
    )
    assert evaluate_expression(spark, key_col, ["T-1", None]) == [
        "hdfs://desk/store/tickets/2025/03/09/ticket_T-1.json",
        "hdfs://desk/store/tickets/2025/03/09/ticket_None.json",
    ]


def test_sample_weighted_label_respects_weights_and_seed(spark):
    weights = {"rare": 1, "never": 0, "common": 3}
    keys = [f"key-{i}" for i in range(4000)]
    labels = evaluate_expression(
        spark, sample_weighted_label("value", weights, "test"), keys
    )
    assert Counter(labels) == {
        "rare": pytest.approx(1000, abs=100),
        "common": pytest.approx(3000, abs=100),
    }
    assert labels != evaluate_expression(
        spark, sample_weighted_label("value", weights, "test", seed=1), keys
    )
    with pytest.raises(ValueError, match="weights"):
        sample_weighted_label("value", {"bad": -1, "good": 2}, "test")
