"""Test that license templates match exactly the text their markup allows."""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.llm.licenses import TemplateAutomaton, scan_licenses, split_words
from triagekit.llm.queries import license_scan


def find_match_spans(template: str, text: str) -> list[tuple[int, int]]:
    return TemplateAutomaton(template).find(split_words(text.encode()))


def test_automaton_matches_equivalent_regex():
    automaton = TemplateAutomaton(
        """a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>
        <<var;name="any";original="x";match=".{1,2}">> b <<var;name="end";match="a c|c|">>"""
    )
    pattern = re.compile("a(bc?)?.{1,2}b(ac|c|)")
    for letters in map("".join, product("abc", repeat=7)):
        min_start_by_end = {
            end: min(starts)
            for end in range(8)
            if (
                starts := [
                    start
                    for start in range(end)
                    if pattern.fullmatch(letters, start, end)
                ]
            )
        }
        expected = {start: end for end, start in min_start_by_end.items()}
        assert dict(automaton.find(letter.encode() for letter in letters)) == expected


def test_requires_exact_text_and_rejects_partial_optional_sections():
    template = "free to <<beginOptional>>copy and<<endOptional>> use"
    assert find_match_spans(template, "FREE to\n(use)") == [(0, 3)]
    assert find_match_spans(template, "so: free to copy, and use") == [(1, 6)]
    assert (
        find_match_spans(template, "free to copy use")
        == find_match_spans(template, "free not to use")
        == find_match_spans(template, "free to")
        == []
    )


@pytest.mark.parametrize(
    "template",
    [
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "a <<bold>>",
        "<<beginOptional>>a<<endOptional>>",
        "",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_labels_license_notices(spark):
    # The copyright holder and the work are fictional.
    expected = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "distributed under the terms of the MIT licence": ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
        "Copyright (c) 2019-2024 Blorp & Sons. All rights reserved.": [
            "copyright",
            "reserved",
        ],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of Blorp, "
        "to deal in the Materials without restriction": ["mit"],
        "Permission is hereby granted, for a fee, to any person obtaining a copy of Blorp, "
        "to deal in the Materials without restriction": [],
    }
    result_df = scan_licenses(documents(spark, enumerate(expected)))
    assert collect_sorted_rows(
        result_df, "doc_id", "sort_array(matches.label)"
    ) == list(enumerate(expected.values()))


def test_returns_one_row_per_edge_case_row(spark):
    long_text = generate_text(1, 200_000) + " cc by"
    docs = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (None, "cc-by"), (3, long_text), (3, long_text)]
        )
    )
    assert collect_sorted_rows(
        scan_licenses(docs), "doc_id", "n_words", "covered_words", "matches.start"
    ) == [
        (None, 2, 2, [0]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 200_002, 2, [200_000]),
        (3, 200_002, 2, [200_000]),
    ]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_scan_matches_naive_phrase_search(spark, sample_data, tmp_path):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    texts = [
        *load_sample_texts(sample_data).values(),
        *EDGE_CASE_TEXTS,
        "CC_BY cc cc by écc by all\nrights\x7freserved",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    result = license_scan(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in result
    )
