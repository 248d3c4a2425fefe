"""Tests for fuzzy term matching, down-weighting of quoted abuse and lexicon training from labels.

All insults and sentences are synthetic test data.
"""

from __future__ import annotations

import random
import zlib
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from triagekit.llm import lexicon
from triagekit.llm.lexicon import TermMatcher
from triagekit.llm.queries import (
    train_corpus_toxicity_model,
    read_corpus_table,
    toxicity_scores,
)
from triagekit.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    ToxicityScorer,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from triagekit.llm.toxicity_training import train_toxicity

INSULTS = ["quoxwit", "jaxworm", "wyxbrain", "cyxface", "qwerchump", "xyloaf"]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def score(text: str, model: ToxicityModel = ToxicityModel()) -> float:
    return ToxicityScorer(model).assess(text.encode())[0]


def make_labelled_corpus(spark, num_docs: int = 240):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {' '.join(rng.sample(INSULTS, 3)) if doc_id % 6 == 0 else 'jaxwork'}",
        )
        for doc_id in range(num_docs)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(num_docs)]
    return rows, spark.createDataFrame(labels, "doc_id long, toxic int")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=6), st.integers(0, 3), max_size=8
    ),
    st.lists(st.text("abcd", max_size=8), max_size=20),
)
def test_matcher_agrees_with_brute_force_edit_distance(terms, words):
    matcher = TermMatcher(terms)
    for word in words:
        candidates = [(edit_distance(word, term), term) for term in terms if word]
        assert matcher.match(word) == min(
            (pair for pair in candidates if pair[0] <= terms[pair[1]]), default=None
        )


def test_single_term_matches_with_edits_at_any_position():
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    for term, max_edits in product(words[:62], range(4)):
        matcher = TermMatcher({term: max_edits})
        for word in words:
            distance = edit_distance(word, term)
            assert matcher.match(word) == (
                (distance, term) if distance <= max_edits else None
            ), (term, max_edits, word)


def test_flags_abuse_with_obfuscated_first_letter():
    for abuse in ("you 1diot", "you @sshole", "you $cumbag", "you xmoron"):
        assert score(abuse) >= DEFAULT_TOXICITY_THRESHOLD, abuse


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(lexicon, "_STATE_LIMIT", 3)
    matcher = TermMatcher({"moron": 1})
    assert [matcher.match(word) for word in ("m0ron", "moron", "mormons")] == [
        (1, "moron"),
        (0, "moron"),
        None,
    ]


def test_wildcard_stem_matches_any_suffix_without_matching_longer_terms():
    matcher = TermMatcher({"quox*": 0, "quo": 0, "quoxwit": 0})
    matches = [
        matcher.match(word)
        for word in ("quo", "quox", "quoxing", "quoxxwit", "quoz", "aquox")
    ]
    assert matches == [(0, "quo"), (0, "quox*"), (0, "quox*"), (0, "quox*"), None, None]


def test_flags_misspelled_abuse_but_not_quotations():
    for abuse in (
        "You are an IDIOT.",
        "you are such an idi0t",
        "you utter m*ron",
        "what an imbicile you are",
    ):
        assert score(abuse) >= DEFAULT_TOXICITY_THRESHOLD, abuse
    for mention in (
        'The sign read "you idiot" in red.',
        "The word idiot comes from Greek.",
        "> you are an idiot\nPlease keep this thread civil.",
        "An idea, a motor and an island.",
    ):
        assert score(mention) < DEFAULT_TOXICITY_THRESHOLD, mention
    assert score('"Fine", then. You are an idiot.') >= DEFAULT_TOXICITY_THRESHOLD


def test_training_learns_toxic_terms_and_allowlists_similar_benign_words(spark):
    rows, labels_df = make_labelled_corpus(spark)
    duplicates = [(1000 + i, rows[0][1]) for i in range(60)]
    labels_df = labels_df.union(
        spark.createDataFrame(
            [(doc_id, 1) for doc_id, _ in duplicates], labels_df.schema
        )
    )
    model = train_toxicity(
        documents(spark, rows + duplicates), labels_df, ToxicityModel(terms={})
    )
    assert set(INSULTS) <= model.terms.keys()
    assert (
        len(model.terms) <= len(INSULTS) + 4
    ), "the words of a much-copied text are no terms"
    assert "jaxwork" in model.harmless
    assert (
        score(
            f"{generate_text(900, 40)} quoxwitt jaxw0rm wyxbrian cyxfase xylof", model
        )
        >= DEFAULT_TOXICITY_THRESHOLD
    )
    assert score(f"{generate_text(900, 40)} jaxwork jaxwork jaxwork", model) == 0


def test_training_handles_per_class_limit_and_edge_case_labels(spark):
    rows, labels_df = make_labelled_corpus(spark)
    edge_labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (0, 0), (0, 1), (9999, 1)], labels_df.schema
    )
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *rows, (None, "x"), (2, None)])
    )
    model = train_toxicity(
        docs_df, labels_df.union(edge_labels_df), examples_per_class=30
    )
    assert len(set(INSULTS) & model.terms.keys()) >= 5
    assert (
        train_toxicity(docs_df, labels_df.filter("toxic = 0"))
        == train_toxicity(docs_df.limit(0), labels_df)
        == ToxicityModel()
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark):
    long_text = "all is well " * 50_000 + "you idiot " * 20
    benign_rows = [
        (None, "fine"),
        (1, "fine"),
        (1, "fine"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*benign_rows, (2, long_text), (None, "you moron")])
    )
    expected = [*((doc_id, 0) for doc_id, _ in benign_rows), (2, 20), (None, 1)]
    assert_same_rows(
        score_toxicity(docs_df, ToxicityModel()).select("doc_id", "n_hits"), expected
    )
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), benign_rows)
    assert score_toxicity(docs_df.limit(0), ToxicityModel()).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels_df = make_labelled_corpus(spark)
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    for name, df in {"true": labels_df, "flipped": flipped_df}.items():
        documents(spark, rows).write.parquet(str(tmp_path / name / "documents.parquet"))
        df.write.parquet(str(tmp_path / name / "labels.parquet"))
    baseline_model, flipped_model = (
        train_corpus_toxicity_model(spark, str(tmp_path / name))
        for name in ("true", "flipped")
    )
    assert baseline_model == flipped_model


def test_precision_and_recall_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(
        scored_df, "doc_id", "held_out", "score", "predicted", "toxic"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert all(
        0 <= doc_score <= 1 and predicted == (doc_score >= 0.3)
        for _, _, doc_score, predicted, _ in rows
    )
    held_out_pairs = [
        (predicted, toxic) for _, held_out, _, predicted, toxic in rows if held_out
    ]
    true_pos = held_out_pairs.count((1, 1))
    assert (
        true_pos / (true_pos + held_out_pairs.count((0, 1))) > 0.93
        and true_pos / (true_pos + held_out_pairs.count((1, 0))) > 0.93
    )
