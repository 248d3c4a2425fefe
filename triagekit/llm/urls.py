"""URL filtering with explicit rules, falling back to boosted trees on lexical features when no rule matches.

Parsing, features, training and scoring all use built-in Spark functions. No Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from triagekit.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from triagekit.operators.joins import lookup_join
from triagekit.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Host name keywords that indicate gambling, adult, pharmacy, advertising and fraud sites.
ABUSE_WORDS = (
    "casino poker bet bets betting lottery adult porn xxx escort pills viagra ads adserver tracker spam warez phishing"
).split()

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_LETTER_FREQUENCY_SQL = "(1 - length(replace(url, letter)) / greatest(length(url), 1))"
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "length(host) - length(replace(host, '.'))",
    "host_hyphens": "length(host) - length(replace(host, '-'))",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": f"""aggregate(transform(array_distinct(split(url, '')), letter -> {_LETTER_FREQUENCY_SQL}),
        0D, (bits, share) -> bits - coalesce(share * log2(share), 0))""",
    "parameters": "regexp_count(query, '[^&]+')",
    "tracking_parameters": "regexp_count(query, '(^|&)(utm_[a-z]+|ref|aff|affiliate|[a-z]+clid)=')",
}
_SUFFIXES = {
    "host_suffix": "substring_index(host, '.', -1)",
    "file_suffix": "regexp_extract(path, '[.]([^./]*)$')",
}
_FEATURES = [
    *_LEXICAL_FEATURES,
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("urls", "blocked")),
]
# A block rate computed from fewer URLs than this would leak their labels (target leakage).
_MIN_URLS_PER_SUFFIX = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The tree ensemble and, per suffix type, a lookup table of each suffix's labelled URL count and block rate."""

    trees: TreeEnsemble
    suffixes: dict[str, DataFrame]


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and model ``block_score``.

    The longest matching rule takes precedence, and ties resolve to block. If no rule matches, a URL is
    blocked if it scores above ``threshold``. A URL that is null or lacks ``://`` is scored with an empty
    host and path. Each input row produces one output row, including duplicates and rows with a null id.
    """
    scored_df = _with_features(_parse_urls(pages, "page_id"), model.suffixes).select(
        "page_id",
        "host",
        "path",
        _match_rule(rules).alias("fit"),
        model.trees.probability().alias("block_score"),
    )
    verdict = coalesce(
        "fit.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored_df.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "block_score"
    )


def train_url_model(
    labelled_df: DataFrame, boosting_params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train on all (``url``, ``blocked``) rows with a non-null label. With no rows, the model scores every URL 0.5."""
    parsed_df = _parse_urls(
        labelled_df.select("url", col("blocked").cast("boolean")).dropna(
            subset="blocked"
        ),
        "blocked",
    )
    suffix_stats = {}
    for suffix in _SUFFIXES:
        url_count = count("*")
        block_rate = avg(col("blocked").cast("int"))
        stats_df = parsed_df.groupBy(suffix).agg(
            url_count.alias(f"{suffix}_urls"), block_rate.alias(f"{suffix}_blocked")
        )
        suffix_stats[suffix] = materialize(
            stats_df.filter(col(f"{suffix}_urls") >= _MIN_URLS_PER_SUFFIX), "suffixes"
        )
    return UrlModel(
        fit_boosted_trees(
            _with_features(parsed_df, suffix_stats),
            _FEATURES,
            "blocked",
            boosting_params,
        ),
        suffix_stats,
    )


def label_by_policy(
    pages: DataFrame, rules: Sequence[UrlRule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels (``url``, ``blocked``) for a crawl that has no manual labels.

    A URL is labelled blocked if a rule blocks it or its host contains one of ``abuse_words`` as a whole
    word. Trees trained on these labels generalise to similar URLs that the policy does not cover.
    """
    has_abuse_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(abuse_words)).cast("array<string>")
    )
    is_blocked = _match_rule(rules)["verdict"].eqNullSafe(BLOCK) | has_abuse_word
    return _parse_urls(pages).select("url", is_blocked.alias("blocked"))


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split URLs into parts. The host follows the first ``://``, keeps any user and port, and is ASCII lower-cased."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, _UPPER, _UPPER.lower())
    parsed_df = df.select(
        *passthrough_cols,
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parsed_df.withColumns({name: expr(sql) for name, sql in _SUFFIXES.items()})


def _with_features(
    parsed_df: DataFrame, suffix_stats: dict[str, DataFrame]
) -> DataFrame:
    for suffix, stats_df in suffix_stats.items():
        parsed_df = lookup_join(parsed_df, stats_df, [suffix]).fillna(
            {f"{suffix}_urls": 0, f"{suffix}_blocked": 0.0}
        )
    return parsed_df.withColumns(
        {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
