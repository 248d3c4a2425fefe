"""Cluster tickets into themes by text alone, using k-means on L2-normalized TF-IDF vectors."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    length,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from triagekit.functions.draws import DEFAULT_SEED
from triagekit.learning.features import tokenize_texts
from triagekit.operators.joins import lookup_join
from triagekit.operators.rows import cached, top_n_per_key
from triagekit.workspace import materialize

# Subject terms are upweighted: the subject states the topic, while much of a description is background.
SUBJECT_WEIGHT = 3
MIN_KEYWORD_LENGTH = 3
# Approximate text size per task. The resulting vectors are several times larger and are read on every iteration.
MAX_PARTITION_TEXT_BYTES = 16 * 2**20

# Fixed per-row overhead, so that very short tickets still count towards the partition size.
_TICKET_BYTES = 64


def discover_themes(
    tickets: DataFrame,
    themes: int = 40,
    num_keywords: int = 5,
    num_features: int = 2**12,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster tickets, replacing ``subject`` and ``description`` with ``theme``, ``theme_tickets`` and ``keywords``."""
    subject_terms = flatten(array_repeat(tokenize_texts("subject"), SUBJECT_WEIGHT))
    terms = concat(subject_terms, array_distinct(tokenize_texts("description")))
    tokenized = (
        _repartition_if_oversized(tickets)
        .withColumn("terms", terms)
        .drop("subject", "description")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="frequencies", numFeatures=num_features
    )
    # Cache the terms as a single string, because a cached array takes at least 16 bytes per word.
    with cached(
        hashing_tf.transform(tokenized).withColumn("terms", array_join("terms", " "))
    ) as hashed:
        clustered = (
            hashed.withColumn("theme", lit(0))
            if hashed.isEmpty()
            else _assign_clusters(hashed, themes, seed)
        )
        with_term_arrays = clustered.withColumn("terms", split("terms", " "))
        assigned = materialize(
            with_term_arrays.select(*tokenized.columns, "theme"), "themes"
        )
    summaries = materialize(summarize_themes(assigned, num_keywords), "theme-keywords")
    return lookup_join(assigned, summaries, ["theme"]).select(
        *assigned.drop("terms").columns, "theme_tickets", "keywords"
    )


def summarize_themes(assigned: DataFrame, num_keywords: int) -> DataFrame:
    """Return each theme's ticket count and top keywords: words frequent in the theme and rare outside it."""
    words = assigned.select("theme", explode(array_distinct("terms")).alias("word"))
    word_counts = (
        words.filter(length("word") >= MIN_KEYWORD_LENGTH)
        .groupBy("theme", "word")
        .count()
    )
    score = (
        col("count") / F.sum("count").over(Window.partitionBy("word")) * col("count")
    )
    top_words = top_n_per_key(
        word_counts.withColumn("telling", score),
        ["theme"],
        [desc("telling"), "word"],
        num_keywords,
        "rank",
    )
    keywords = top_words.groupBy("theme").agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("words")
    )
    sizes = assigned.groupBy("theme").agg(count("*").alias("theme_tickets"))
    return sizes.join(keywords, "theme", "left").select(
        "theme", "theme_tickets", concat_ws(" ", "words").alias("keywords")
    )


def _repartition_if_oversized(tickets: DataFrame) -> DataFrame:
    """Repartition the tickets evenly if any partition exceeds ``MAX_PARTITION_TEXT_BYTES``.

    Spark splits files by compressed size, which is a poor proxy for text size. The new partitions
    are sorted, because k-means samples its initial centroids by row position.
    """
    row_bytes = octet_length(concat_ws(" ", "subject", "description")) + _TICKET_BYTES
    partition_sizes = tickets.groupBy(spark_partition_id()).agg(
        F.sum(row_bytes).alias("size")
    )
    num_partitions, total_bytes, max_bytes = partition_sizes.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    if not num_partitions or max_bytes <= MAX_PARTITION_TEXT_BYTES:
        return tickets
    repartitioned = tickets.repartition(
        max(num_partitions, math.ceil(total_bytes / MAX_PARTITION_TEXT_BYTES))
    )
    return repartitioned.sortWithinPartitions("subject", "description")


def _assign_clusters(hashed: DataFrame, themes: int, seed: int) -> DataFrame:
    tfidf = (
        IDF(inputCol="frequencies", outputCol="weights", minDocFreq=2)
        .fit(hashed)
        .transform(hashed)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    return (
        KMeans(k=themes, maxIter=10, tol=0.01, seed=seed, predictionCol="theme")
        .fit(vectors)
        .transform(vectors)
    )
