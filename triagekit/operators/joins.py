"""Join strategies for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from triagekit.functions.columns import ColumnOrName
from triagekit.operators.rows import latest, estimate_size_bytes
from triagekit.workspace import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.triagekit.broadcastLimitBytes"
# Number of 64-bit words in the key bitmap, which bounds the broadcast size.
MARK_WORDS = 2**20
# Approximate number of rows per key from each side in one tile of a many-to-many join.
TILE_ROWS = 4096

_DEFAULT_BROADCAST_LIMIT = 10 * 2**20
# Adaptive query execution splits a bucket further if it is still too large for one task.
_SALT_BUCKETS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_CONF_KEY, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return estimate_size_bytes(df) <= int(limit)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "left",
    num_salts: int = 32,
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table; ``how`` is left, inner, left_semi or left_anti.

    A table within the broadcast limit is broadcast to avoid shuffling ``df``. A larger one is replicated
    ``num_salts`` times, and ``df`` is salted by input partition to spread hot keys across tasks.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key_cols), how)
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*key_cols, "_salt"], how).drop("_salt")


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key is definitely not in ``keys_df`` and possible matches.

    The bitmap acts as a single-hash Bloom filter, so the second result includes false positives: about
    one in eight non-matching keys for eight million keys. Rows with the same key always stay together.
    """
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    word_index = expr(f"pmod({hash_expr} >> 6, {MARK_WORDS}) AS _word")
    bit_mask = expr(f"1L << int({hash_expr} & 63)")
    bitmap_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_marks"))
    probed_df = df.select("*", word_index).join(broadcast(bitmap_df), "_word", "left")
    might_match = coalesce("_marks", lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.filter(~might_match).select(*df.columns), probed_df.filter(
        might_match
    ).select(*df.columns)


def get_latest_with_few_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, like ``rows.latest``, for a wide stored table with mostly unique keys.

    Duplicate keys are found from the key columns alone, and only their rows are shuffled and sorted.
    This scans ``df`` three times, so it must be deterministic. A small table is cheaper to shuffle in full.
    """
    if fits_broadcast(df):
        return latest(df, key_cols, order_by)
    unique_df, possible_duplicates_df = split_by_key_bitmap(
        df, df.groupBy(*key_cols).count().filter("count > 1"), key_cols
    )
    return unique_df.unionByName(latest(possible_duplicates_df, key_cols, order_by))


def join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``key_cols`` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to ``lookup_df``, which has one row per key and may be as large as ``df``.

    Rows are salted by the hash of ``salt_by``, and each lookup row is replicated only to the salt buckets
    that its key uses. Hot keys are spread across tasks, while a single-row key needs just one copy.
    """
    salted_key_cols = [*key_cols, "_salt"]
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(*salted_key_cols).distinct().join(lookup_df, list(key_cols))
    )
    return salted_df.join(replicated_df, salted_key_cols, how).drop("_salt")


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_salt_by: str,
    right_salt_by: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on keys that may be skewed on either or both sides.

    A side with more than ``tile_rows`` rows for a key is bucketed by the hash of ``left_salt_by`` or
    ``right_salt_by``, and each pair of left and right buckets (a tile) gets its own join key. Rows
    of other keys are not replicated. Counting rows per key takes an initial scan of the key columns.
    """
    left = left.dropna(subset=list(key_cols))
    right = right.dropna(subset=list(key_cols))
    tagged_keys = left.selectExpr(*key_cols, "true AS _left").union(
        right.selectExpr(*key_cols, "false AS _left")
    )
    bucket_counts = tagged_keys.groupBy(*key_cols).agg(
        ceil(count_if("_left") / tile_rows).alias("_across"),
        ceil(count_if(~F.col("_left")) / tile_rows).alias("_down"),
    )
    skewed_keys = materialize(bucket_counts.filter("_across > 1 OR _down > 1"), "tiles")

    def assign_tiles(
        df: DataFrame, salt_by: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        sized_df = (
            lookup_join(df, skewed_keys, key_cols)
            .fillna(1, [bucket_col, replica_col])
            .filter(F.col(replica_col) > 0)
        )
        bucketed_df = sized_df.withColumn(
            bucket_col, pmod(xxhash64(salt_by), bucket_col)
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), F.col(replica_col) - 1))
        )

    tiled_left = assign_tiles(left, left_salt_by, "_across", "_down")
    tiled_right = assign_tiles(right, right_salt_by, "_down", "_across")
    return tiled_left.join(tiled_right, [*key_cols, "_across", "_down"]).drop(
        "_across", "_down"
    )


def with_group_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a large group into a single task.

    Each aggregation is ``name=(function, column)``, where the function can merge its own partial results,
    such as ``sum`` or ``min``. Groups are salted by the hash of ``salt_by``, and only the partial
    aggregates are combined. Keys must not be null.
    """
    group_window = Window.partitionBy(*key_cols)
    salted_key_cols = [*key_cols, "_salt"]
    salted_df = _with_salt(df, salt_by)
    subtotals = salted_df.groupBy(*salted_key_cols).agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregations.items())
    )
    totals = subtotals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals, salted_key_cols).drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)))
