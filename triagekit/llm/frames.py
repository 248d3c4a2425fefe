"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

DIGEST_TYPE = "struct<high: long, low: long>"


def digest(column: Column | str) -> Column:
    """Return a 128-bit hash of a column. A 64-bit hash would produce collisions across billions of rows."""
    return struct(xxhash64(column).alias("high"), xxhash64(lit(1), column).alias("low"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix the lower-case ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bounded_sample(
    df: DataFrame, key_col: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows`` rows by hashing the unique ``key_col``."""
    bucket = pmod(xxhash64(key_col), lit(max(total_rows, 1)))
    return df.filter(bucket < max_rows).orderBy(bucket, key_col).limit(max_rows)
