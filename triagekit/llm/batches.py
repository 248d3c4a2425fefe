"""Helpers for applying Python functions to Arrow batches of text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from triagekit.session import set_default_arrow_batch_size

T = TypeVar("T")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the first item, is less than ``limit``."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def slice_texts_by_bytes(texts: pa.Array, limit: int = 2**20) -> Iterator[slice]:
    """Yield slices of ``texts`` of roughly ``limit`` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as unvalidated UTF-8 bytes. Nulls become empty byte strings."""
    for chunk in slice_texts_by_bytes(texts):
        yield from texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_text_udf(
    func: Callable[[bytes], object], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each text's UTF-8 bytes. Only that column is sent to Python."""
    set_default_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(func, iter_text_bytes(texts))), arrow_type)

    return arrow_udf(apply, result_type)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that memoizes ``factory()`` per Python worker, so tasks share the instance and its caches.

    A worker retains its copy of a broadcast variable for as long as its tasks use it, so an empty
    broadcast list acts as a worker-local cache that is released with the job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
