"""Deduplication of stream records, regardless of how late duplicates arrive.

A watermark would evict old keys and drop late rows, while deduplicating without one would grow the
state store without bound. These stores keep the keys in date-partitioned Parquet instead, and each
batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from triagekit.functions.times import to_calendar_date
from triagekit.operators.events import filter_valid_submissions, ticket_field
from triagekit.operators.rows import cached, repartition_small_input
from triagekit.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, record
from triagekit.sources.tables import AppendTable, KeyedTable
from triagekit.streaming.runner import TimeSpan


class DeduplicationStore:
    """A store of the rows a job has seen, deduplicated by ``key`` and partitioned by the date of ``time_col``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        time_col: str,
        day: str = "day",
    ):
        self.table = AppendTable(spark, location, record(schema, **{day: DATE}), day)
        self.key = key
        self.time = time_col

    def admit(
        self,
        df: DataFrame,
        batch: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Store and return the rows with previously unseen keys. Replaying a batch returns the same rows."""
        dated_df = df.withColumn(self.table.partition_by, to_calendar_date(self.time))
        return self.table.append_new(dated_df, self.key, batch, transform)

    def read(self, span: TimeSpan | None = None) -> DataFrame:
        """Read all rows, or those within ``span``, including the ``batch`` that wrote each row."""
        if span is None:
            return self.table.read(with_batch=True)
        start_date = span.first.date()
        end_date = span.last.date()
        partitions = [
            day
            for day in self.table.partitions()
            if start_date <= date.fromisoformat(day) <= end_date
        ]
        return self.table.read(partitions, with_batch=True).filter(
            span.covers(self.time)
        )


class SubmissionDeduplicationStore(DeduplicationStore):
    """A deduplication store for valid submissions in a raw stream, limited to the ticket ``fields`` a job needs."""

    def __init__(self, spark: SparkSession, location: str, *fields: str):
        schema = record(
            sequence_no=LONG, arrived_at=TIMESTAMP_NTZ, **dict.fromkeys(fields, STRING)
        )
        super().__init__(spark, location, schema, "sequence_no", "arrived_at")
        self.fields = fields

    def admit_records(self, records_df: DataFrame, batch: str) -> DataFrame:
        """Decode raw stream records and pass the valid submissions to :meth:`admit`."""
        with cache_decoded_submissions(records_df, self.fields) as submissions_df:
            return self.admit(submissions_df, batch)


def cache_decoded_submissions(
    records_df: DataFrame, fields: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache a batch's valid submissions with the given ticket ``fields``, since deduplication takes multiple passes."""
    submissions_df = filter_valid_submissions(repartition_small_input(records_df))
    return cached(
        submissions_df.select("sequence_no", "arrived_at", *map(ticket_field, fields))
    )


def merge_aggregates(
    table: KeyedTable, subtotals_df: DataFrame, agg_exprs: Sequence[Column], batch: str
) -> None:
    """Merge a batch's partial aggregates with existing rows by key using ``agg_exprs``, and upsert the result."""
    if table.exists():
        existing_df = table.read().join(subtotals_df, table.key, "left_semi")
        subtotals_df = (
            subtotals_df.unionByName(existing_df).groupBy(*table.key).agg(*agg_exprs)
        )
    table.upsert(subtotals_df, batch)
