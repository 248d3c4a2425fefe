"""Warehouse load targets: a Parquet directory, a catalog table or a JDBC table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from triagekit.operators.rows import empty_frame
from triagekit.schemas import PROCESSED_TICKET, STRING, TEXT_LIMITS, record
from triagekit.sources.tables import AppendTable
from triagekit.workspace import materialize

_MAX_BATCH_NAME_LENGTH = 64


class Warehouse(Protocol):
    """Interface for warehouse load targets. :class:`AppendTable` is the file-based implementation."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows idempotently. Appending the same batch again is a no-op."""

    def read(self) -> DataFrame:
        """Read all rows."""


class CatalogTable(AppendTable):
    """An append-only Parquet table registered in the catalog so that it can be queried by name in SQL."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType = PROCESSED_TICKET,
    ):
        super().__init__(spark, location, schema)
        self.name = name

    def create(self) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.folder.create()
            self.spark.catalog.createTable(
                self.name,
                self.location,
                "parquet",
                self.schema,
                recursiveFileLookup="true",
            )
        super().create()

    def append(self, df: DataFrame, batch: str) -> None:
        super().append(df, batch)
        self.spark.catalog.refreshTable(self.name)


class JdbcTable:
    """A table in an external database; ``options`` are passed to Spark's JDBC source.

    Each row stores its batch name in an extra ``load_batch`` column, which should be indexed.
    An append reads back only the rows of its own batch, which exist only if an earlier attempt
    was interrupted, and inserts the missing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        schema: StructType = PROCESSED_TICKET,
    ):
        self.spark = spark
        self.options = dict(options)
        self.schema = schema

    def create(self) -> None:
        storage_schema = record(self.schema, load_batch=STRING)
        max_lengths = TEXT_LIMITS | {"load_batch": _MAX_BATCH_NAME_LENGTH}
        column_types = ", ".join(
            f"{name} VARCHAR({max_lengths[name]})"
            for name in storage_schema.names
            if name in max_lengths
        )
        self._write(
            empty_frame(self.spark, storage_schema),
            "ignore",
            createTableColumnTypes=column_types,
        )

    def append(self, df: DataFrame, batch: str) -> None:
        previous_attempt_df = (
            self._scan().filter(col("load_batch") == batch).select(*self.schema.names)
        )
        loaded_df = materialize(previous_attempt_df, "attempted")
        missing_df = df.select(*self.schema.names)
        if not loaded_df.isEmpty():
            missing_df = missing_df.exceptAll(loaded_df)
        self._write(missing_df.withColumn("load_batch", lit(batch)), "append")

    def read(self) -> DataFrame:
        return self._scan().select(*self.schema.names)

    def _scan(self) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", preferTimestampNTZ=True, **self.options
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df.write.save(format="jdbc", mode=mode, **(options | self.options))
