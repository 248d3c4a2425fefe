"""JSON Lines exports of tickets awaiting grading, and their saved grades."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from triagekit.operators.joins import lookup_join
from triagekit.schemas import EXPORT_LINE, GRADES, STRING, record
from triagekit.sources.tables import SnapshotTable
from triagekit.workspace import materialize

_SAVED_GRADE = record(record(ticket_id=STRING), GRADES)


@dataclass(frozen=True)
class ExportSource:
    """Source for UTF-8 JSON Lines files under ``location``, or a Parquet table of their lines if ``packed``."""

    location: str
    packed: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per line: ``file_name``, 1-based ``line_no``, ``line_text`` and a position-based ``line_id``."""
        reader = spark.read.option("recursiveFileLookup", True)
        if self.packed:
            return reader.schema(EXPORT_LINE).parquet(str(self.location))
        snapshot_table = export_table(spark, self.location)
        text_df = (
            snapshot_table.read()
            if snapshot_table.exists()
            else reader.text(str(self.location))
        )
        return (
            _with_line_numbers(text_df)
            .withColumn("line_id", xxhash64("file_name", "line_no"))
            .select(*EXPORT_LINE.names)
        )


def export_table(spark: SparkSession, location: str) -> SnapshotTable:
    """Return the text snapshot table that each export fully replaces."""
    return SnapshotTable(spark, location, record(value=STRING), "text")


def read_grades(spark: SparkSession, location: str) -> DataFrame:
    """Read ``ticket_id`` and the four grades from a grading job's output or from plain Parquet."""
    grades_table = SnapshotTable(spark, location, _SAVED_GRADE)
    return (
        grades_table.read()
        if grades_table.exists()
        else spark.read.schema(_SAVED_GRADE).parquet(str(location))
    )


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file without shuffling them. A first pass counts the lines in each file split."""
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("last")
    offsets_df = materialize(
        splits_df.select("file_name", "split", offset.alias("shift")), "line-numbers"
    )
    return lookup_join(lines_df, offsets_df, ["file_name", "split"]).withColumn(
        "line_no", col("place") + col("shift")
    )
