"""JSON archive source with one row per stored record: ``object_key``, ``modified_at``, ``body``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, timestamp_millis

from triagekit.files import HadoopDirectory
from triagekit.functions.tickets import ARCHIVE_PREFIX
from triagekit.functions.times import from_instant
from triagekit.operators.rows import empty_frame
from triagekit.schemas import ARCHIVE_FILE, STRING, TIMESTAMP_NTZ, record

LAYOUTS = ("documents", "lines", "packed")
FILE_VERSION = record(object_key=STRING, modified_at=TIMESTAMP_NTZ)


@dataclass(frozen=True)
class ArchiveSource:
    """Location and storage layout of a ticket archive.

    The layout is never inferred, because reading JSON files with the wrong layout silently drops records.

    Attributes:
        location: The ticket directory, searched recursively, or the path of the packed table.
        layout: ``documents`` for one JSON object per file, pretty-printed or not; ``lines`` for JSON
            Lines, as written by intake; ``packed`` for a Parquet table with one row per file
            of an entire object store.
        folder: The object key prefix of the ticket files in a packed table.
    """

    location: str
    layout: str = "documents"
    folder: str = ARCHIVE_PREFIX

    def __post_init__(self):
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all archive records. A zero-byte document has an empty body.

        Unpacked files are opened only if their ``body`` is used and they pass the filters on the other columns.
        """
        location = str(self.location)
        reader = spark.read.option("recursiveFileLookup", True)
        if self.layout == "packed":
            return (
                reader.schema(ARCHIVE_FILE)
                .parquet(location)
                .filter(col("object_key").startswith(self.folder))
            )
        if self.layout == "lines":
            return _with_file_metadata(reader.text(location), "value").filter(
                col("body").rlike(r"\S")
            )
        files_df = reader.load(location, "binaryFile")
        return _with_file_metadata(files_df, "content").unionByName(
            _find_empty_files(files_df, HadoopDirectory(spark, location))
        )

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return ``object_key`` and ``modified_at`` for every file without reading its contents."""
        file_source = (
            ArchiveSource(self.location, "documents")
            if self.layout == "lines"
            else self
        )
        return file_source.read(spark).select(*FILE_VERSION.names)


def _with_file_metadata(files_df: DataFrame, body_col: str) -> DataFrame:
    modified_at = from_instant("_metadata.file_modification_time").alias("modified_at")
    return files_df.select(
        _normalize_object_key("_metadata.file_path"),
        modified_at,
        col(body_col).cast("string").alias("body"),
    )


def _find_empty_files(files_df: DataFrame, directory: HadoopDirectory) -> DataFrame:
    """Return the zero-byte files, which Spark lists but skips when scanning."""
    spark = files_df.sparkSession
    # Keep the listing in the JVM, because fetching thousands of entries one by one takes seconds.
    jvm_paths = spark._jvm.scala.Predef.genericWrapArray(
        files_df._jdf.inputFiles()
    ).toSeq()
    paths_dataset = spark._jsparkSession.createDataset(
        jvm_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    scanned_df = files_df.select(_normalize_object_key("_metadata.file_path"))
    skipped_df = (
        DataFrame(paths_dataset.toDF(), spark)
        .select(_normalize_object_key("value"))
        .join(scanned_df, "object_key", "left_anti")
    )
    empty_files = [
        (key, directory.modified_millis(key)) for (key,) in skipped_df.collect()
    ]
    if not empty_files:
        return empty_frame(spark, ARCHIVE_FILE)
    modified_at = from_instant(timestamp_millis("millis")).alias("modified_at")
    empty_files_df = spark.createDataFrame(
        empty_files, "object_key string, millis long"
    )
    return empty_files_df.select("object_key", modified_at, lit("").alias("body"))


def _normalize_object_key(path_col: str) -> Column:
    """Normalize a file URI so that ``file:///a`` and ``file:/a`` produce the same key."""
    return regexp_replace(path_col, r"\A(\w+):///", "$1:/").alias("object_key")
