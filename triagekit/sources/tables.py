"""File-backed tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Spark writes each batch to a hidden staging directory, and a single rename commits it. Committed files
are never modified or deleted, so readers see only complete batches and a downstream file stream reads
each row once. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from triagekit.files import HadoopDirectory
from triagekit.operators.joins import MARK_WORDS, fits_broadcast, split_by_key_bitmap
from triagekit.operators.rows import empty_frame, latest, estimate_size_bytes
from triagekit.schemas import BOOLEAN, INT, STRING, record

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SNAPSHOT, _FOLDED = "snapshot", "folded"
_VERSION_PATTERN = re.compile(r"v(\d{9})-(.+)")


def generate_batch_name() -> str:
    """Generate a unique batch name."""
    return f"run-{uuid.uuid4().hex}"


class AppendTable:
    """An append-only table with the directory layout ``[<partition>=<value>/]batch=<name>/``.

    The partition column must hold dates, integers or strings without special characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, location)
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format

    @property
    def location(self) -> str:
        return self.folder.location

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self.folder.names())

    def create(self) -> None:
        """If the table does not exist, commit an empty batch so that readers can discover its schema."""
        if not self.exists():
            self.append(empty_frame(self.spark, self.schema), "created")

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch has been committed. Applies only to unpartitioned tables."""
        return self.folder.exists(f"batch={batch}")

    def partitions(self, batch: str | None = None) -> list[str]:
        """Return the partition values of the table, or of one batch, as strings."""
        partition_dirs = (
            name
            for name in self.folder.names()
            if batch is None or self.folder.exists(f"{name}/batch={batch}")
        )
        return [name.partition("=")[2] for name in partition_dirs]

    def read(
        self, partitions: Iterable | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are never listed."""
        if partitions is None:
            return self._scan([""] if self.exists() else [], with_batch)
        partition_dirs = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return self._scan(
            [name for name in self.folder.names() if name in partition_dirs], with_batch
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by one batch."""
        batch_paths = (f"{parent}batch={batch}" for parent in self._parents())
        return self._scan([path for path in batch_paths if self.folder.exists(path)])

    def append(self, df: DataFrame, batch: str) -> None:
        """Append a batch idempotently, skipping anything already committed under the same batch name."""
        if self.has_batch(batch):
            return
        writer = (
            df.selectExpr(*self.schema.names)
            .write.format(self.file_format)
            .option("ignoreNullFields", False)
        )
        with self.folder.staging() as staging_dir:
            staged_path = f"{staging_dir}/rows"
            writer.save(self.folder.child(staged_path), partitionBy=self.partition_by)
            for parent in self._parents(staged_path):
                if not self.folder.exists(f"{parent}batch={batch}"):
                    self.folder.publish(
                        f"{staged_path}/{parent}", f"{parent}batch={batch}"
                    )

    def append_new(
        self,
        df: DataFrame,
        key: str,
        batch: str | None = None,
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
        unique: bool = False,
    ) -> DataFrame:
        """Append one row for each ``key`` not already in the table, and return the rows of this batch.

        This deduplicates without a watermark or an unbounded state store.
        Rows with the same key must have the same partition value, so only keys in the affected
        partitions and within the batch's key range are read; finding those takes an extra pass over
        ``df``. The ``complete`` transform runs once, on the new rows just before they are written,
        which avoids expensive work on duplicates. Set ``unique`` if ``df`` is known to have no
        duplicate keys, to save a shuffle.
        """
        batch = batch or generate_batch_name()
        new_df = df if unique else df.dropDuplicates([key])
        if self.exists():
            new_df = new_df.join(self._keys_near(df, key), key, "left_anti")
        self.append(complete(new_df), batch)
        return self.read_batch(batch)

    def _keys_near(self, df: DataFrame, key: str) -> DataFrame:
        key_ranges = (
            df.groupBy(self.partition_by or lit(None))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        if not key_ranges:
            return self._scan([]).select(key)
        partitions, min_keys, max_keys = zip(*key_ranges, strict=True)
        existing_df = self.read(partitions if self.partition_by else None)
        return (
            existing_df.select(key)
            .filter(col(key).between(min(min_keys), max(max_keys)))
            .distinct()
        )

    def _parents(self, root: str = "") -> list[str]:
        """Return the directories under ``root`` that contain batches, as relative path prefixes."""
        return (
            [f"{name}/" for name in self.folder.names(root)]
            if self.partition_by
            else [""]
        )

    def _scan(self, paths: Sequence[str], with_batch: bool = False) -> DataFrame:
        storage_schema = record(self.schema, batch=STRING)
        output_schema = storage_schema if with_batch else self.schema
        if not paths:
            return empty_frame(self.spark, output_schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(storage_schema)
            .option("basePath", self.location)
        )
        return reader.load([self.folder.child(path) for path in paths]).selectExpr(
            *output_schema.names
        )


class SnapshotTable:
    """A table that is fully replaced on each write. Each version is a directory, and reads use the latest."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, location)
        self.schema = schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        return self._scan(self._live_versions(), self.schema)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Readers see the previous version until the write commits."""
        self._publish(df.selectExpr(*self.schema.names), _SNAPSHOT)

    def next_version(self) -> int:
        return 1 + max(
            (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._versions()),
            default=0,
        )

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by new reads or restarts, which a retention policy can expire."""
        versions = self._versions()
        last_batch = [
            name
            for name, batch in versions.items()
            if batch not in (_SNAPSHOT, _FOLDED)
        ][-1:]
        retained_versions = {*self._live_versions(), *last_batch}
        return [
            self.folder.child(name)
            for name in versions
            if name not in retained_versions
        ]

    def _versions(self) -> dict[str, str]:
        """Map each version's directory name to its batch name, oldest first."""
        return {
            match[0]: match[2]
            for match in map(_VERSION_PATTERN.fullmatch, self.folder.names())
            if match
        }

    def _live_versions(self) -> list[str]:
        versions = self._versions()
        latest_snapshot = max(
            (name for name, batch in versions.items() if batch == _SNAPSHOT), default=""
        )
        return [name for name in versions if name >= latest_snapshot]

    def _publish(self, df: DataFrame, batch: str) -> None:
        with self.folder.staging() as staging_dir:
            df.write.save(self.folder.child(f"{staging_dir}/rows"), self.file_format)
            self.folder.publish(
                f"{staging_dir}/rows", f"v{self.next_version():09d}-{batch}"
            )

    def _scan(self, versions: Sequence[str], schema: StructType) -> DataFrame:
        if not versions:
            return empty_frame(self.spark, schema)
        return self.spark.read.load(
            list(map(self.folder.child, versions)), self.file_format, schema
        )


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key, stored as a base snapshot plus later change batches.

    An upsert writes only its own rows, regardless of the table's size. Reads return the row with the
    greatest ``order_by`` values for each key, with ties resolved by the most recent write.

    A read opens at most ``compact_every`` change batches. At that threshold they are compacted into one batch,
    or into a new snapshot if they reach its size or affect so many keys that reads would start to shuffle it.
    Snapshots are sorted by the key column ``cluster_by``, so filters on it benefit from data skipping.
    """

    compact_every = 16

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self.order_by = list(order_by)
        self.cluster_by = cluster_by
        self._stored = record(schema, _version=INT, _present=BOOLEAN)

    def read(self) -> DataFrame:
        versions = self._live_versions()
        df = self._scan(versions[:1], self._stored)
        if len(versions) > 1:
            df = self._merge(df, self._scan(versions[1:], self._stored))
        return df.filter("_present IS NOT FALSE").drop("_version", "_present")

    def has_batch(self, batch: str) -> bool:
        return batch in self._versions().values()

    def read_changes(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows upserted and the keys deleted by one batch."""
        changes_df = self._scan(
            [
                name
                for name, version_batch in self._versions().items()
                if version_batch == batch
            ],
            self._stored,
        )
        upserted_df = changes_df.filter("_present").drop("_version", "_present")
        return upserted_df, changes_df.filter("NOT _present").select(*self.key)

    def upsert(
        self, df: DataFrame, batch: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``remove`` that are not in ``df``, once per batch name.

        Without ``order_by``, ``df`` must have at most one row per key. With ``order_by``, deletes are not supported.
        """
        if remove is not None and self.order_by:
            raise ValueError(
                "a removal has no place in the order of a table with order_by"
            )
        batch = batch or generate_batch_name()
        if self.has_batch(batch):
            return
        changes_df = df.selectExpr(*self.schema.names, "true AS _present")
        has_deletes = remove is not None and self.exists()
        if has_deletes:
            tombstones_df = remove.selectExpr(*self.key, "false AS _present")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if has_deletes or self.order_by:
            changes_df = latest(changes_df, self.key, ["_present", *self.order_by])
        self._publish(
            changes_df.withColumn("_version", lit(self.next_version())), batch
        )
        if len(self._live_versions()) > self.compact_every:
            self._fold_changes()

    def compact(self) -> None:
        """Compact the change batches into a new snapshot so that reads need no merge."""
        if len(self._live_versions()) > 1:
            df, cluster_col = self.read(), self.cluster_by
            self.replace(
                df.repartitionByRange(cluster_col).sortWithinPartitions(cluster_col)
                if cluster_col
                else df
            )

    def _live_versions(self) -> list[str]:
        live_versions = super()._live_versions()
        batch_by_version = self._versions()
        last_compaction = max(
            (name for name in live_versions if batch_by_version[name] == _FOLDED),
            default="",
        )
        return live_versions[:1] + [
            name for name in live_versions[1:] if name >= last_compaction
        ]

    def _fold_changes(self) -> None:
        versions = self._live_versions()
        base_df = self._scan(versions[:1], self._stored)
        changes_df = self._scan(versions[1:], self._stored)
        if (
            estimate_size_bytes(changes_df) >= estimate_size_bytes(base_df)
            or changes_df.count() > 8 * MARK_WORDS
        ):
            self.compact()
        else:
            self._publish(self._winners(changes_df), _FOLDED)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest(df, self.key, [*self.order_by, "_version"])

    def _merge(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes. A key bitmap limits the shuffle of a large base to changed keys and a few false positives."""
        if fits_broadcast(base_df):
            return self._winners(base_df.unionByName(changes_df))
        unchanged_df, candidates_df = split_by_key_bitmap(base_df, changes_df, self.key)
        return unchanged_df.unionByName(
            self._winners(candidates_df.unionByName(changes_df))
        )
