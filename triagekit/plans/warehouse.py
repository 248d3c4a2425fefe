"""Queries that load the archive into the warehouse using each supported load strategy.

These queries read the archive from the packed table ``archive_files``. The same jobs also accept
an archive of JSON files in nested directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.jobs import warehouse
from triagekit.schemas import LEGACY_TICKET, PROCESSED_TICKET
from triagekit.sources.datasets import get_packed_archive_source, read_table
from triagekit.sources.tables import AppendTable
from triagekit.streaming.load import NullPolicy, load_warehouse, retry_rejected
from triagekit.workspace import generate_scratch_path


def warehouse_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse with the strict null policy, which rejects any two-hour batch containing a null."""
    scratch_dir = generate_scratch_path(spark, "strict-load")
    table = AppendTable(spark, f"{scratch_dir}/warehouse", PROCESSED_TICKET)
    load_warehouse(
        spark,
        get_packed_archive_source(data_dir),
        table,
        f"{scratch_dir}/bookmark",
        NullPolicy.STRICT,
    )
    return table.read()


def warehouse_retry_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse with the strict null policy, then retry rejected batches to recover complete rows."""
    scratch_dir = generate_scratch_path(spark, "retried-load")
    table = AppendTable(spark, f"{scratch_dir}/warehouse", PROCESSED_TICKET)
    retry_rejected(
        load_warehouse(
            spark, get_packed_archive_source(data_dir), table, f"{scratch_dir}/bookmark"
        ),
        table,
    )
    return table.read()


def warehouse_load_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new 17-column table with the legacy null policy, dropping only rows missing an ID or submission time."""
    scratch_dir = generate_scratch_path(spark, "legacy-load")
    table = AppendTable(spark, f"{scratch_dir}/warehouse", LEGACY_TICKET)
    load_warehouse(
        spark,
        get_packed_archive_source(data_dir),
        table,
        f"{scratch_dir}/bookmark",
        NullPolicy.LEGACY,
    )
    return table.read()


def warehouse_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid archive records into the warehouse and return it, with one row per ticket."""
    scratch_dir = generate_scratch_path(spark, "merge-load")
    table = warehouse.initialize_keyed_warehouse(
        read_table(spark, data_dir, "processed_tickets"), f"{scratch_dir}/warehouse"
    )
    warehouse.merge_archive(
        get_packed_archive_source(data_dir).read(spark),
        table,
        f"{scratch_dir}/quarantine",
    )
    return table.read().drop("object_key")


def warehouse_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append archived tickets that are missing from the warehouse and return the appended rows."""
    warehouse_path = generate_scratch_path(spark, "append-load")
    table = warehouse.initialize_warehouse(
        read_table(spark, data_dir, "processed_tickets"), warehouse_path
    )
    appended, _ = warehouse.append_new_tickets(
        get_packed_archive_source(data_dir).read(spark), table
    )
    return appended


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact per-ticket archive files of both schema versions into one typed table partitioned by processing date."""
    scratch_dir = generate_scratch_path(spark, "compacted")
    table = warehouse.compact_archive(
        get_packed_archive_source(data_dir).read(spark),
        f"{scratch_dir}/tickets",
        f"{scratch_dir}/quarantine",
    )
    return table.read()
