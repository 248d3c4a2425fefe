"""Builders for small test inputs. All people, companies and tickets are fictional."""

from __future__ import annotations

import base64
import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triagekit.sources.datasets import TABLES, table_location

BASE_TIME = datetime(2025, 3, 9, 1, 0)


def make_timestamp(minutes: float = 0, micros: int = 0) -> datetime:
    """Return ``BASE_TIME`` plus an offset. The base is just before a DST transition in the test session time zone."""
    return BASE_TIME + timedelta(minutes=minutes, microseconds=micros)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` over a ``value`` column holding ``values`` and return the results in input order."""
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(
            df.repartition(1).select("position", expression).collect()
        )
    ]


def write_rows(path: Path, schema: StructType, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_table(data_dir: Path, table_name: str, rows: list) -> None:
    write_rows(Path(table_location(data_dir, table_name)), TABLES[table_name], rows)


def append_table_file(data_dir: Path, table_name: str, rows: list) -> str:
    """Append a Parquet part file to a table directory and return the table's location."""
    table_dir = Path(table_location(data_dir, table_name))
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*'))):03d}.parquet",
        TABLES[table_name],
        rows,
    )
    return str(table_dir)


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(table_location(data_dir, table_name)).to_pylist()


def write_file(path: Path, text: str, modified_at: datetime = BASE_TIME) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    mtime = modified_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))


def make_envelope(ticket_id: str | None = "TKT-20250309-1000", **overrides) -> dict:
    fields = {
        "event_name": "TicketSubmitted",
        "submitted_at": "2025-03-09T00:59:30.250000",
        "subject": "Queue stalled",
        "description": "Please have a look.",
        "first_name": "Robin",
        "last_name": "Vale",
        "full_name": "Robin Vale",
        "email": "robin@freight.example",
        "company": "Example Freight",
        "product": "Message Queue",
        "issue_type": "Delivery Delay",
    } | overrides
    contact = {
        name: fields[name]
        for name in ("first_name", "last_name", "full_name", "email", "company")
    }
    return {
        "eventName": fields["event_name"],
        "ticketId": ticket_id,
        "submittedAt": fields["submitted_at"],
        "data": {
            "subject": fields["subject"],
            "description": fields["description"],
            "customer_contact_information": contact,
            "product_issue_information": {
                name: fields[name] for name in ("product", "issue_type")
            },
        },
    }


def encode_payload(content: dict | str | bytes) -> str:
    text = (
        json.dumps(content, ensure_ascii=False)
        if isinstance(content, dict)
        else content
    )
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def make_stream_record(
    sequence_no: int, content: dict | str | bytes, arrived_at: datetime = BASE_TIME
) -> dict:
    return {
        "sequence_no": sequence_no,
        "partition_key": "key",
        "arrived_at": arrived_at,
        "payload": encode_payload(content),
    }


def document(
    execution_id: int,
    ticket: dict,
    priority: str | None = "NORMAL",
    processed_at: datetime = BASE_TIME,
) -> dict:
    scores = {"Mixed": 0.1, "Negative": 0.2, "Neutral": 0.6, "Positive": 0.1}
    return {
        "execution_id": execution_id,
        "processed_at": processed_at,
        "ticket": ticket,
        "sentiment_result": {"Sentiment": "NEUTRAL", "SentimentScore": scores},
        "reply": {
            "statusCode": 200,
            "response": "Thank you.",
            "priority": priority,
            "priority_reasoning": "As stated.",
        },
    }


def make_warehouse_row(ticket_id: str = "TKT-20250309-1000", **overrides) -> dict:
    return {
        "ticket_id": ticket_id,
        "submitted_at": BASE_TIME,
        "customer_first_name": "Robin",
        "customer_last_name": "Vale",
        "customer_full_name": "Robin Vale",
        "customer_email": "robin@freight.example",
        "product": "Message Queue",
        "issue_type": "Delivery Delay",
        "subject": "Queue stalled",
        "description": "Please have a look.",
        "response_text": "Thank you.",
        "sentiment": "NEUTRAL",
        "sentiment_score_mixed": 0.1,
        "sentiment_score_negative": 0.2,
        "sentiment_score_neutral": 0.6,
        "sentiment_score_positive": 0.1,
        "priority": "NORMAL",
        "priority_reasoning": "As stated.",
        "processed_at": make_timestamp(1, micros=7),
    } | overrides


def make_archive_json(
    ticket_id: str | None = "TKT-20250309-1000", indent: int | None = 2, **overrides
) -> str:
    """Return a ticket as archive file JSON, or as a single export line when ``indent`` is None."""
    return json.dumps(
        make_warehouse_row(ticket_id, **overrides),
        indent=indent,
        default=datetime.isoformat,
    )


def make_workflow_run(
    run_id: int, status: str, finished_at: datetime | None, **overrides
) -> dict:
    started_at = (finished_at or BASE_TIME) - timedelta(seconds=5)
    return {
        "run_id": run_id,
        "workflow": "main",
        "ticket_id": "TKT-20250309-1000",
        "started_at": started_at,
        "finished_at": finished_at,
        "reported_at": started_at,
        "status": status,
        "failed_step": None,
    } | overrides


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
