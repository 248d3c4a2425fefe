"""Streaming sources backed by files or a Kafka topic."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    shiftleft,
    timestamp_millis,
)
from pyspark.sql.types import StructType

from triagekit.files import HadoopDirectory
from triagekit.functions.encoding import encode_base64
from triagekit.functions.times import from_instant
from triagekit.schemas import STREAM_RECORD

# Number of low bits in ``sequence_no`` that hold the Kafka partition; the remaining bits hold the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class StreamSource:
    """Configuration for a streaming source.

    Attributes:
        location: A file, a directory that is searched recursively, or a Kafka topic.
        format: A Spark file format, or ``kafka`` if that connector is installed.
        start: The starting position when there is no checkpoint, ``earliest`` or ``latest``.
        batch_limit: Maximum files or Kafka records per micro-batch. The rest are deferred to later batches.
        options: Additional Spark reader options.
    """

    location: str
    format: str = "parquet"
    start: str = "earliest"
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )

    def reader_options(self) -> dict[str, str]:
        """Build the options for Spark's stream reader."""
        if self.format == "kafka":
            options = {"subscribe": self.location, "startingOffsets": self.start}
            limit_option = "maxOffsetsPerTrigger"
        else:
            # By default Spark ignores a file that is a week older than the newest one it has seen.
            options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
            limit_option = "maxFilesPerTrigger"
        if self.batch_limit is not None:
            options[limit_option] = str(self.batch_limit)
        return options | dict(self.options)

    def open(
        self, spark: SparkSession, schema: StructType, checkpoint_dir: str
    ) -> DataFrame:
        """Open the stream with an explicit schema. ``checkpoint_dir`` holds the job's recovery state."""
        reader = spark.readStream.format(self.format).options(**self.reader_options())
        if self.format == "kafka":
            return parse_kafka_messages(reader.load(), schema)
        stream_df = reader.schema(schema).load(str(self.location))
        if self.start == "earliest":
            return stream_df
        first_started_at = timestamp_millis(
            lit(HadoopDirectory(spark, checkpoint_dir).first_touched("_first_start"))
        )
        return stream_df.filter(
            col("_metadata.file_modification_time") >= first_started_at
        )


def parse_kafka_messages(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Convert Kafka messages to ``STREAM_RECORD`` rows, or parse their values as JSON for any other schema."""
    if schema != STREAM_RECORD:
        return messages_df.select(
            from_json(col("value").cast("string"), schema).alias("row")
        ).select("row.*")
    return messages_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("sequence_no"),
        col("key").cast("string").alias("partition_key"),
        from_instant("timestamp").alias("arrived_at"),
        coalesce(encode_base64("value"), lit("")).alias("payload"),
    )
