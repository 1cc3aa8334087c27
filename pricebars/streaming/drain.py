"""Draining a stream: process everything available, save offsets, stop.

A drain is one ``availableNow`` run of a streaming query. Offsets and sink
commits live in the checkpoint, so a drain that is stopped and started again
resumes after the last committed batch and never repeats or loses a record.
Every row a drain writes is tagged with the drain's id, which lets the caller
read exactly the rows of that drain back; a batch that was planned but not
committed before a stop is re-run by the next drain. A drain that was stopped
before its caller got the rows back keeps its id, noted beside the offsets, and
the next one returns its rows too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..session import path_exists

DRAIN_COLUMN = "drain_id"


def _open_drain(spark: SparkSession, checkpoint: str) -> str:
    """The note of the drain that hasn't returned yet, or of a new one; its last part is the drain's id.

    Notes are empty folders in ``<checkpoint>-drains``; one called ``<id>.returned`` closes the drain.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}-drains")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    notes = {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()
    waiting = sorted(note for note in notes if not note.endswith(".returned") and f"{note}.returned" not in notes)
    return f"{checkpoint}-drains/{waiting[0] if waiting else 'd' + uuid.uuid4().hex}"


def _write_note(spark: SparkSession, note: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(note)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def start_drain(stream: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet",
                partition_by=(), options: dict | None = None) -> tuple[StreamingQuery, str]:
    """Start draining ``stream`` into a file sink; returns (query, the note of this drain)."""
    note = _open_drain(stream.sparkSession, checkpoint)
    _write_note(stream.sparkSession, note)
    tagged = stream.withColumn(DRAIN_COLUMN, F.lit(note.rsplit("/", 1)[-1]))
    writer = (
        tagged.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
        .partitionBy(DRAIN_COLUMN, *partition_by)
        .trigger(availableNow=True)
    )
    return writer.start(sink_path), note


def drain(stream: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet", partition_by=(),
          options: dict | None = None) -> str:
    """Drain ``stream`` into ``sink_path`` and wait until nothing is left; returns the drain id."""
    query, note = start_drain(stream, sink_path, checkpoint, fmt, partition_by, options)
    query.awaitTermination()
    _write_note(stream.sparkSession, f"{note}.returned")
    return note.rsplit("/", 1)[-1]


def drained_rows(spark: SparkSession, sink_path: str, drain_id: str, schema: StructType) -> DataFrame:
    """Rows one drain committed to a Parquet sink (empty when it found nothing)."""
    if not path_exists(spark, sink_path):
        return spark.createDataFrame([], schema)
    with_drain = StructType(schema.fields + [StructField(DRAIN_COLUMN, StringType(), True)])
    rows = spark.read.schema(with_drain).parquet(sink_path)
    return rows.where(F.col(DRAIN_COLUMN) == drain_id).select(*schema.fieldNames())
