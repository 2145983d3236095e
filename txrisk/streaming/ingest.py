"""Appending newly arrived feed files to the date-partitioned transactions table.

The feed lands as Parquet files in a folder. A file stream source picks up
new files in arrival order, and the Parquet file sink appends each
micro-batch into ``tx_date`` partitions (late rows go to their own, possibly
older, date). The sink commits every batch in its metadata log together with
the checkpointed source offsets, so after a stop or a failure the stream
resumes where it left off: no row lost, none doubled. Readers of the table
see committed batches only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.sources.ingest import dated_transactions
from txrisk.sources.tables import read


def feed_schema(spark: SparkSession, source: str):
    """Schema of the feed files at ``source`` (a folder or a glob of Parquet files)."""
    return read(spark, source).schema


def start_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` into the table at ``table_path``."""
    reader = spark.readStream.schema(feed_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = dated_transactions(reader.parquet(source))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("tx_date")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, table_path: str, checkpoint: str, **kw):
    """Ingest everything that has arrived, then stop; returns the table."""
    query = start_ingest(spark, source, table_path, checkpoint, **kw)
    query.awaitTermination()
    return read(spark, table_path)
