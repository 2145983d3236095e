"""Applying fraud reports to the labels table as they arrive.

Each micro-batch of reports is split into valid and quarantined reports.
The batch's winning report per payment is written to a change log
partitioned by batch id, and the quarantined reports to a quarantine table
the same way; both writes replace only that batch's partition, so a replayed
batch has no double effect.

The labels table is the feed's first-delivery labels with every logged
change applied. Because a change wins by the maximum of
``(reported_at, tx_fraud)``, the result does not depend on batch sizes, the
order of batches, or replays. Writing a batch touches only that batch's
reports; the labels table itself is rebuilt by :func:`compact_labels`
(merge on read), which a run performs once it has drained the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.feed_quality import first_deliveries
from txrisk.operators.labels import known_ids, merge_labels, split_reports
from txrisk.operators.selection import keep_keys
from txrisk.sources.tables import overwrite, overwrite_partitions, path_exists, read

CHANGE_SCHEMA = "tx_id bigint, tx_fraud bigint, reported_at timestamp, batch_id int"


class LabelStream:
    def __init__(self, spark: SparkSession, feed: DataFrame, root: str):
        self.spark = spark
        self.feed = feed
        self.root = root.rstrip("/")
        self.changes = f"{self.root}/label_changes"
        self.quarantine = f"{self.root}/label_quarantine"
        self.labels = f"{self.root}/txlabels"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Only the batch's payment ids are looked up in the feed.
        ids = known_ids(keep_keys(self.feed.select("tx_id"), batch, "tx_id"))
        valid, quarantined = split_reports(batch, ids)
        winners = valid.groupBy("tx_id").agg(F.max(F.struct("reported_at", "tx_fraud")).alias("__w")).select(
            "tx_id", F.col("__w.tx_fraud").alias("tx_fraud"), F.col("__w.reported_at").alias("reported_at")
        )
        overwrite_partitions(winners.withColumn("batch_id", F.lit(batch_id)), self.changes, ["batch_id"])
        overwrite_partitions(quarantined.withColumn("batch_id", F.lit(batch_id)), self.quarantine, ["batch_id"])

    def start(self, source: str, checkpoint: str, *, max_files_per_trigger: int | None = None):
        schema = read(self.spark, source).schema
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return (
            reader.parquet(source)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def compact_labels(self) -> DataFrame:
        """Rebuild the labels table from the feed and all logged changes."""
        base = first_deliveries(self.feed).select("tx_id", "tx_fraud")
        if path_exists(self.spark, self.changes):
            log = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes)
            winners = log.groupBy("tx_id").agg(F.max(F.struct("reported_at", "tx_fraud")).alias("__w")).select(
                "tx_id",
                F.col("__w.tx_fraud").alias("reported_label"),
                F.col("__w.reported_at").alias("reported_at"),
            )
        else:
            winners = self.spark.createDataFrame([], "tx_id bigint, reported_label bigint, reported_at timestamp")
        return overwrite(merge_labels(base, winners), self.labels)


def run_label_stream(spark: SparkSession, feed: DataFrame, source: str, root: str, **kw) -> DataFrame:
    """Drain the report stream from ``source`` into the labels table under ``root`` and return it."""
    stream = LabelStream(spark, feed, root)
    query = stream.start(source, f"{root}/_checkpoints/label_updates", **kw)
    query.awaitTermination()
    return stream.compact_labels()
