"""Scoring each newly arrived payment once, with features as known at its arrival.

A payment is scored at its first delivery that has a payment time; later
copies are not scored again. Its ten customer windows count only feed rows
that had arrived by then (``ingested_at`` no later than its own), so a row
arriving later never revises an earlier score.

Each micro-batch is handled in two steps, each with its own table, both
partitioned by batch id:

* All its deliveries are stored as arrivals, marked where a payment is to be scored.
* Those are scored by :func:`txrisk.operators.arrivals.arrival_windows` over the
  batch's arrivals and the earlier ones of the same customers within the longest horizon.

Writing replaces that batch's partition, and only arrivals of earlier batches
are looked up, so a replayed batch has no double effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.time import weekday_name
from txrisk.operators.arrivals import arrival_windows
from txrisk.operators.linear_model import LinearModel, score
from txrisk.operators.selection import keep_keys
from txrisk.operators.windows import HORIZONS, count_column, sum_column
from txrisk.plans.features import LONGEST_HORIZON
from txrisk.sources.feed import FEED_COLUMNS
from txrisk.sources.tables import overwrite_partitions, path_exists, read

SCORE_COLUMNS = (
    "tx_id",
    "tx_ts",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "logit",
    "probability",
    "predicted_tx_fraud",
    "model_version",
)
KEY = "customer_id"


class ScoringStream:
    def __init__(self, spark: SparkSession, model: LinearModel, root: str, hot_rows: int | None = None):
        self.spark = spark
        self.model = model
        self.root = root.rstrip("/")
        self.arrivals = f"{self.root}/arrivals"
        self.scores = f"{self.root}/scores"
        self.hot_rows = hot_rows

    def _earlier(self, batch_id: int) -> DataFrame | None:
        if not path_exists(self.spark, self.arrivals):
            return None
        return read(self.spark, self.arrivals).where(F.col("batch_id") < batch_id).select(*FEED_COLUMNS)

    def mark_new(self, batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """The batch's deliveries with ``scored``: true for the first one with a time of each payment not scored before."""
        values = [c for col in ("tx_ts", "customer_id", "terminal_id", "tx_amount", "tx_fraud") for c in (F.col(col).isNull(), F.col(col))]
        order = Window.partitionBy("tx_id").orderBy(F.col("tx_ts").isNull(), "ingested_at", *values)
        first = F.col("tx_ts").isNotNull() & (F.row_number().over(order) == 1)
        if earlier is None:
            return batch.select(*FEED_COLUMNS, first.alias("scored"))
        # Only the batch's own ids of the history take part in the join.
        seen = keep_keys(earlier.where(F.col("tx_ts").isNotNull()).select("tx_id"), batch, "tx_id").distinct()
        known = batch.join(seen.withColumn("seen", F.lit(True)), "tx_id", "left")
        return known.select(*FEED_COLUMNS, (first & F.col("seen").isNull()).alias("scored"))

    def features(self, arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """The marked deliveries with the ten windows as known at their arrival."""
        probes, others = arrived.where("scored").select(*FEED_COLUMNS), arrived.where("NOT scored").select(*FEED_COLUMNS)
        if earlier is not None:
            # Bounds travel as epoch microseconds, independent of any time zone.
            low, high = probes.agg(F.min(F.unix_micros("tx_ts")), F.max(F.unix_micros("tx_ts"))).first()
            start = F.timestamp_micros(F.lit(low) - F.lit(LONGEST_HORIZON * 1_000_000))
            window = earlier.where(F.col("tx_ts").between(start, F.timestamp_micros(F.lit(high))))
            others = others.unionByName(keep_keys(window, probes, KEY))
        found = arrival_windows(others, probes, self.hot_rows, probes_count=True)
        counts = [F.col(f"c{i}").alias(count_column("tx_amount", KEY, h)) for i, (h, _) in enumerate(HORIZONS)]
        sums = [F.col(f"a{i}").cast("double").alias(sum_column("tx_amount", KEY, h)) for i, (h, _) in enumerate(HORIZONS)]
        return found.select(*FEED_COLUMNS, weekday_name("tx_ts").alias("day_of_the_week"), *counts, *sums)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._earlier(batch_id)
        marked = self.mark_new(batch.select(*FEED_COLUMNS), earlier)
        marked = marked.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(marked, self.arrivals, ["batch_id"])
        arrived = read(self.spark, self.arrivals, marked.schema).where(F.col("batch_id") == batch_id)
        scored = score(self.features(arrived, earlier), self.model, keep=list(SCORE_COLUMNS[:5]))
        overwrite_partitions(scored.withColumn("batch_id", F.lit(batch_id)), self.scores, ["batch_id"])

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

    def results(self) -> DataFrame:
        return read(self.spark, self.scores).select(*SCORE_COLUMNS)


def run_scoring_stream(spark: SparkSession, model: LinearModel, source: str, root: str, **kw) -> DataFrame:
    """Score everything that has arrived at ``source``, then stop; returns all scores so far."""
    stream = ScoringStream(spark, model, root, hot_rows=kw.pop("hot_rows", None))
    query = stream.start(source, f"{root}/_checkpoints/scoring", **kw)
    query.awaitTermination()
    return stream.results()
