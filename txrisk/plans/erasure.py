"""Erasing card holders from the tables of a lasting store.

An erasure can stop at any point and is completed by running it again:

* Labels and fraud reports name payments, not customers. They are cleaned
  before the transactions, which still tell whose payments they are.
* The rows that stay are written beside the store before a table is replaced.
  A table or date that was lost between the two is restored from there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import materialize
from txrisk.sources import tables

# Table, its folder in the store, and the column that tells whose rows to remove. Transactions come last.
STORED = (
    ("txlabels", "tx/txlabels", "tx_id"),
    ("label_updates", "tx/label_updates", "tx_id"),
    ("model_scores", "tx/model_scores", "customer_id"),
    ("customer_profiles", "demographics/customers", "customer_id"),
    ("customer_terminals", "demographics/customersterminals", "customer_id"),
    ("tx", "tx/tx", "customer_id"),
)
DATE = "tx_date"
_DONE = "done boolean"


def _restore(spark: SparkSession, path: str, kept: str) -> None:
    """Put back what a stopped run had taken from the table at ``path`` and not yet replaced."""
    if not tables.table_exists(spark, kept) or tables.read(spark, kept).columns == ["done"]:
        return
    rows, dates = tables.read(spark, kept), tables.folders(spark, kept)
    if dates:
        lost = [day.removeprefix(f"{DATE}=") for day in set(dates) - set(tables.folders(spark, path))]
        if lost:
            day = F.coalesce(F.col(DATE).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
            tables.overwrite_partitions(rows.where(day.isin(lost)), path, [DATE])
    elif not tables.table_exists(spark, path):
        tables.overwrite(rows, path)


def remove_rows(spark: SparkSession, path: str, kept: str, mark: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
    """Remove the rows for which ``mark`` sets ``gone``; returns how many were removed and are left.

    ``mark`` adds the boolean column ``gone`` to the table's rows. ``kept`` is
    a folder of this function's own for the rows that stay, emptied at the end.
    In a table partitioned by ``tx_date``, dates without such rows are not
    written. Other tables are replaced as a whole, and only when a row goes.
    """
    if tables.written_by_stream(spark, path):
        raise ValueError(f"{path} is maintained by a stream, whose readers follow its own list of files")
    _restore(spark, path, kept)
    stored = tables.read(spark, path)
    dated = bool(tables.folders(spark, path))
    day = F.col(DATE) if dated else F.lit(None).cast("date")
    # One row per calendar day at most.
    days = mark(stored).groupBy(day.alias("day")).agg(F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("left")).collect()
    touched = [d for d in days if d["gone"]]
    if touched:
        rows = stored
        if dated:
            on_days = F.col(DATE).isin([d["day"] for d in touched if d["day"]])
            rows = stored.where(F.coalesce(on_days, F.lit(any(d["day"] is None for d in touched))))
        rows = mark(rows).where(~F.col("gone")).select(*stored.columns)
        if dated:
            by_day = [DATE]
            # Each stored file holds one date, so the rows are written as they are read, without a shuffle.
            staged = tables.overwrite(rows, kept, by_day)
            tables.overwrite_partitions(staged.select(*stored.columns), path, by_day)
            for emptied in (d["day"] for d in touched if not d["left"]):
                folder = f"{path}/{DATE}={emptied or '__HIVE_DEFAULT_PARTITION__'}"
                tables.overwrite(spark.createDataFrame([], stored.drop(DATE).schema), folder)
        else:
            tables.overwrite(tables.overwrite(rows, kept), path)
    if tables.path_exists(spark, kept):
        tables.overwrite(spark.createDataFrame([], _DONE), kept)
    return sum(d["gone"] for d in days), sum(d["left"] for d in days)


def erase_customers(spark: SparkSession, root: str, customer_ids: Sequence[int]) -> DataFrame:
    """Erase ``customer_ids`` from the six tables of the store at ``root``.

    Removes the customers' own rows, and the labels and fraud reports of every
    payment that has a row of theirs. All other rows stay as they are, repeats
    and nulls included. Returns ``table_name, rows_removed, rows_left`` for
    each table, counted in this run: after a completed erasure nothing is left
    to remove.
    """
    listed = F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
    paths = {name: f"{root}/{folder}" for name, folder, _ in STORED}
    # Dates of transactions that a stopped run took away hold none of the customers' rows any more.
    theirs = tables.read(spark, paths["tx"]).where(listed).select(F.col("tx_id").alias("_id"), F.lit(True).alias("_theirs")).distinct()
    # Stored first, so that Spark knows their size and doesn't shuffle all labels for a few payments.
    theirs = materialize(theirs)

    def own(rows: DataFrame) -> DataFrame:
        return rows.withColumn("gone", listed)

    def of_payments(rows: DataFrame) -> DataFrame:
        return rows.join(theirs, F.col("tx_id") == F.col("_id"), "left").withColumn("gone", F.col("_theirs").isNotNull())

    counts = [
        (name, *remove_rows(spark, paths[name], f"{root}/_erasure/{name}", own if key == "customer_id" else of_payments))
        for name, _, key in STORED
    ]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")
