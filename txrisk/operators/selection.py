"""Row selection: the label join, date filters, the row cap and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.hashing import id_bucket, id_md5
from txrisk.functions.time import as_date, utc_date
from txrisk.session import materialize

# Hex digits that name a hash range of the row cap: at most 65,536 ranges.
HASH_DIGITS = 4

JOINED_COLUMNS = ("tx_ts", "tx_id", "customer_id", "terminal_id", "tx_amount", "tx_fraud")


def attach_labels(tx: DataFrame, labels: DataFrame, key: str = "tx_id") -> DataFrame:
    """Left-join labels onto transactions by payment id.

    Unlabelled transactions stay with a null label, labels of unknown
    payments drop, and a payment with ``k`` transaction rows and ``m`` label
    rows yields ``k * m`` rows. Both sides grow with the feed, so this is a
    shuffle join on ``tx_id``; no broadcast hint.
    """
    joined = tx.join(labels, key, "left")
    return joined.select(*[c for c in JOINED_COLUMNS if c in joined.columns])


def cutoff_instant(as_of, days: int) -> Column:
    """First instant whose UTC date is after ``as_of`` minus ``days`` days."""
    return F.date_add(F.date_sub(as_date(as_of), days), 1).cast("timestamp")


def latest_date(df: DataFrame, ts: str = "tx_ts"):
    """Newest UTC date of ``ts`` in ``df`` (a ``datetime.date``), or None when every time is null.

    Evaluated eagerly: one aggregate over a single column, partial then
    final. A literal date lets the following filter reach the Parquet scan
    and prune partitions, which a lazy subquery would not.
    """
    return df.agg(F.max(utc_date(ts))).first()[0]


def on_date(ts: str, day) -> Column:
    """``ts`` falls on UTC date ``day``, written as a time range so that it pushes down."""
    start = as_date(day).cast("timestamp")
    return (F.col(ts) >= start) & (F.col(ts) < F.date_add(as_date(day), 1).cast("timestamp"))


def row_cap(df: DataFrame, n: int, id_col: str = "tx_id") -> DataFrame:
    """A repeatable top ``n``: rows ordered by the MD5 of the id's text, the id, then every column.

    A plain ordered limit sends ``n`` rows from every partition into one
    merge task. MD5 values are uniform, so the rows are first counted by hash
    range, from their ids alone (the other columns aren't computed for that),
    and only the ranges that hold the first ``n`` rows are sorted.
    """
    order = [id_md5(id_col).asc(), F.col(id_col).asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c != id_col]
    prefix = F.coalesce(F.substring(id_md5(id_col), 1, HASH_DIGITS), F.lit(""))
    ranges = df.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("prefix")) - F.col("n")
    last = ranges.select("prefix", before.alias("before")).where(F.col("before") < n).agg(F.max("prefix")).first()[0]
    return df.where(prefix <= F.lit(last)).orderBy(*order).limit(n)


def holdout_flag(id_col: str = "tx_id", share: int = 20) -> Column:
    """True for ids in the holdout: first 8 hex digits of MD5(id text) mod 100 below ``share``."""
    return id_bucket(id_col, 100) < F.lit(share)


def holdout_split(df: DataFrame, id_col: str = "tx_id", share: int = 20) -> DataFrame:
    """Labelled rows with ``split`` = holdout or train, by the id hash."""
    return df.where(F.col("tx_fraud").isNotNull()).select(
        id_col, "tx_fraud", F.when(holdout_flag(id_col, share), "holdout").otherwise("train").alias("split")
    )


def keep_keys(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``keys`` (null keys match each other).

    The distinct keys are stored first, so the join is planned by their real
    size in bytes: broadcast below Spark's threshold, else a shuffle semi-join.
    """
    distinct = materialize(keys.select(F.col(key).alias("__key")).distinct())
    return big.join(distinct, big[key].eqNullSafe(distinct["__key"]), "left_semi")
