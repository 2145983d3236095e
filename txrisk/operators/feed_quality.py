"""Checks and clean-up of the raw payment feed.

All three are single grouped passes or row-wise expressions: the
de-duplication and the fan-out report aggregate per payment id with partial
aggregation before the shuffle, so a payment delivered many times costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.sources.feed import FEED_COLUMNS

VERSION_COLUMNS = ("tx_ts", "customer_id", "terminal_id", "tx_amount", "tx_fraud")


def invalid_reason() -> Column:
    """First failing check of a feed row, or null for a valid row.

    In order: null time, null customer, null amount, label other than null,
    0 or 1. A null terminal, a zero or negative amount, a repeated id and an
    arrival before the payment time are all valid.
    """
    return (
        F.when(F.col("tx_ts").isNull(), "null_tx_ts")
        .when(F.col("customer_id").isNull(), "null_customer_id")
        .when(F.col("tx_amount").isNull(), "null_tx_amount")
        .when(F.col("tx_fraud").isNotNull() & ~F.col("tx_fraud").isin(0, 1), "bad_label")
    )


def validate(feed: DataFrame) -> DataFrame:
    """Every feed row with a ``reason`` column (null when valid)."""
    return feed.select(*FEED_COLUMNS, invalid_reason().alias("reason"))


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.col(col)]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per payment id: its earliest delivery, plus ``deliveries``, the number of rows with that id.

    Among deliveries sharing the earliest ``ingested_at``, the one whose
    (tx_ts, customer_id, terminal_id, tx_amount, tx_fraud) sorts first,
    column by column with nulls last, wins.
    """
    order = F.struct(
        F.col("ingested_at"), *[c for col in VERSION_COLUMNS for c in _nulls_last(col)]
    )
    payload = F.struct(*[F.col(c) for c in FEED_COLUMNS if c != "tx_id"])
    grouped = feed.groupBy("tx_id").agg(
        F.min_by(payload, order).alias("__first"), F.count(F.lit(1)).alias("deliveries")
    )
    return grouped.select(
        "tx_id", *[F.col(f"__first.{c}").alias(c) for c in FEED_COLUMNS if c != "tx_id"], "deliveries"
    )


def label_join_fanout(feed: DataFrame) -> DataFrame:
    """Payments delivered more than once, with the rows they add to the label join."""
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    per_id = feed.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("k"), F.count_distinct(version).alias("distinct_versions")
    )
    k = F.col("k")
    return per_id.where(k > 1).select(
        "tx_id",
        k.alias("tx_copies"),
        k.alias("label_copies"),
        (k * k).alias("joined_rows"),
        (k * k - 1).alias("extra_rows"),
        F.col("distinct_versions").cast("bigint").alias("distinct_versions"),
    )
