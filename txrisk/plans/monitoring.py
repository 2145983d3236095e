"""Monitoring reports over the feed, the reports and the feature tables.

Every report is a grouped aggregation with partial aggregation before its
shuffle. Where a report needs a per-day reference value (the earliest
arrival on any later day), that value comes from a table with one row per
day, which is small by construction and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.time import as_timestamp, utc_date
from txrisk.operators.feed_quality import first_deliveries
from txrisk.operators.labels import winning_reports


def daily_summary(feed: DataFrame) -> DataFrame:
    """Per UTC date of ``tx_ts`` (and one null-date row): volume, distinct ids, amounts and labels.

    Each kind of id is counted on its own, so that a task holds the ids of one kind, without other values.
    """
    day = utc_date("tx_ts").alias("tx_date")
    parts = feed.groupBy(day).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("tx_amount").cast("decimal(28,2)").alias("amount_sum"),
        F.count(F.when(F.col("tx_amount").isNull(), 1)).cast("bigint").alias("null_amounts"),
        F.count("tx_fraud").cast("bigint").alias("labelled"),
        F.count(F.when(F.col("tx_fraud") == 1, 1)).cast("bigint").alias("fraud"),
    )
    for name, key in (("distinct_tx", "tx_id"), ("customers", "customer_id"), ("terminals", "terminal_id")):
        ids = feed.select(day, key).distinct().groupBy("tx_date").agg(F.count(key).alias(name))
        parts = parts.unionByName(ids, allowMissingColumns=True)
    columns = ("rows", "distinct_tx", "customers", "terminals", "amount_sum", "null_amounts", "labelled", "fraud")
    return parts.groupBy("tx_date").agg(*(F.max(c).alias(c) for c in columns))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per UTC date: arrival lag statistics and rows a latest-day scoring run never selects.

    A row is missed when some row of a later date arrived before it: by the
    time it lands, a newer date exists, so an hourly "latest day" run skips
    it. The earliest arrival over all later dates is a suffix minimum over a
    one-row-per-day table.
    """
    rows = feed.where(F.col("tx_ts").isNotNull()).select(
        utc_date("tx_ts").alias("tx_date"),
        F.floor((F.unix_micros("ingested_at") - F.unix_micros("tx_ts")) / F.lit(1_000_000)).cast("bigint").alias("lag"),
        "ingested_at",
    )
    first_by_day = rows.groupBy("tx_date").agg(F.min("ingested_at").alias("__first"))
    later = Window.orderBy(F.col("tx_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per calendar day: tiny even for years of data.
    cutoffs = first_by_day.select("tx_date", F.min("__first").over(later).alias("__later_first"))
    flagged = rows.join(F.broadcast(cutoffs), "tx_date", "left")
    missed = F.col("__later_first").isNotNull() & (F.col("__later_first") < F.col("ingested_at"))
    return flagged.groupBy("tx_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("lag") > 3600, 1)).cast("bigint").alias("late_1h"),
        F.count(F.when(F.col("lag") > 86400, 1)).cast("bigint").alias("late_1d"),
        F.count(F.when(F.col("lag") < 0, 1)).cast("bigint").alias("early"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
        F.count(F.when(missed, 1)).cast("bigint").alias("missed_by_latest_day"),
    )


def fraud_rate_by_weekday(features: DataFrame) -> DataFrame:
    """Labelled feature rows per weekday: rows, fraud, fraud rate and mean amount."""
    labelled = features.where(F.col("tx_fraud").isNotNull())
    agg = labelled.groupBy("day_of_the_week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tx_fraud") == 1, 1)).alias("fraud"),
        F.avg(F.col("tx_amount").cast("double")).alias("mean_amount"),
    )
    return agg.select(
        "day_of_the_week",
        F.col("rows").cast("bigint"),
        F.col("fraud").cast("bigint"),
        (F.col("fraud") / F.col("rows")).cast("double").alias("fraud_rate"),
        F.col("mean_amount").cast("double"),
    )


def customer_terminal_usage(feed: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Per (customer, terminal) pair paid at: volume, first and last time, amount, and whether listed.

    Pairs are aggregated before the join with the customers' terminal lists,
    so the join sees one row per pair, not per payment.
    """
    pairs = (
        feed.where(F.col("customer_id").isNotNull() & F.col("terminal_id").isNotNull())
        .groupBy("customer_id", "terminal_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.min("tx_ts").alias("first_ts"),
            F.max("tx_ts").alias("last_ts"),
            F.sum("tx_amount").cast("decimal(28,2)").alias("amount_sum"),
        )
    )
    lists = neighbourhoods.select("customer_id", F.col("terminal_ids").alias("__ids"))
    joined = pairs.join(lists, "customer_id", "left")
    listed = F.when(F.col("__ids").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.array_contains(F.col("__ids"), F.col("terminal_id")), F.lit(False))
    )
    return joined.select("customer_id", "terminal_id", "payments", "first_ts", "last_ts", "amount_sum", listed.alias("listed"))


def busy_customers(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers (null as one) with most rows: share of all rows and peak rows in one second.

    The top ``k`` is a bounded top-k over per-customer counts; the per-second
    peak is computed only for those ``k`` keys, broadcast to the scan.
    """
    counts = feed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"))
    total = counts.agg(F.sum("payments")).first()[0] or 0
    top = counts.orderBy(F.col("payments").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    top_keys = F.broadcast(top.select(F.col("customer_id").alias("__c")))
    busy_rows = feed.join(top_keys, feed["customer_id"].eqNullSafe(top_keys["__c"]), "inner")
    per_second = (
        busy_rows.where(F.col("tx_ts").isNotNull())
        .groupBy("__c", F.unix_seconds("tx_ts").alias("__s"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("__c")
        .agg(F.max("__n").alias("max_per_second"))
    )
    # At most k rows remain, so ranking them in one partition is free.
    rank = Window.orderBy(F.col("payments").desc(), F.col("customer_id").asc_nulls_last())
    out = top.join(per_second, top["customer_id"].eqNullSafe(per_second["__c"]), "left")
    return out.select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "customer_id",
        F.col("payments").cast("bigint"),
        (F.col("payments") / F.lit(total)).cast("double").alias("share"),
        F.coalesce(F.col("max_per_second"), F.lit(0)).cast("bigint").alias("max_per_second"),
    )


def label_disagreement(feed: DataFrame, valid_reports: DataFrame) -> DataFrame:
    """Payments whose winning report contradicts the label of their earliest delivery."""
    base = first_deliveries(feed).select("tx_id", F.col("tx_fraud").alias("feed_label"), "tx_ts")
    winners = winning_reports(valid_reports)
    joined = base.join(winners, "tx_id", "inner")
    return joined.where(F.col("feed_label").isNotNull() & (F.col("feed_label") != F.col("reported_label"))).select(
        "tx_id",
        F.col("feed_label").cast("bigint"),
        F.col("reported_label").cast("bigint"),
        "reported_at",
        "reports",
        utc_date("tx_ts").alias("tx_date"),
    )


def partitions_changed_after(feed: DataFrame, watermark) -> DataFrame:
    """Dates that rows arriving after ``watermark`` fall on, with row counts before and after."""
    w = as_timestamp(watermark)
    dated = feed.where(F.col("tx_ts").isNotNull()).select(utc_date("tx_ts").alias("tx_date"), (F.col("ingested_at") > w).alias("__new"))
    per_day = dated.groupBy("tx_date").agg(
        F.count(F.when(~F.col("__new"), 1)).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count(F.when(F.col("__new"), 1)).alias("new_rows"),
    )
    return per_day.where(F.col("new_rows") > 0).select(
        "tx_date", *[F.col(c).cast("bigint").alias(c) for c in ("rows_before", "rows_after", "new_rows")]
    )
