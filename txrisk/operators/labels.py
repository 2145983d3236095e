"""Later fraud reports: validation, the winning report per payment, and merging into labels.

A report counts when its label is 0 or 1 and its payment id exists in the
feed. Per payment the report with the latest ``reported_at`` wins; among
reports at that same instant, label 1 wins. That rule is a maximum over
``(reported_at, tx_fraud)``, so applying reports in any order, in any
batches, or twice, gives the same labels.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python tasks run functions of this module; shipping them by value means
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPORT_COLUMNS = ("tx_id", "tx_fraud", "reported_at", "report_source", "note")
LABEL_COLUMNS = ("tx_id", "tx_fraud", "label_source", "updated_at")


def good_label() -> Column:
    return F.coalesce(F.col("tx_fraud").isin(0, 1), F.lit(False))


def known_ids(feed: DataFrame) -> DataFrame:
    return feed.select("tx_id").distinct()


def split_reports(reports: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` reports; quarantined ones carry a ``reason``."""
    flagged = reports.join(ids.select("tx_id", F.lit(True).alias("__known")), "tx_id", "left")
    reason = F.when(~good_label(), "bad_label").when(F.col("__known").isNull(), "unknown_tx_id")
    staged = flagged.select(*REPORT_COLUMNS, reason.alias("reason"))
    valid = staged.where(F.col("reason").isNull()).drop("reason")
    quarantined = staged.where(F.col("reason").isNotNull())
    return valid, quarantined


def winning_reports(valid: DataFrame) -> DataFrame:
    """Per payment: the winning label, its ``reported_at``, and ``reports``, distinct valid reports."""
    best = F.max(F.struct("reported_at", "tx_fraud"))
    return valid.groupBy("tx_id").agg(
        best.alias("__w"), F.count_distinct(F.struct(*[F.col(c) for c in REPORT_COLUMNS])).alias("reports")
    ).select(
        "tx_id",
        F.col("__w.tx_fraud").alias("reported_label"),
        F.col("__w.reported_at").alias("reported_at"),
        F.col("reports").cast("bigint").alias("reports"),
    )


def merge_labels(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Labels table: the winning report's label where one exists, else the base label."""
    joined = base.select("tx_id", F.col("tx_fraud").alias("__base")).join(winners, "tx_id", "left")
    has = F.col("reported_label").isNotNull()
    return joined.select(
        "tx_id",
        F.when(has, F.col("reported_label")).otherwise(F.col("__base")).cast("bigint").alias("tx_fraud"),
        F.when(has, "update").otherwise("feed").alias("label_source"),
        F.when(has, F.col("reported_at")).alias("updated_at"),
    )


def _normalise(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).lower()


@F.pandas_udf(T.StringType())
def normalised_source(values: pd.Series) -> pd.Series:
    """Report source with surrounding white space removed, NFC-normalised and lower-cased."""
    return values.map(_normalise)


def with_source(reports: DataFrame) -> DataFrame:
    """Add ``source``: the normalised report source.

    The Python step runs once per distinct raw source (free text, but few
    distinct values), and the mapping is joined back.
    """
    mapping = reports.select("report_source").distinct().select(
        "report_source", normalised_source("report_source").alias("source")
    )
    return reports.join(mapping, reports["report_source"].eqNullSafe(mapping["report_source"]), "left").drop(
        mapping["report_source"]
    )


def coverage(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """Per normalised source: volume, distinct payments, fraud share inputs, invalid and orphan reports."""
    flagged = with_source(reports).join(ids.select("tx_id", F.lit(True).alias("__known")), "tx_id", "left")
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("tx_id").alias("distinct_tx"),
        F.count(F.when(F.col("tx_fraud") == 1, 1)).alias("fraud_reports"),
        F.count(F.when(~good_label(), 1)).alias("invalid_reports"),
        F.count(F.when(F.col("__known").isNull(), 1)).alias("orphan_reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    ).select(
        "source",
        *[F.col(c).cast("bigint").alias(c) for c in ("reports", "distinct_tx", "fraud_reports", "invalid_reports", "orphan_reports")],
        "first_reported_at",
        "last_reported_at",
    )
