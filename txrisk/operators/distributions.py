"""Comparing the distributions of number columns between two tables, exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import materialize

#: Ranges that a column's distinct values are dealt into for their running counts; a power of two.
RANGES = 256


def _value_counts(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    entries = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns))
    return df.select(F.inline(entries)).groupBy("feature", "value").agg(F.count("*").alias(side))


def range_of(value: Column, cuts: Column) -> Column:
    """How many of the ``RANGES - 1`` ascending ``cuts`` lie below ``value``, by halving steps."""
    steps = F.array(*(F.lit(RANGES >> i) for i in range(1, RANGES.bit_length())))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at))


def largest_gaps(counts: DataFrame, a: str, b: str) -> DataFrame:
    """``feature, gap`` from one row per feature and value with its number of rows ``a`` and ``b`` on either side.

    The gap is the largest difference between the two shares of rows at or
    below any value (the Kolmogorov-Smirnov statistic). Running counts are
    taken within ranges of values, to which the totals of lower ranges are
    added, so no task sorts a whole column. Null when a side has no rows.
    """
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = counts.groupBy("feature").agg(F.percentile_approx("value", steps, 4 * RANGES).alias("cuts"))
    ranged = counts.join(cuts, "feature").withColumn("range", range_of(F.col("value"), F.col("cuts"))).drop("cuts")
    totals = ranged.groupBy("feature", "range").agg(F.sum(a).alias("a"), F.sum(b).alias("b"))
    lower = Window.partitionBy("feature").orderBy("range")
    all_ranges = Window.partitionBy("feature")
    before = totals.select(
        "feature",
        "range",
        *((F.sum(c).over(lower) - F.col(c)).alias(f"{c}_before") for c in "ab"),
        *(F.sum(c).over(all_ranges).alias(f"{c}_all") for c in "ab"),
    )
    upto = Window.partitionBy("feature", "range").orderBy("value")
    running = ranged.select("feature", "range", F.sum(a).over(upto).alias("a"), F.sum(b).over(upto).alias("b"))
    shares = [F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all")) for c in "ab"]
    return running.join(before, ["feature", "range"]).groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("gap"))


def compare_columns(a: DataFrame, b: DataFrame, columns: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """One row per column: its mean and share of nulls in both tables (prefixed by ``names``), and their largest gap.

    Means are over non-null values. A mean of no values, a share of no rows and a gap to no values are null.
    """
    left, right = names
    counts = _value_counts(a, columns, left).unionByName(_value_counts(b, columns, right), allowMissingColumns=True)
    counts = materialize(counts.groupBy("feature", "value").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)))
    known = counts.where("value IS NOT NULL")
    measures = []
    for n in names:
        nulls = F.sum(F.when(F.col("value").isNull(), F.col(n)).otherwise(0))
        values = F.sum(F.when(F.col("value").isNotNull(), F.col(n)).otherwise(0))
        measures.append(F.try_divide(F.sum(F.col("value") * F.col(n)), values).alias(f"{n}_mean"))
        measures.append(F.try_divide(nulls, F.sum(n)).alias(f"{n}_null_share"))
    every = a.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = every.join(counts.groupBy("feature").agg(*measures), "feature", "left").join(largest_gaps(known, left, right), "feature", "left")
    return out.select("feature", *(f"{n}_mean" for n in names), *(f"{n}_null_share" for n in names), "gap")
