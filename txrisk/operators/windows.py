"""Trailing count and sum of earlier amounts per key, over several horizons.

For a row at whole second ``s`` and a horizon of ``n`` seconds, the window
covers the rows of the same key (all null keys forming one key) whose second
lies in ``[s - n, s - 1]``: rows in the same second never see each other, and
a row exactly ``n`` seconds back counts. Only non-null amounts are counted
and summed; the sum is exact (decimal) and then converted to double, and is
null when the count is 0. A row with a null time gets the count and sum over
all rows of its key with a null time, itself included.

How it is computed
------------------
A sliding range frame re-aggregates the whole frame for every row, so its
cost is rows times frame size, which is quadratic on a busy key. Counts and
sums can be subtracted instead, so with running totals ``C(k)`` and ``S(k)``
over ``[-inf, s - k]`` the window is ``C(1) - C(n + 1)``. Spark updates
frames that start at ``unboundedPreceding`` incrementally, so all horizons
cost one exchange, one sort and one linear ``Window`` pass.

One key still goes to one task in that plan. A key holding a large share of
the rows (a fleet card, the null key) is therefore split by time, apart from
the rows of all other keys, which take the plan above: its rows are partitioned by ``(key, time bucket)``, and each row also emits, for every
horizon, an "expiry" entry at ``s + n``. Within a bucket, running totals of
rows and of expiries strictly before ``s`` are taken; totals of earlier
buckets are added from a small per-bucket table. Then

    count over [s - n, s - 1] = rows before s - expiries of horizon n before s

which needs no pairs of rows and no frame that spans buckets. Keys are
classified as hot from a per-key row count; the hot list is small by
construction (at most ``total / threshold`` keys), so it fits in a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five horizons of the feature set, as (label, seconds): 2 hours, 6 hours,
# 6 days, 28 days and 90 days. Labels become part of the column names.
HORIZONS: tuple[tuple[str, int], ...] = (
    ("2h", 7200),
    ("6h", 21600),
    ("6d", 518400),
    ("28d", 2419200),
    ("90d", 7776000),
)

# A key with more rows than this (and more than its fair share of one shuffle
# partition) is split into time buckets.
HOT_KEY_MIN_ROWS = 200_000


def count_column(value: str, key: str, label: str) -> str:
    return f"count_{value}_by_{key}_{label}_1s"


def sum_column(value: str, key: str, label: str) -> str:
    return f"sum_{value}_by_{key}_{label}_1s"


def window_columns(value: str, key: str, horizons: Sequence[tuple[str, int]] = HORIZONS) -> list[str]:
    """Names of the count columns, then the sum columns, in horizon order."""
    return [count_column(value, key, h) for h, _ in horizons] + [sum_column(value, key, h) for h, _ in horizons]


def _zero_of(dtype: T.DataType) -> Column:
    return F.lit("0").cast(dtype) if not isinstance(dtype, T.StringType) else F.lit("")


def find_hot_keys(
    profile: DataFrame,
    key: str,
    ts: str,
    *,
    hot_rows: int | None = None,
    hot_min_rows: int = HOT_KEY_MIN_ROWS,
) -> list[tuple]:
    """Keys of ``profile`` with more rows than the hot threshold, with a bucket width.

    Returns ``(key, width_seconds)`` pairs. The threshold is ``hot_rows`` when
    given, else the larger of ``hot_min_rows`` and one shuffle partition's
    fair share of the rows, so there are never more hot keys than shuffle
    partitions. Only these keys reach the driver.
    """
    memo_key = (profile.semanticHash(), key, ts, hot_rows, hot_min_rows)
    if memo_key in _HOT_MEMO:
        return _HOT_MEMO[memo_key]
    found = _find_hot_keys(profile, key, ts, hot_rows, hot_min_rows)
    if len(_HOT_MEMO) >= 64:
        _HOT_MEMO.pop(next(iter(_HOT_MEMO)))
    _HOT_MEMO[memo_key] = found
    return found


# Hot-key lists by plan. The list only decides how rows are partitioned, never
# the result, so a list that is stale for changed data is still correct.
_HOT_MEMO: dict[tuple, list[tuple]] = {}


def _find_hot_keys(profile, key, ts, hot_rows, hot_min_rows) -> list[tuple]:
    spark = profile.sparkSession
    s = F.unix_seconds(F.col(ts))
    stats = profile.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    total, biggest = stats.agg(F.sum("n"), F.max("n")).first()
    if not total:
        return []
    if hot_rows is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        hot_rows = max(hot_min_rows, math.ceil(total / max(parts, 1)))
    threshold = max(1, hot_rows)
    if biggest <= threshold:
        return []
    busy = stats.where(F.col("n") > threshold)
    # Bucket widths follow the middle of a key's times: one stray time far away must not widen them.
    times = profile.select(F.col(key).alias("__key"), s.alias("__s"))
    times = times.join(F.broadcast(busy), times["__key"].eqNullSafe(busy["k"]))
    middle = F.percentile_approx("__s", [0.05, 0.95], 1000).alias("middle")
    hot = times.groupBy("k").agg(F.max("n").alias("n"), middle).collect()
    bucket_rows = max(1, threshold // 4)
    out = []
    for row in hot:
        low, high = row["middle"] or (0, 0)
        width = max(1, math.ceil((high - low + 1) / 0.9 * bucket_rows / row["n"]))
        out.append((row["k"], int(width)))
    return out


def trailing_windows(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    horizons: Sequence[tuple[str, int]] = HORIZONS,
    *,
    counted: str | None = None,
    hot_keys: list[tuple] | None = None,
    profile: DataFrame | None = None,
    hot_rows: int | None = None,
    exact_sums: bool = False,
) -> DataFrame:
    """Add trailing count and sum columns of ``value`` by ``key`` to every row.

    ``counted`` optionally names a boolean column; rows where it is not true
    still get features but are not counted in anyone's window (used to score
    probe rows against history). Hot keys come from ``hot_keys`` when given,
    else are found from ``profile`` (by default ``df`` itself), a cheaper
    DataFrame whose keys and times resemble ``df``'s. With ``exact_sums`` the
    sums stay decimal instead of becoming doubles.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(profile if profile is not None else df, key, ts, hot_rows=hot_rows)
    if not hot_keys:
        return _plain_windows(df, key, ts, value, horizons, counted, exact_sums)
    # Splitting costs several times as much for each row, so only the hot keys' rows are split.
    is_hot = _is_listed(key, [k for k, _ in hot_keys])
    rest = _plain_windows(df.where(~is_hot), key, ts, value, horizons, counted, exact_sums)
    return rest.unionByName(_split_windows(df.where(is_hot), key, ts, value, horizons, counted, hot_keys, exact_sums))


def _is_listed(key: str, keys: list) -> Column:
    """True for rows whose ``key`` is among ``keys``, which may hold null; otherwise false, never null."""
    listed = F.col(key).isin([k for k in keys if k is not None])
    return F.when(F.col(key).isNull(), F.lit(None in keys)).otherwise(listed)


def _counted(value: str, counted: str | None) -> Column:
    cond = F.col(value).isNotNull()
    if counted is not None:
        cond = cond & F.coalesce(F.col(counted), F.lit(False))
    return cond


def _finish(count: Column, total: Column, cnt_name: str, sum_name: str, exact: bool = False) -> tuple[Column, Column]:
    count = F.coalesce(count, F.lit(0)).cast("bigint")
    return count.alias(cnt_name), F.when(count > 0, total if exact else total.cast("double")).alias(sum_name)


def _plain_windows(df, key, ts, value, horizons, counted, exact=False) -> DataFrame:
    cols = df.columns
    s = F.unix_seconds(F.col(ts))
    c = F.when(_counted(value, counted), F.lit(1))
    a = F.when(_counted(value, counted), F.col(value))
    w = Window.partitionBy(key).orderBy("__s")

    def upto(k: int):
        return w.rangeBetween(Window.unboundedPreceding, -k)

    staged = df.select("*", s.alias("__s"), c.alias("__c"), a.alias("__a"))
    # Each distinct frame is evaluated once; the differences come after.
    running = [F.count("__c").over(upto(1)).alias("__c1"), F.sum("__a").over(upto(1)).alias("__s1")]
    for i, (_, n) in enumerate(horizons):
        running += [F.count("__c").over(upto(n + 1)).alias(f"__cn{i}"), F.sum("__a").over(upto(n + 1)).alias(f"__sn{i}")]
    windowed = staged.select(*cols, "__s", *running)

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    null_ts = F.col("__s").isNull()
    counts, sums = [], []
    for i, (label, _) in enumerate(horizons):
        cnt, tot = _finish(
            F.when(null_ts, z("__c1")).otherwise(z("__c1") - z(f"__cn{i}")),
            F.when(null_ts, z("__s1")).otherwise(z("__s1") - z(f"__sn{i}")),
            count_column(value, key, label),
            sum_column(value, key, label),
            exact,
        )
        counts.append(cnt)
        sums.append(tot)
    return windowed.select(*[F.col(x) for x in cols], *counts, *sums)


def _split_windows(df, key, ts, value, horizons, counted, hot_keys, exact=False) -> DataFrame:
    """The windows of ``df``, which holds rows of ``hot_keys`` only."""
    cols = df.columns
    entries = _split_entries(df, key, ts, value, horizons, counted, hot_keys)

    part = ["__kz", "__kn", "__b"]
    earlier = Window.partitionBy(*part).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    # Kind 0 are the rows themselves, kind i + 1 their expiries of horizon i.
    kinds = [(f"{j}{x}", F.when(F.col("kind") == j, F.col(f"__{x}"))) for j in range(len(horizons) + 1) for x in ("c", "a")]
    windowed = entries.select(*part, "t", "kind", "__row", *(F.sum(x).over(earlier).alias(f"__r{name}") for name, x in kinds))

    # Grouped before its shuffle (partial aggregation), this branch moves one row per bucket and map task.
    per_bucket = entries.where(F.col("t").isNotNull()).groupBy(*part).agg(*(F.sum(x).alias(f"__t{name}") for name, x in kinds))
    before = Window.partitionBy("__kz", "__kn").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*part, *(F.sum(f"__t{name}").over(before).alias(f"__p{name}") for name, _ in kinds))

    # Rows without a time are in a bucket of their own (null) that has no prefix; its frame holds the rows without a time.
    joined = windowed.where(F.col("kind") == 0).join(prefix, part, "left")

    def upto(name: str) -> Column:
        return F.coalesce(F.col(f"__p{name}"), F.lit(0)) + F.coalesce(F.col(f"__r{name}"), F.lit(0))

    counts, sums = [], []
    for i, (label, _) in enumerate(horizons):
        cnt, tot = _finish(
            upto("0c") - upto(f"{i + 1}c"),
            upto("0a") - upto(f"{i + 1}a"),
            count_column(value, key, label),
            sum_column(value, key, label),
            exact,
        )
        counts.append(cnt)
        sums.append(tot)
    return joined.select(*[F.col(f"__row.{x}").alias(x) for x in cols], *counts, *sums)


def _split_entries(df, key, ts, value, horizons, counted, hot_keys) -> DataFrame:
    """Each row in its time bucket, and one more entry per horizon where the row leaves the window."""
    cols, key_type = df.columns, df.schema[key].dataType
    widths = T.StructType([T.StructField("__hk", key_type), T.StructField("__w", T.LongType())])
    hot = df.sparkSession.createDataFrame(hot_keys, widths)
    ok = _counted(value, counted)
    base = df.select(
        F.struct(*[F.col(x) for x in cols]).alias("__row"),
        F.col(key).alias("__k"),
        F.unix_seconds(F.col(ts)).alias("__s"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).alias("__c"),
        F.when(ok, F.col(value)).alias("__a"),
    )
    rows = base.join(F.broadcast(hot), base["__k"].eqNullSafe(hot["__hk"]), "left")

    own = F.struct(F.lit(0).alias("kind"), F.col("__s").alias("t"))
    expiries = [
        F.struct(F.lit(i + 1).alias("kind"), (F.col("__s") + F.lit(n)).alias("t")) for i, (_, n) in enumerate(horizons)
    ]
    fan = F.when(F.col("__s").isNotNull() & (F.col("__c") == 1), F.array(own, *expiries)).otherwise(F.array(own))
    return (
        rows.select("__row", "__k", "__c", "__a", "__w", F.inline(fan))
        .select(
            F.coalesce(F.col("__k"), _zero_of(key_type)).alias("__kz"),
            F.col("__k").isNull().alias("__kn"),
            F.floor(F.col("t") / F.col("__w")).alias("__b"),
            "t",
            "kind",
            "__c",
            "__a",
            F.when(F.col("kind") == 0, F.col("__row")).alias("__row"),
        )
    )


def snapshot_windows(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    at: Column,
    horizons: Sequence[tuple[str, int]] = HORIZONS,
) -> DataFrame:
    """Each key's trailing counts and sums for a hypothetical row at instant ``at``.

    One grouped aggregation with conditional sums: partial aggregation runs
    before the shuffle, so a busy key costs no more than any other. Keys
    whose rows all fall outside every horizon still appear, with zero counts.
    Rows with a null time or a null key are ignored.
    """
    a = F.unix_seconds(at)
    s = F.unix_seconds(F.col(ts))
    ok = F.col(value).isNotNull() & s.isNotNull()
    aggs_c, aggs_s = [], []
    for label, n in horizons:
        inside = ok & (s >= a - F.lit(n)) & (s <= a - F.lit(1))
        aggs_c.append(F.count(F.when(inside, F.lit(1))).alias(f"__c{label}"))
        aggs_s.append(F.sum(F.when(inside, F.col(value))).alias(f"__s{label}"))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs_c, *aggs_s)
    out = [F.col(key)]
    out += [F.col(f"__c{label}").cast("bigint").alias(count_column(value, key, label)) for label, _ in horizons]
    out += [
        F.when(F.col(f"__c{label}") > 0, F.col(f"__s{label}").cast("double")).alias(sum_column(value, key, label))
        for label, _ in horizons
    ]
    return grouped.select(*out)
