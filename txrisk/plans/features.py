"""Feature tables for training and scoring.

Each feature row is a transaction joined with its labels, plus the weekday
and the customer's trailing counts and sums over five horizons::

    tx_ts, tx_id, customer_id, terminal_id, tx_amount, tx_fraud,
    day_of_the_week, count_tx_amount_by_customer_id_{2h,6h,6d,28d,90d}_1s,
    sum_tx_amount_by_customer_id_{2h,6h,6d,28d,90d}_1s

The label join comes before the windows, so a payment delivered ``k`` times
appears ``k * k`` times and inflates later counts: that is the behaviour the
model was trained on, and it is kept.

History. With ``history="filtered"`` the date filter runs before the windows,
so the windows only see kept rows (at scoring time a "90-day" feature sees
one day). With ``history="full"`` the windows also see earlier rows: the scan
reads one longest horizon further back, the windows run, and only then are
rows kept. Catalyst cannot push a filter through a window, so that lower
bound is added here explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.time import as_date, as_timestamp, weekday_name
from txrisk.operators.selection import attach_labels, cutoff_instant, latest_date, on_date, row_cap
from txrisk.operators.windows import HORIZONS, count_column, snapshot_windows, trailing_windows, window_columns
from txrisk.sources.feed import labels, transactions

LOOKBACK_DAYS = 365
LONGEST_HORIZON = max(n for _, n in HORIZONS)
FEATURE_COLUMNS = (
    "tx_ts",
    "tx_id",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "day_of_the_week",
    *window_columns("tx_amount", "customer_id"),
)


def _reach_back(start) -> F.Column:
    """Earliest time a window of a row at or after ``start`` can see."""
    return F.timestamp_seconds(F.unix_seconds(start) - F.lit(LONGEST_HORIZON))


def add_features(joined: DataFrame, profile: DataFrame | None = None, hot_rows: int | None = None) -> DataFrame:
    """Weekday and the ten customer windows on joined transaction rows."""
    found = trailing_windows(joined, "customer_id", "tx_ts", "tx_amount", profile=profile, hot_rows=hot_rows)
    return found.withColumn("day_of_the_week", weekday_name("tx_ts"))


def _on_partitions(tx: DataFrame, condition) -> DataFrame:
    """Add a filter on the ``tx_date`` partition column when the table has one (partition pruning)."""
    return tx.where(condition) if "tx_date" in tx.columns else tx


def training_features(
    feed: DataFrame,
    as_of=None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    history: str = "filtered",
    limit: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Transactions whose UTC date is after ``as_of - lookback_days``, with labels and features.

    ``as_of`` is a date (text, ``date`` or column), by default today in UTC; null times drop. No upper
    bound, so rows after ``as_of`` pass. ``limit`` keeps a repeatable subset.
    """
    return training_features_from(
        transactions(feed), labels(feed), as_of, lookback_days=lookback_days, history=history, limit=limit, hot_rows=hot_rows
    )


def training_features_from(
    tx: DataFrame,
    lb: DataFrame,
    as_of=None,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    history: str = "filtered",
    limit: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """:func:`training_features` from a transactions table and a labels table.

    A transactions table partitioned by ``tx_date`` (as ingest writes it) is
    also filtered on that column, so only the needed date folders are read.
    """
    as_of = F.current_date() if as_of is None else as_of
    start = cutoff_instant(as_of, lookback_days)
    cut = F.date_sub(as_date(as_of), lookback_days)
    if history == "filtered":
        kept = _on_partitions(tx, F.col("tx_date") > cut).where(F.col("tx_ts") >= start)
        out = add_features(attach_labels(kept, lb), profile=kept, hot_rows=hot_rows)
    elif history == "full":
        reach = _reach_back(start)
        seen = _on_partitions(tx, F.col("tx_date") >= F.to_date(reach)).where(F.col("tx_ts") >= reach)
        out = add_features(attach_labels(seen, lb), profile=seen, hot_rows=hot_rows).where(F.col("tx_ts") >= start)
    else:
        raise ValueError(f"history must be 'filtered' or 'full', not {history!r}")
    out = out.select(*FEATURE_COLUMNS)
    return row_cap(out, limit) if limit is not None else out


def scoring_features(
    feed: DataFrame,
    *,
    history: str = "filtered",
    day=None,
    limit: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Transactions of the newest UTC date in the feed, with labels and features.

    The newest date ``D`` is taken over all transactions (the label join does
    not change the set of times). An empty feed, or one without times, gives
    no rows.
    """
    return scoring_features_from(transactions(feed), labels(feed), history=history, day=day, limit=limit, hot_rows=hot_rows)


def scoring_features_from(
    tx: DataFrame,
    lb: DataFrame,
    *,
    history: str = "filtered",
    day=None,
    limit: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """:func:`scoring_features` from a transactions table and a labels table (pruned by ``tx_date`` if present)."""
    if day is None:
        day = latest_date(tx)
    if day is None:
        return add_features(attach_labels(tx, lb)).select(*FEATURE_COLUMNS).limit(0)
    keep = on_date("tx_ts", day)
    the_day = F.lit(str(day)).cast("date")
    if history == "filtered":
        kept = _on_partitions(tx, F.col("tx_date") == the_day).where(keep)
        out = add_features(attach_labels(kept, lb), profile=kept, hot_rows=hot_rows)
    elif history == "full":
        reach = _reach_back(the_day.cast("timestamp"))
        seen = _on_partitions(tx, F.col("tx_date") >= F.to_date(reach)).where(
            (F.col("tx_ts") >= reach) & F.col("tx_ts").isNotNull()
        )
        out = add_features(attach_labels(seen, lb), profile=seen, hot_rows=hot_rows).where(keep)
    else:
        raise ValueError(f"history must be 'filtered' or 'full', not {history!r}")
    out = out.select(*FEATURE_COLUMNS)
    return row_cap(out, limit) if limit is not None else out


def all_history_features(feed: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every joined row with a time, of every date, with windows over all of them."""
    tx, lb = transactions(feed), labels(feed)
    seen = tx.where(F.col("tx_ts").isNotNull())
    return add_features(attach_labels(seen, lb), profile=seen, hot_rows=hot_rows).select(*FEATURE_COLUMNS)


def velocity_features(feed: DataFrame, key: str = "customer_id", hot_rows: int | None = None) -> DataFrame:
    """Trailing windows by ``key`` on every feed row, repeats included, no labels and no date filter."""
    rows = feed.select("tx_id", key, "tx_ts", "tx_amount")
    out = trailing_windows(rows, key, "tx_ts", "tx_amount", hot_rows=hot_rows)
    return out.select("tx_id", key, "tx_ts", *window_columns("tx_amount", key))


def customer_snapshot(feed: DataFrame, as_of_ts, key: str = "customer_id") -> DataFrame:
    """Each key's trailing windows as of one instant, for serving."""
    return snapshot_windows(feed, key, "tx_ts", "tx_amount", as_timestamp(as_of_ts))


LABEL_LATENCY = 7 * 86_400


def terminal_fraud_columns(latency_days: int = LABEL_LATENCY // 86_400) -> list[str]:
    return [f"count_tx_fraud_by_terminal_id_{h}_{latency_days}d" for h, _ in HORIZONS]


def terminal_fraud_features(feed: DataFrame, latency: int = LABEL_LATENCY, hot_rows: int | None = None) -> DataFrame:
    """Known fraud at each payment's terminal over the trailing horizons, moved back by the time labels take.

    A payment looks at the windows that ended ``latency`` seconds before it,
    so no label that could still be missing at scoring time counts. One row
    per feed row; a row without a time has no fraud behind it.
    """
    rows = feed.select("tx_id", "terminal_id", "tx_ts", "tx_fraud")
    looks = rows.select(
        "terminal_id",
        F.timestamp_micros(F.unix_micros("tx_ts") - latency * 1_000_000).alias("at"),
        F.lit(None).cast("bigint").alias("tx_fraud"),
        F.struct("tx_id", "terminal_id", "tx_ts").alias("payment"),
    )
    frauds = rows.where("tx_fraud = 1 AND tx_ts IS NOT NULL").select("terminal_id", F.col("tx_ts").alias("at"), "tx_fraud")
    both = looks.unionByName(frauds, allowMissingColumns=True)
    counted = trailing_windows(both, "terminal_id", "at", "tx_fraud", hot_rows=hot_rows).where("payment IS NOT NULL")
    names = zip(terminal_fraud_columns(latency // 86_400), HORIZONS, strict=True)
    return counted.select("payment.*", *(F.col(count_column("tx_fraud", "terminal_id", h)).alias(name) for name, (h, _) in names))
