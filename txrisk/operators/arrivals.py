"""Trailing counts and sums over what had arrived by the time of each payment.

Two conditions hold at once here: an event arrived no later than the payment
that looks, and it lies in a window of payment time. Spark brings the rows of
whole customers together in groups of bounded size; within a group,
:func:`count_arrived` answers all payments at once.

It numbers each customer's rows by arrival and halves them again and again by
the bits of that number. An earlier event and a later payment part at exactly
one bit, where the event is in the left and the payment in the right half of one
block. So the answer is the sum, over all bits, of windows in sorted times.

A customer with very many rows is cut by arrival time. Events of the payment's
own piece are counted as above, those of earlier pieces in the same way by the
bits of the piece's number, with the ordinary windows that spread over many tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators.windows import HORIZONS, HOT_KEY_MIN_ROWS, count_column, find_hot_keys, sum_column, trailing_windows

# Tasks run functions of this module; shipping them by value means executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "customer_id"
SECONDS = tuple(n for _, n in HORIZONS)
COUNTS = [f"c{i}" for i in range(len(HORIZONS))]
SUMS = [f"a{i}" for i in range(len(HORIZONS))]

#: Rows that one call of the counting function gets, about.
GROUP_ROWS = 100_000


def count_arrived(customer: np.ndarray, arrival: np.ndarray, second: np.ndarray, values: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """For each row that ``asks``, the sums of ``values`` (one row per measure) over each horizon, as [horizon, measure, row]."""
    order = np.lexsort((arrival, customer))
    new_customer = np.diff(customer[order], prepend=-1) != 0
    later = new_customer | (np.diff(arrival[order], prepend=arrival[order][:1]) != 0)
    # Rows that arrived at once have one number, and see each other.
    steps = np.cumsum(later)
    first = steps[new_customer]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = steps - first[np.cumsum(new_customer) - 1]

    # Each customer gets a range of numbers as long as a power of two; the longest come first, so that blocks never meet.
    highest = np.zeros(customer.max() + 1, dtype=np.int64)
    np.maximum.at(highest, customer, place + 1)
    bits = np.frexp(highest.astype(np.float64))[1]
    by_length = np.argsort(-bits, kind="stable")
    start = np.empty_like(highest)
    start[by_length] = np.cumsum(1 << bits[by_length]) - (1 << bits[by_length])

    since = second - second.min()
    span = int(since.max()) + 1
    asking = np.flatnonzero(asks)
    counted = np.flatnonzero(values.any(axis=0))
    out = np.zeros((len(SECONDS), len(values), len(asks)), dtype=np.int64)
    for bit in range(int(bits.max())):
        left = counted[((place[counted] >> bit) & 1 == 0) & (bits[customer[counted]] > bit)]
        right = asking[((place[asking] + 1) >> bit) & 1 == 1]
        at = ((start[customer[left]] + place[left]) >> (bit + 1)) * span + since[left]
        by_time = np.argsort(at)
        at = at[by_time]
        totals = np.zeros((len(values), len(left) + 1), dtype=np.int64)
        np.cumsum(values[:, left[by_time]], axis=1, out=totals[:, 1:])
        block = ((start[customer[right]] + place[right] + 1) >> (bit + 1)) * span
        before = totals[:, np.searchsorted(at, block + since[right])]
        for i, horizon in enumerate(SECONDS):
            out[i][:, right] += before - totals[:, np.searchsorted(at, block + np.maximum(since[right] - horizon, 0))]
    return out[:, :, asking]


def _count_group(table: pa.Table) -> pa.Table:
    """The rows of ``table`` that ask, with a count and the two parts of a sum for each horizon."""
    customer = table[KEY].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)
    arrival, second, cents = (pc.fill_null(table[c], 0).to_numpy() for c in ("__arrival", "__second", "__value"))
    counts, asks = (table[c].to_numpy() for c in ("__counts", "__asks"))
    # Amounts are summed in two parts, so that no sum of large ones overflows.
    values = np.stack([np.ones(len(cents), dtype=np.int64), cents >> 32, cents & 0xFFFFFFFF]) * counts
    found = count_arrived(customer, arrival, second, values, asks)
    out = table.filter(table["__asks"]).drop_columns(["__arrival", "__second", "__value", "__counts", "__asks", "__group"])
    for i, horizon in enumerate(found):
        for name, column in zip(("c", "__high", "__low"), horizon, strict=True):
            out = out.append_column(f"{name}{i}", pa.array(column))
    return out


def _within(rows: DataFrame, columns: list[str], group: Column, scale: int) -> DataFrame:
    """``columns`` of the rows that ask, with counts and sums over the rows of their own group and customer."""
    numbers = [T.StructField(f"{name}{i}", T.LongType()) for i in range(len(HORIZONS)) for name in ("c", "__high", "__low")]
    found = rows.withColumn("__group", group).groupBy("__group").applyInArrow(_count_group, T.StructType([*rows.select(*columns).schema, *numbers]))
    unit = F.lit(f"1e-{scale}").cast(T.DecimalType(scale + 1, scale))

    def total(i: int) -> Column:
        whole = F.col(f"__high{i}").cast("decimal(18,0)") * F.lit(2**32).cast("decimal(10,0)") + F.col(f"__low{i}")
        return F.when(F.col(f"c{i}") > 0, (whole * unit).cast(T.DecimalType(28, scale))).alias(f"a{i}")

    return found.select(*columns, *COUNTS, *(total(i) for i in range(len(HORIZONS))))


def _earlier_pieces(rows: DataFrame, piece: Column, hot_rows: int | None) -> DataFrame:
    """``tx_id`` of the rows that ask, with counts and sums over the earlier pieces of their customer."""
    rows = rows.withColumn("__piece", piece)
    pieces = rows.select(KEY, "__piece").distinct()
    pieces = pieces.select(F.col(KEY).alias("__k"), F.col("__piece").alias("__p"), F.row_number().over(Window.partitionBy(KEY).orderBy("__piece")).alias("place"))
    top = pieces.agg(F.max("place")).first()[0].bit_length()
    numbered = rows.join(F.broadcast(pieces), rows[KEY].eqNullSafe(pieces["__k"]) & (rows["__piece"] == pieces["__p"]))
    sides = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(asks).alias("asks")) for bit in range(top) for asks in (False, True)))
    in_half = F.expr("shiftright(place, side.bit) & 1") == F.col("side.asks").cast("int")
    entries = numbered.withColumn("side", F.explode(sides)).where(in_half & F.when(F.col("side.asks"), F.col("__asks")).otherwise(F.col("__counts")))
    entries = entries.select(
        F.concat_ws(":", F.coalesce(F.col(KEY).cast("string"), F.lit("")), "side.bit", F.expr("shiftright(place, side.bit + 1)")).alias("block"),
        F.when(F.col("side.asks"), F.col("tx_id")).alias("tx_id"),
        "tx_ts",
        "tx_amount",
        (~F.col("side.asks")).alias("counted"),
    )
    found = trailing_windows(entries, "block", "tx_ts", "tx_amount", counted="counted", hot_rows=hot_rows, exact_sums=True)
    counts = [F.sum(count_column("tx_amount", "block", h)).alias(f"__c{i}") for i, (h, _) in enumerate(HORIZONS)]
    sums = [F.sum(sum_column("tx_amount", "block", h)).alias(f"__a{i}") for i, (h, _) in enumerate(HORIZONS)]
    return found.where("NOT counted").groupBy(F.col("tx_id").alias("__id")).agg(*counts, *sums)


def arrival_windows(events: DataFrame, probes: DataFrame, hot_rows: int | None = None, *, probes_count: bool = False) -> DataFrame:
    """``probes`` with ``c0.., a0..``: their customer's events that arrived no later, counted and summed per horizon.

    Both have ``customer_id, tx_ts, tx_amount, ingested_at``; probes have a unique ``tx_id`` and a time. With
    ``probes_count`` they are events, too. Customers with more than ``hot_rows`` rows are cut by arrival time.
    """
    columns, scale = probes.columns, probes.schema["tx_amount"].dataType.scale
    known = F.col("tx_amount").isNotNull()
    asked = probes.select(*columns, (known & F.lit(probes_count)).alias("__counts"), F.lit(True).alias("__asks"))
    seen = events.where(known & F.col("tx_ts").isNotNull()).select(KEY, "tx_ts", "tx_amount", "ingested_at", F.lit(True).alias("__counts"), F.lit(False).alias("__asks"))
    rows = asked.unionByName(seen, allowMissingColumns=True).withColumns(
        {
            "__arrival": F.unix_micros("ingested_at"),
            "__second": F.unix_seconds("tx_ts"),
            "__value": (F.col("tx_amount") * F.lit(10**scale)).cast("bigint"),
        }
    )
    busy = find_hot_keys(rows, KEY, "ingested_at", hot_rows=hot_rows or HOT_KEY_MIN_ROWS)
    groups = math.ceil(rows.count() / GROUP_ROWS) or 1
    own_group = F.pmod(F.xxhash64(KEY), F.lit(groups))
    if not busy:
        return _within(rows, columns, own_group, scale)

    width = F.coalesce(*(F.when(F.col(KEY).eqNullSafe(F.lit(key)), F.lit(seconds)) for key, seconds in busy))
    piece = F.floor(F.unix_seconds("ingested_at") / width)
    spread = rows.where(width.isNotNull())
    own = _within(spread, columns, F.xxhash64(KEY, piece), scale)
    joined = own.join(_earlier_pieces(spread, piece, hot_rows), F.col("tx_id") == F.col("__id"), "left")
    both = [(F.col(c) + F.coalesce(f"__{c}", F.lit(0))).alias(c) for c in COUNTS]
    both += [F.coalesce(F.col(a) + F.col(f"__{a}"), a, f"__{a}").cast(T.DecimalType(28, scale)).alias(a) for a in SUMS]
    return _within(rows.where(width.isNull()), columns, own_group, scale).unionByName(joined.select(*columns, *both))
