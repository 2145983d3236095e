"""Signals around payments: where card data may have been stolen, how payments fit their profiles, and cards that travel too fast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.windows import find_hot_keys

MICROS_PER_DAY = 86_400_000_000
FOLLOW_DAYS = 28


def common_purchase_points(feed: DataFrame, follow_days: int = FOLLOW_DAYS) -> DataFrame:
    """``terminal_id, customers, victims, victim_share``: how many of a terminal's cards had fraud elsewhere soon after.

    A visit is a payment not known as fraud. Its customer is a victim when a
    fraud at another terminal follows within ``follow_days`` days. Rows
    without a customer, terminal or time are left out.

    Time is cut into periods of ``follow_days``. A fraud that follows a visit
    lies later in the visit's own period, where only the last one at another
    terminal matters, or in the next, where only the first one does. So visits
    and frauds are reduced to their first and last time per customer,
    terminal and period before they meet, and no pairs of payments are formed.
    """
    span = follow_days * MICROS_PER_DAY
    rows = feed.where("customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_ts IS NOT NULL").select(
        "customer_id", "terminal_id", F.unix_micros("tx_ts").alias("at"), F.coalesce(F.col("tx_fraud") == 1, F.lit(False)).alias("fraud")
    )
    period = F.expr(f"(at - pmod(at, {span})) div {span}").alias("period")
    spans = rows.groupBy("customer_id", "terminal_id", period, "fraud").agg(F.min("at").alias("first"), F.max("at").alias("last"))

    # The last and first fraud of each customer and period, and those at any other terminal than theirs.
    whole = Window.partitionBy("customer_id", "period")
    frauds = spans.where("fraud").withColumns(
        {
            "latest": F.max(F.struct("last", "terminal_id")).over(whole),
            "earliest": F.min(F.struct("first", "terminal_id")).over(whole),
        }
    )
    edges = frauds.groupBy("customer_id", "period").agg(
        F.max("latest").alias("latest"),
        F.max(F.when(F.col("terminal_id") != F.col("latest.terminal_id"), F.col("last"))).alias("latest_else"),
        F.min("earliest").alias("earliest"),
        F.min(F.when(F.col("terminal_id") != F.col("earliest.terminal_id"), F.col("first"))).alias("earliest_else"),
    )
    same = edges.select("customer_id", "period", "latest", "latest_else")
    following = edges.select("customer_id", (F.col("period") - 1).alias("period"), "earliest", "earliest_else")

    def elsewhere(edge: str, at: str) -> Column:
        return F.when(F.col(f"{edge}.terminal_id") != F.col("terminal_id"), F.col(f"{edge}.{at}")).otherwise(F.col(f"{edge}_else"))

    visits = spans.where("NOT fraud").join(same, ["customer_id", "period"], "left").join(following, ["customer_id", "period"], "left")
    followed = (F.col("first") < elsewhere("latest", "last")) | (F.col("last") + span >= elsewhere("earliest", "first"))
    by_customer = visits.groupBy("terminal_id", "customer_id").agg(F.max(F.coalesce(followed, F.lit(False))).alias("victim"))
    counted = by_customer.groupBy("terminal_id").agg(F.count("*").alias("customers"), F.count_if("victim").alias("victims"))
    return counted.select("terminal_id", "customers", "victims", (F.col("victims") / F.col("customers")).alias("victim_share"))


def _finite(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def profile_features(feed: DataFrame, customers: DataFrame, terminals: DataFrame) -> DataFrame:
    """Every payment with ``home_distance``, ``amount_deviation`` and ``terminal_age_days``, from its two profiles.

    The distance lies between the card holder's home and the terminal, the
    deviation is in standard deviations of the customer's amounts, and the age
    counts whole days since the terminal opened (negative before). A feature
    is null when a value it needs is missing or not finite, or the deviation is 0.
    """
    customers = customers.select("customer_id", *map(_finite_as, ("home_x", "home_y", "mean_amount", "std_amount")))
    terminals = terminals.select("terminal_id", *map(_finite_as, ("loc_x", "loc_y")), "opened_at")
    rows = feed.select("tx_id", "customer_id", "terminal_id", "tx_ts", "tx_amount")
    joined = rows.join(customers, "customer_id", "left").join(terminals, "terminal_id", "left")
    age = joined.withColumn("_age", F.unix_micros("tx_ts") - F.unix_micros("opened_at"))
    deviation = (F.col("tx_amount").cast("double") - F.col("mean_amount")) / F.nullif("std_amount", F.lit(0.0))
    return age.select(
        "tx_id",
        "customer_id",
        "terminal_id",
        "tx_ts",
        F.hypot(F.col("home_x") - F.col("loc_x"), F.col("home_y") - F.col("loc_y")).alias("home_distance"),
        deviation.alias("amount_deviation"),
        F.expr(f"(_age - pmod(_age, {MICROS_PER_DAY})) div {MICROS_PER_DAY}").alias("terminal_age_days"),
    )


def _finite_as(column: str) -> Column:
    return _finite(column).alias(column)


def travel_features(feed: DataFrame, terminals: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every payment with the time, distance and speed since the same card's previous payment.

    Times are whole seconds, and payments of one second don't see each other.
    If the card paid at several terminals in its previous second, the nearest
    counts. The features are null for a card's first payment, and where the
    customer, the time or the terminal's place is unknown.

    Each card's payments are put in order in one place. Only a card with very
    many is cut by time; each piece takes the last second before it from a table of pieces.
    """
    places = terminals.select("terminal_id", *map(_finite_as, ("loc_x", "loc_y"))).where("loc_x IS NOT NULL AND loc_y IS NOT NULL")
    rows = feed.select("tx_id", "customer_id", "terminal_id", "tx_ts").join(places, "terminal_id", "left")
    second = F.when(F.col("loc_x").isNotNull() & F.col("customer_id").isNotNull(), F.unix_seconds("tx_ts"))
    busy = find_hot_keys(feed.where("customer_id IS NOT NULL"), "customer_id", "tx_ts", hot_rows=hot_rows)
    width = F.coalesce(*(F.when(F.col("customer_id") == key, F.lit(seconds)) for key, seconds in busy), F.lit(None).cast("bigint"))
    # Rows that have no place in the order are dealt by their id.
    piece = F.when(second.isNull(), -1 - F.pmod("tx_id", F.lit(1000))).otherwise(F.coalesce(F.floor(second / width), F.lit(0)))
    rows = rows.withColumns({"second": second, "piece": piece.cast("bigint")})

    place, here = F.struct("loc_x", "loc_y"), F.when(F.col("second").isNotNull(), F.struct("second", "places"))
    by_time = Window.partitionBy("customer_id", "piece").orderBy("second")
    found = rows.withColumn("places", F.collect_set(place).over(by_time.rangeBetween(0, 0)))
    found = found.withColumn("previous", F.last(here).over(by_time.rangeBetween(Window.unboundedPreceding, -1)))
    if busy:
        seconds = rows.where(F.col("second").isNotNull() & F.col("customer_id").isin([key for key, _ in busy]))
        seconds = seconds.groupBy("customer_id", "piece", "second").agg(F.collect_set(place).alias("places"))
        pieces = seconds.groupBy("customer_id", "piece").agg(F.max_by(here, "second").alias("last"))
        before = F.lag("last").over(Window.partitionBy("customer_id").orderBy("piece"))
        found = found.join(F.broadcast(pieces.select("customer_id", "piece", before.alias("before"))), ["customer_id", "piece"], "left")
        found = found.withColumn("previous", F.coalesce("previous", "before"))

    previous = F.when(F.col("second").isNotNull(), F.col("previous"))
    distance = F.array_min(F.transform(previous["places"], lambda p: F.hypot(F.col("loc_x") - p["loc_x"], F.col("loc_y") - p["loc_y"])))
    measured = found.withColumns({"distance": distance, "passed": F.col("second") - previous["second"]})
    return measured.select(
        "tx_id",
        "customer_id",
        "terminal_id",
        "tx_ts",
        F.col("passed").alias("seconds_since_previous"),
        F.col("distance").alias("distance_from_previous"),
        (F.col("distance") / F.col("passed")).alias("speed"),
    )
