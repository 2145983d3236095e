"""Fraud risk spread over the network of cards and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import materialize

# Each round divides the largest possible error by four; it starts at a half.
ROUNDS = 11


def _meet(links: DataFrame, risks: DataFrame, end: str) -> DataFrame:
    """Payments, own fraud share, exposure and risk of every ``end``, from the risks at the other end."""
    payments = F.sum("payments")
    met = links.join(risks, "customer" if end == "terminal" else "terminal").groupBy(end).agg(
        payments.alias("payments"),
        (F.sum("frauds") / payments).alias("own_share"),
        (F.sum(F.col("payments") * F.col("risk")) / payments).alias("exposure"),
    )
    return met.withColumn("risk", (F.col("own_share") + F.col("exposure")) / 2)


def network_risk(payments: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``kind, id, payments, own_share, exposure, risk`` of every customer and terminal with a payment.

    ``payments`` has one row per payment; those without a customer or terminal
    are left out, and a missing label counts as not fraud. ``own_share`` is the
    share of fraud among a party's payments, ``exposure`` the average risk of
    the parties it dealt with, weighted by payments, and ``risk`` the mean of
    the two.

    The payments are first reduced to one row per customer and terminal that
    dealt with each other. Risks are then passed along these links, from one
    side to the other and back. A pass halves the largest error whatever the
    network looks like, so the number of rounds is fixed. A busy party's links
    are summed in each task before they meet, and Spark splits its join.
    """
    known = payments.where("customer_id IS NOT NULL AND terminal_id IS NOT NULL")
    links = materialize(
        known.groupBy(F.col("customer_id").alias("customer"), F.col("terminal_id").alias("terminal")).agg(
            F.count("*").alias("payments"), F.count_if(F.coalesce(F.col("tx_fraud") == 1, F.lit(False))).alias("frauds")
        )
    )
    terminals = links.groupBy("terminal").agg((F.sum("frauds") / F.sum("payments")).alias("risk"))
    for _ in range(rounds):
        customers = _meet(links, terminals.select("terminal", "risk"), "customer")
        terminals = materialize(_meet(links, customers.select("customer", "risk"), "terminal"))
    customers = _meet(links, terminals.select("terminal", "risk"), "customer")
    sides = [side.select(F.lit(kind).alias("kind"), F.col(kind).alias("id"), "payments", "own_share", "exposure", "risk")
             for kind, side in (("customer", customers), ("terminal", terminals))]
    return sides[0].unionByName(sides[1])
