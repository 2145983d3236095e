"""Work lists for fraud investigators: each day's riskiest cards, and frauds grouped into cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import materialize

ALERTS_PER_DAY = 100
CASE_GAP_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def daily_alerts(scores: DataFrame, per_day: int = ALERTS_PER_DAY) -> DataFrame:
    """The ``per_day`` riskiest customers of each day, by their riskiest payment.

    ``scores`` are scored payments with ``tx_date``. Logits are compared after
    rounding to eight decimals, ties go to the smaller id. ``fraud`` tells
    whether any of the customer's payments of the day is known as fraud (null:
    none has a label). Spark keeps only the highest ranks of each task before
    it brings a day together.
    """
    known = F.when(F.col("tx_fraud") == 1, True).when(F.col("tx_fraud") == 0, False)
    riskiest = F.max(F.struct(F.round("logit", 8).alias("logit"), (-F.col("tx_id")).alias("id"), "probability"))
    customers = scores.where("customer_id IS NOT NULL").groupBy("tx_date", "customer_id").agg(riskiest.alias("top"), F.max(known).alias("fraud"))
    order = Window.partitionBy("tx_date").orderBy(F.desc("top.logit"), "customer_id")
    ranked = customers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_day)
    return ranked.select("tx_date", "rank", "customer_id", (-F.col("top.id")).alias("tx_id"), F.col("top.probability").alias("probability"), "fraud")


def fraud_cases(payments: DataFrame, labels: DataFrame, reports: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Each card's frauds grouped into cases: a fraud at most ``gap_days`` after the card's last one joins its case.

    ``payments`` has one row per ``tx_id``, ``labels`` its label, and
    ``reports`` all fraud reports. Frauds without a customer or time are left
    out. Missing amounts count as 0. ``loss_after_report`` is what was lost
    later than the case's first report, null without a report.

    Time is cut into periods as long as the gap. All frauds of a card within a
    period belong together, so only periods are put in order, never the
    payments of a busy card.
    """
    span = gap_days * MICROS_PER_DAY
    fraud_ids = labels.where("tx_fraud = 1").select("tx_id")
    reported = reports.where("tx_fraud = 1").groupBy("tx_id").agg(F.min("reported_at").alias("reported_at"))
    frauds = payments.where("customer_id IS NOT NULL AND tx_ts IS NOT NULL").join(fraud_ids, "tx_id", "left_semi").join(reported, "tx_id", "left")
    at = F.unix_micros("tx_ts")
    frauds = materialize(frauds.select("customer_id", "terminal_id", "tx_ts", "tx_amount", "reported_at", F.floor(at / F.lit(span)).alias("period")))

    periods = frauds.groupBy("customer_id", "period").agg(
        F.min("tx_ts").alias("first_ts"), F.max("tx_ts").alias("last_ts"), F.min("reported_at").alias("reported_at")
    )
    by_time = Window.partitionBy("customer_id").orderBy("period")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_time))
    periods = periods.withColumn("opening", F.when(F.coalesce(gap > span, F.lit(True)), F.col("first_ts")))
    periods = periods.withColumn("opening", F.max("opening").over(by_time))
    first_report = F.min("reported_at").over(Window.partitionBy("customer_id", "opening"))
    cases = periods.select("customer_id", "period", "opening", first_report.alias("first_reported_at"))

    amount = F.coalesce("tx_amount", F.lit(0).cast("decimal(18,2)"))
    late = F.when(F.col("tx_ts") > F.col("first_reported_at"), amount).otherwise(F.lit(0).cast("decimal(18,2)"))
    totals = frauds.join(cases, ["customer_id", "period"]).groupBy("customer_id", "opening").agg(
        F.max("tx_ts").alias("last_ts"),
        F.count("*").alias("payments"),
        F.count_distinct("terminal_id").alias("terminals"),
        F.sum(amount).alias("loss"),
        F.min("first_reported_at").alias("first_reported_at"),
        F.sum(late).alias("late"),
    )
    return totals.select(
        "customer_id",
        F.col("opening").alias("first_ts"),
        "last_ts",
        "payments",
        "terminals",
        "loss",
        "first_reported_at",
        F.when(F.col("first_reported_at").isNotNull(), F.col("late")).alias("loss_after_report"),
    )
