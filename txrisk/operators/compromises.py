"""Known compromises of cards and terminals: from free-form log lines to flags on payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START = r"(\d{4}-\d{2}-\d{2}(?:[ T]+\d{2}:\d{2}:\d{2})?)"
_LAST_DAY = "9999-12-31"
_DAYS = r"0*([1-9]\d*)\s*(?:d|days)?"
_ID = r"0*([1-9]\d*)"
#: Field order of the three spellings: START,KIND,ID,DAYS with commas or semicolons, and a sentence.
_FIELDS = tuple(rf"(?i)^\s*{_START}\s*{s}\s*(customer|terminal)\s*{s}\s*{_ID}\s*{s}\s*{_DAYS}\s*$" for s in ",;")
_SENTENCE = rf"(?i)^\s*(customer|terminal)\s+{_ID}\s+compromised\s+from\s+{_START}\s+for\s+{_DAYS}\s*$"


def parse_windows(lines: DataFrame) -> DataFrame:
    """Typed windows ``kind, id, start, end`` from rows of ``line``; repeated lines give one window.

    Lines of another form, with a date that doesn't exist, or with numbers
    that don't fit are left out.
    """

    def first(*places: tuple[str, int]) -> Column:
        found = [F.nullif(F.regexp_extract("line", pattern, group), F.lit("")) for pattern, group in places]
        return F.coalesce(*found)

    by_comma, by_semicolon = _FIELDS
    start = F.regexp_replace(first((by_comma, 1), (by_semicolon, 1), (_SENTENCE, 3)), "[ Tt]+", " ")
    windows = lines.select(
        F.lower(first((by_comma, 2), (by_semicolon, 2), (_SENTENCE, 1))).alias("kind"),
        first((by_comma, 3), (by_semicolon, 3), (_SENTENCE, 2)).try_cast("bigint").alias("id"),
        start.try_cast("timestamp").alias("start"),
        first((by_comma, 4), (by_semicolon, 4), (_SENTENCE, 4)).cast("double").alias("days"),
    )
    # A window that would end after the last day that has a date ends then.
    days = F.least("days", F.date_diff(F.lit(_LAST_DAY).cast("date"), F.to_date("start"))).cast("bigint")
    end = F.timestamp_micros(F.unix_micros("start") + days * 86_400_000_000)
    return windows.where("id IS NOT NULL AND start IS NOT NULL AND days IS NOT NULL").select("kind", "id", "start", end.alias("end")).distinct()


def flag_compromised(payments: DataFrame, windows: DataFrame) -> DataFrame:
    """Every payment with ``customer_compromised`` and ``terminal_compromised``: a window of that id covers its time.

    A window includes its start and not its end. Payments without an id or a
    time are not flagged. Each id's windows travel as one row, so overlapping
    windows repeat no payment.
    """
    for kind in ("customer", "terminal"):
        spans = F.collect_set(F.struct("start", "end")).alias("_spans")
        known = windows.where(F.col("kind") == kind).groupBy(F.col("id").alias("_id")).agg(spans)
        covered = F.exists("_spans", lambda w: (w["start"] <= F.col("tx_ts")) & (F.col("tx_ts") < w["end"]))
        payments = payments.join(known, F.col(f"{kind}_id") == F.col("_id"), "left")
        payments = payments.withColumn(f"{kind}_compromised", F.coalesce(covered, F.lit(False))).drop("_id", "_spans")
    return payments
