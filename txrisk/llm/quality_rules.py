"""Rule-based quality filtering with thresholds that adapt to each language and source.

Fixed base rules drop documents that are too short or mostly repetition. For
the other rules no cutoff suits every language and source, so each measure's
distribution is kept as a sketch per language and source (counts in bins,
which merge exactly by addition), its quartiles set the threshold, and the
documents are joined with their group's thresholds. The language's sketch
enters each source's with a fixed weight, so that a handful of documents
doesn't set a threshold alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.staging import stage

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Width of a sketch's bins up to a share of 1; above it each bin is wider than the last by this share.
BIN = 0.01

#: A threshold is the upper quartile plus this many interquartile ranges, and
#: at least the measure's own margin above the quartile.
RANGES = 3.0
MARGINS = {"symbol_share": 0.08, "duplicate_line_share": 0.25, "repeat_share": 0.15, "upper_share": 0.15}

#: The language's sketch counts as much as so many documents of the source.
LANGUAGE_WEIGHT = 40

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")
_MEASURED = pa.struct([(c, pa.int64()) for c in _COUNTS])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which occurs more than once in ``words``."""
    n = len(words)
    if n < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n)
    pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[window] > 1
    covered = np.zeros(n, dtype=bool)
    for k in range(3):
        covered[k : k + n - 2] |= repeated
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of the result columns."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    solid = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        len(solid.decode("utf-8", "replace")) if not solid.isascii() else len(solid),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS]))
def measure(texts: pa.Array) -> pa.Array:
    columns = zip(*(count_text(t or b"") for t in texts.cast(pa.binary()).to_pylist()), strict=True)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_MEASURED))


def _shares(m: Column) -> dict[str, Column]:
    return {
        "symbol_share": m["n_symbols"] / F.greatest(m["n_words"], F.lit(1)),
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeat_share": m["n_repeat_words"] / F.greatest(m["n_words"], F.lit(1)),
        "upper_share": m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)),
    }


def _bin(share: Column) -> Column:
    above = F.ceil(F.log(F.greatest(share, F.lit(1.0))) / math.log(1 + BIN))
    return F.when(share <= 1, F.ceil(share / BIN)).otherwise(round(1 / BIN) + above).cast("int")


def _upper_edge(number: Column) -> Column:
    ones = round(1 / BIN)
    return F.when(number <= ones, number * BIN).otherwise(F.pow(F.lit(1 + BIN), number - ones))


def group_thresholds(sketches: DataFrame) -> DataFrame:
    """``lang, source`` and one threshold per measure, from rows of ``lang, source, measure, bin, n``."""
    language = sketches.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n"))
    share = LANGUAGE_WEIGHT * F.col("n") / F.sum("n").over(Window.partitionBy("lang", "measure"))
    language = language.select("lang", "measure", "bin", share.alias("n")).withColumnRenamed("lang", "_lang")
    sources = sketches.select("lang", "source").distinct()
    added = sources.join(language, F.expr("lang <=> _lang")).select("lang", "source", "measure", "bin", "n")
    blended = sketches.select("lang", "source", "measure", "bin", F.col("n").cast("double").alias("n")).unionByName(added)
    blended = blended.groupBy("lang", "source", "measure", "bin").agg(F.sum("n").alias("n"))

    group = Window.partitionBy("lang", "source", "measure")
    share = F.sum("n").over(group.orderBy("bin")) / F.sum("n").over(group)
    quartiles = (
        blended.withColumn("share", share + 1e-12)
        .groupBy("lang", "source", "measure")
        .agg(*(_upper_edge(F.min(F.when(F.col("share") >= q, F.col("bin")))).alias(name) for q, name in ((0.25, "low"), (0.75, "high"))))
    )
    margin = F.create_map(*(F.lit(x) for pair in MARGINS.items() for x in pair))[F.col("measure")]
    limit = F.col("high") + F.greatest(RANGES * (F.col("high") - F.col("low")), margin)
    return quartiles.groupBy("lang", "source").agg(
        *(F.max(F.when(F.col("measure") == m, limit)).alias(f"max_{m}") for m in MARGINS)
    )


def judge_quality(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` (``text, lang, source``) with a struct ``quality`` of counts and verdict.

    ``quality.base_failed`` marks documents under ``MIN_WORDS`` words or with
    over half their words in repeated windows. ``quality.kept`` is false for
    those and for documents above any threshold of their language and source.
    A column named ``quality`` is replaced. A null text counts as empty; null languages and sources are groups of
    their own. Base failures don't enter the sketches.
    """
    return _judge(documents.withColumn("quality", measure("text")))


def _judge(measured: DataFrame) -> DataFrame:
    """``measured`` with the verdict added to its counts in ``quality``."""
    m = F.col("quality")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    shares = F.create_map(*(x for name, share in _shares(m).items() for x in (F.lit(name), share)))
    binned = measured.where(~failed).select("lang", "source", F.explode(shares).alias("measure", "share"))
    bins = _bin(F.col("share")).alias("bin")
    sketches = stage(binned.groupBy("lang", "source", "measure", bins).agg(F.count("*").alias("n")), "quality-sketches")
    limits = stage(group_thresholds(sketches), "quality-thresholds").withColumnsRenamed({"lang": "_lang", "source": "_source"})

    judged = measured.join(limits, measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"]), "left")
    over = [F.coalesce(share > F.col(f"max_{name}"), F.lit(False)) for name, share in _shares(m).items()]
    beyond = over[0] | over[1] | over[2] | over[3]
    verdict = m.withField("base_failed", failed).withField("kept", ~failed & ~beyond)
    return judged.withColumn("quality", verdict).select(*(c for c in measured.columns if c.lower() != "quality"), "quality")


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept. Texts are read once; only their counts are stored."""
    counts = [f"quality.{c}" for c in (*_COUNTS[:5], "base_failed", "kept")]
    measured = documents.select("doc_id", "lang", "source", measure("text").alias("quality"))
    return _judge(stage(measured, "quality-counts")).select("doc_id", *counts)


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns as they are."""
    rows = documents.select("text", "lang", "source", F.struct("*").alias("document"))
    return judge_quality(rows).where("quality.kept").select("document.*")
