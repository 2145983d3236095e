"""A quality score for documents, learned from preferences between pairs of them.

In the Bradley-Terry model a document wins against another with the
probability logistic(s - t), where s and t are their scores. Labelled good and
bad documents are paired, and a linear score is fitted by logistic loss on the
differences of their features: counts of the text, and how much of it is made
up of words that tell good from bad. A quantile of the labelled documents' scores,
as many as are bad, then becomes the cutoff at which the reported score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.quality_rules import measure
from txrisk.llm.staging import stage
from txrisk.llm.terms import Terms, clear_features, labelled_sample

#: The fit uses at most so many labelled documents of each class, chosen by a hash of their id.
SAMPLE_PER_CLASS = 5_000

#: Documents of the other class that each sampled document is compared with.
OPPONENTS = 8

#: At most so many hashed words and word beginnings are features.
WORD_FEATURES = 200

PENALTY = 1e-3
STEPS = 30

#: Share of each class that may lie on the wrong side when the cutoff is set.
EDGE = 0.02


def features(counts: Column) -> list[Column]:
    """What a score may depend on: properties of the text alone."""
    n_words = F.greatest(counts["n_words"], F.lit(1))
    return [
        F.log1p(counts["n_words"]),
        counts["word_chars"] / n_words,
        F.sqrt(counts["n_symbols"] / n_words),
        F.sqrt(counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1))),
        F.sqrt(counts["n_repeat_words"] / n_words),
        F.sqrt(counts["n_upper"] / F.greatest(counts["word_chars"], F.lit(1))),
    ]


def word_shares(terms: Terms, texts: pa.Array, n_words: pa.Array, n_features: int) -> np.ndarray:
    """One row for each text: the root of each feature's share of the words."""
    x = np.zeros((len(texts), n_features))
    for row, text in zip(x, texts, strict=True):
        counts = terms.count(text.as_py())
        row[list(counts)] = list(counts.values())
    return np.sqrt(x / np.maximum(n_words.to_numpy(zero_copy_only=False), 1)[:, None])


def fit_preferences(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Weights of the linear score, from rows of features of both classes."""
    row = np.arange(max(len(good), len(bad)))
    x = np.concatenate([good[row % len(good)] - bad[(row + k * len(bad) // OPPONENTS) % len(bad)] for k in range(OPPONENTS)])
    scale = x.std(axis=0) + 1e-9
    x = x / scale
    weights = np.zeros(x.shape[1])
    for _ in range(STEPS):  # Newton's method
        lost = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
        slope = x.T @ lost / len(x) - PENALTY * weights
        curve = (x * (lost * (1 - lost))[:, None]).T @ x / len(x) + PENALTY * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights / scale


def score_documents(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id, text``); a higher score is better.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); only rows where
    ``learn`` holds are used. Labels that are null or match no document are
    ignored. A null text counts as empty. Without labels of both kinds every
    score is one half.
    """
    labels = labels.where(learn)
    sample = labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS)
    if sample.select("label").distinct().count() < 2:
        return documents.select("doc_id", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    chosen = clear_features(sample, WORD_FEATURES)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def words(texts: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array(list(word_shares(Terms(chosen), texts, n_words, len(chosen))), pa.list_(pa.float64()))

    counts = features(F.col("m"))
    rows = sample.select("label", "text", measure("text").alias("m"))
    rows = rows.select("label", F.array(*counts).alias("counts"), words("text", "m.n_words").alias("words")).collect()
    good, bad = (np.array([r.counts + r.words for r in rows if r.label == side]) for side in (1, 0))
    weights = fit_preferences(good, bad)
    word_weights = weights[len(counts) :]

    @F.arrow_udf(T.DoubleType())
    def word_score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        terms = Terms(chosen)
        for texts, n_words in batches:
            yield pa.array(word_shares(terms, texts, n_words, len(chosen)) @ word_weights)

    linear = sum((F.lit(w) * x for w, x in zip(weights.tolist(), counts, strict=False)), word_score("text", "m.n_words"))
    measured = documents.select("doc_id", "text", measure("text").alias("m"))
    values = stage(measured.select("doc_id", linear.alias("linear")), "quality-scores")
    known = values.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    # The cutoff lies between the quantiles just inside the bad and the good share.
    bad = known.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    edges = known.agg(F.percentile_approx("linear", [(1 - EDGE) * bad, 1 - (1 - EDGE) * (1 - bad)], 10_000)).first()[0]
    cutoff = sum(edges) / 2 if edges else 0.0
    score = 1 / (1 + F.exp(F.lit(cutoff) - F.col("linear")))
    return values.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learned from two thirds of the ids; ``held_out`` marks the third whose labels were not used."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_documents(documents, labels, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
