"""A toxicity score for documents from a factorization machine over hashed terms.

Words and their beginnings are hashed into a fixed number of features. Each
feature has a weight, and a short vector whose products with those of other
features weigh every pair: an insult beside the name of a group can count for
more than the two do apart, which no sum of single weights expresses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.terms import Terms, clear_features, labelled_sample

#: The fit uses at most so many labelled documents of each class, chosen by a hash of their id.
SAMPLE_PER_CLASS = 4_000

#: At most so many features, the clearest ones, enter the model.
MODEL_FEATURES = 1_000

FACTORS = 4
PENALTY = 1e-3
STEPS = 300
STEP_SIZE = 0.05

class FactorizationMachine:
    """``bias + sum of w[i] x[i] + sum over pairs of (v[i] . v[j]) x[i] x[j]``, fitted by logistic loss."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - (x * x) @ (self.factors**2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> FactorizationMachine:
        """Both classes weigh the same, so a logit of 0 is the cutoff whatever their shares."""
        (n, m), y = x.shape, y.astype(x.dtype)
        start = np.random.default_rng(1).normal(0, 0.03, (m, FACTORS))
        values = np.concatenate([np.zeros(1 + m), start.ravel()]).astype(x.dtype)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        importance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(x.dtype) / n
        squares = x * x
        for step in range(1, STEPS + 1):  # Adam
            model = cls(values[0], values[1 : m + 1], values[m + 1 :].reshape(m, FACTORS))
            error = importance * (1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))) - y)
            slope = x.T @ error + PENALTY * model.weights
            pairs = x.T @ (error[:, None] * (x @ model.factors)) - model.factors * (squares.T @ error)[:, None]
            slopes = np.concatenate([[error.sum()], slope, (pairs + PENALTY * model.factors).ravel()]).astype(x.dtype)
            mean = 0.9 * mean + 0.1 * slopes
            square = 0.999 * square + 0.001 * slopes**2
            values = values - STEP_SIZE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        return cls(float(values[0]), values[1 : m + 1], values[m + 1 :].reshape(m, FACTORS))


def _values(terms: Terms, texts: pa.Array, n_features: int) -> np.ndarray:
    """One row for each text: the logarithm of one plus each feature's count."""
    x = np.zeros((len(texts), n_features), dtype=np.float32)
    for row, text in zip(x, texts, strict=True):
        counts = terms.count(text.as_py())
        row[list(counts)] = list(counts.values())
    return np.log1p(x)


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id, text``); from 0.5 on a text counts as toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean); only rows where
    ``learn`` holds are used. Labels that are null or match no document are
    ignored. A null text counts as empty. Repeated rows get equal scores. When
    labels of either class are missing, every score is the share of toxic ones
    (0 without any label).
    """
    sample = labelled_sample(documents, labels.where(learn), "toxic", SAMPLE_PER_CLASS)
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        score = F.lit(share)
    else:
        chosen = clear_features(sample, MODEL_FEATURES)

        @F.arrow_udf(T.ArrayType(T.FloatType()))
        def features(texts: pa.Array) -> pa.Array:
            return pa.array(list(_values(Terms(chosen), texts, len(chosen))), pa.list_(pa.float32()))

        rows = sample.select("label", features("text").alias("x")).toArrow()
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, len(chosen))
        model = FactorizationMachine.fit(x, rows["label"].to_numpy())

        @F.arrow_udf(T.DoubleType())
        def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            terms = Terms(chosen)
            for batch in texts:
                logits = model.logits(_values(terms, batch, len(chosen))).astype(np.float64)
                yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

        score = judge("text")
    return documents.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learned from four fifths of the ids; ``held_out`` marks the fifth whose labels were not used."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(documents, labels, ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
