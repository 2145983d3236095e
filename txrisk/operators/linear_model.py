"""Scoring, explaining and ranking features with a linear (logistic) model
stored as a weights table.

A model version is a small table of ``(feature, category, weight, mean)``
rows plus one ``(intercept)`` row:

* a row with a null category is a number: it adds ``weight * x``, where ``x``
  is the feature column as a double and a null ``x`` takes ``mean`` (a null
  ``mean`` counts as 0);
* a row with a category adds ``weight`` when the feature's text equals the
  category exactly (ids compare as decimal text); null or unlisted values add
  nothing.

``logit`` is the intercept plus all these terms and ``probability`` is
``1 / (1 + exp(-logit))``. Explanations are exact for a linear model: with
``baseline = intercept + sum(weight * mean)``, a feature's attribution is
``sum(weight * (x - mean))`` over its rows, and baseline plus all
attributions equals the logit (linear SHAP).

The weights are collected to the driver and compiled into column
expressions. A weights table does not grow with the data: it is bounded by
the features and the category cap of the encoding. Categories are joined as
a small table of (text, weight).
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"


@dataclass
class LinearModel:
    """One model version's weights, grouped by feature in first-seen order."""

    intercept: float
    numbers: "OrderedDict[str, tuple[float, float | None]]" = field(default_factory=OrderedDict)
    categories: "OrderedDict[str, list[tuple[str, float, float | None]]]" = field(default_factory=OrderedDict)
    version: int | None = None
    name: str | None = None

    @property
    def features(self) -> list[str]:
        seen = list(self.numbers) + [f for f in self.categories if f not in self.numbers]
        return seen

    @classmethod
    def from_rows(cls, rows, name: str | None = None, version: int | None = None) -> "LinearModel":
        """Build from ``(feature, category, weight, mean)`` rows (any order, duplicates ignored)."""
        intercept = 0.0
        numbers: OrderedDict = OrderedDict()
        categories: OrderedDict = OrderedDict()
        seen = set()
        for feature, category, weight, mean in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "")):
            ident = (feature, category)
            if ident in seen:
                continue
            seen.add(ident)
            if feature == INTERCEPT:
                intercept += float(weight)
            elif category is None:
                numbers[feature] = (float(weight), None if mean is None else float(mean))
            else:
                categories.setdefault(feature, []).append((category, float(weight), None if mean is None else float(mean)))
        return cls(intercept, numbers, categories, version, name)

    @classmethod
    def from_table(cls, weights: DataFrame, name: str, version: int) -> "LinearModel":
        """Load one ``(model_name, version)`` from a weights table."""
        rows = (
            weights.where((F.col("model_name") == name) & (F.col("version") == version))
            .select("feature", "category", "weight", "mean")
            .distinct()
            .collect()
        )
        if not rows:
            raise LookupError(f"no weights for model {name} version {version}")
        return cls.from_rows([tuple(r) for r in rows], name, version)

    def baseline(self) -> float:
        total = self.intercept
        for weight, mean in self.numbers.values():
            total += weight * (mean if mean is not None else 0.0)
        for cats in self.categories.values():
            for _, weight, mean in cats:
                total += weight * (mean if mean is not None else 0.0)
        return total

    # -- column expressions -------------------------------------------------

    def _number_term(self, feature: str, centred: bool) -> Column:
        weight, mean = self.numbers[feature]
        # A missing mean counts as 0, here and in the baseline.
        m = F.lit(mean if mean is not None else 0.0).cast("double")
        x = F.coalesce(F.col(feature).cast("double"), m)
        return F.lit(weight) * ((x - m) if centred else x)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Attach the weight of each category feature's value as a helper column.

        A left join with a table of the feature's categories, which are
        unique, so no row is repeated. The table is as small as the model and
        broadcast: Spark doesn't know its size and would shuffle the rows.
        """
        for feature, cats in self.categories.items():
            key, weight = f"__k_{feature}", f"__w_{feature}"
            table = df.sparkSession.createDataFrame([(c, w) for c, w, _ in cats], f"`{key}` string, `{weight}` double")
            df = df.join(F.broadcast(table), F.col(feature).cast("string") == F.col(key), "left").drop(key)
        return df

    def _category_term(self, feature: str, centred: bool) -> Column:
        cats = self.categories[feature]
        hit = F.coalesce(F.col(f"__w_{feature}"), F.lit(0.0))
        if not centred:
            return hit
        shift = sum(w * (m if m is not None else 0.0) for _, w, m in cats)
        return hit - F.lit(shift)

    def term(self, feature: str, centred: bool = False) -> Column:
        """This feature's contribution to the logit (centred: minus its baseline share)."""
        parts = []
        if feature in self.numbers:
            parts.append(self._number_term(feature, centred))
        if feature in self.categories:
            parts.append(self._category_term(feature, centred))
        out = parts[0]
        for p in parts[1:]:
            out = out + p
        return out

    def logit(self) -> Column:
        out = F.lit(self.intercept)
        for feature in self.features:
            out = out + self.term(feature)
        return out

    def attributions(self) -> list[tuple[str, Column]]:
        return [(f, self.term(f, centred=True)) for f in self.features]


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


PREDICT_COLUMNS = (
    "tx_id",
    "tx_ts",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "logit",
    "probability",
    "predicted_tx_fraud",
    "model_version",
)


def score(df: DataFrame, model: LinearModel, threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Add ``logit``, ``probability``, ``predicted_tx_fraud`` and ``model_version``.

    ``keep`` lists the input columns to carry (default: all). Any label in
    the input is passed through and never read.
    """
    keep = list(df.columns) if keep is None else keep
    logit = model.logit()
    staged = model.prepare(df).select(*keep, logit.alias("logit"))
    prob = sigmoid(F.col("logit"))
    return staged.select(
        *keep,
        "logit",
        prob.alias("probability"),
        F.when(prob > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("predicted_tx_fraud"),
        F.lit(model.version).cast("bigint").alias("model_version"),
    )


def predict(df: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """Score feature rows into the prediction columns (input label passed through)."""
    keep = [c for c in PREDICT_COLUMNS[:6]]
    return score(df, model, threshold, keep=keep)


def rounded_size(attribution: Column) -> Column:
    """The absolute attribution rounded to six decimals, half up.

    Spark's ``round`` goes through decimal text for each value. It is only
    needed close to a half, where a product in doubles could fall on the
    wrong side, and for large values.
    """
    millionths = F.abs(attribution) * 1e6
    nearest = F.rint(millionths)
    plain = (millionths < 1e9) & (F.abs(millionths - nearest) < 0.49999)
    return F.when(plain, nearest / 1e6).otherwise(F.abs(F.round(attribution, 6)))


def _ranked(df: DataFrame, model: LinearModel, keep: list[str]) -> tuple[DataFrame, Column]:
    """``keep``, ``logit``, the attributions in order of feature names (``__parts``) and their places by rank (``__order``).

    Also returns the array of names. Attributions are computed once, in a
    step of their own, and only numbers are sorted.
    """
    found = sorted(model.attributions(), key=lambda x: x[0])
    parts = model.prepare(df).select(*keep, model.logit().alias("logit"), F.array(*(a for _, a in found)).alias("__parts"))
    sizes = F.transform("__parts", lambda part, i: F.struct((-rounded_size(part)).alias("size"), i.alias("place")))
    return parts.select("*", F.sort_array(sizes)["place"].alias("__order")), F.array(*(F.lit(name) for name, _ in found))


def explain(df: DataFrame, model: LinearModel, top_k: int | None = 5, keep: list[str] | None = None) -> DataFrame:
    """One row per input row and kept rank: baseline, rank, feature and attribution.

    Features are ranked by absolute attribution rounded to six decimals,
    descending, ties by feature name; ``top_k=None`` keeps them all. The
    ranking is a sort of a small per-row array, done JVM-side.
    """
    keep = ["tx_id", "tx_ts", "customer_id"] if keep is None else keep
    ranked, names = _ranked(df, model, keep)
    order = F.col("__order") if top_k is None else F.slice("__order", 1, top_k)
    return ranked.select(*keep, "logit", "__parts", F.posexplode(order).alias("__pos", "__place")).select(
        *keep,
        "logit",
        sigmoid(F.col("logit")).alias("probability"),
        F.lit(model.baseline()).alias("baseline"),
        (F.col("__pos") + 1).cast("int").alias("rank"),
        names[F.col("__place")].alias("feature"),
        F.col("__parts")[F.col("__place")].alias("attribution"),
    )


def explain_ranked(df: DataFrame, model: LinearModel, keep: list[str] | None = None) -> DataFrame:
    """One row per input row: logit, probability, baseline and every feature's attribution.

    ``attributions`` is an array of ``(feature, attribution)`` in rank order
    (absolute attribution rounded to six decimals, descending, ties by
    name), so one stored row carries the whole explanation and the table
    stays as long as its input.
    """
    keep = ["tx_id", "tx_ts", "customer_id"] if keep is None else keep
    ranked, names = _ranked(df, model, keep)
    return ranked.select(
        *keep,
        "logit",
        sigmoid(F.col("logit")).alias("probability"),
        F.lit(model.baseline()).alias("baseline"),
        F.transform(
            "__order", lambda place: F.struct(names[place].alias("feature"), F.col("__parts")[place].alias("attribution"))
        ).alias("attributions"),
    )


def feature_importance(df: DataFrame, model: LinearModel) -> DataFrame:
    """Average absolute and signed attribution of every model feature over ``df``.

    One aggregation pass computes all features' averages (partial, then
    final); the one-row result is unpivoted to one row per feature and
    ranked. The result has as many rows as the model has features.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    names = []
    for i, (name, attr) in enumerate(model.attributions()):
        names.append(name)
        aggs += [F.avg(F.abs(attr)).alias(f"__abs{i}"), F.avg(attr).alias(f"__avg{i}")]
    one = model.prepare(df).agg(*aggs)
    stacked = one.select(
        F.col("__rows").alias("rows"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("feature"),
                        F.col(f"__abs{i}").alias("mean_abs_attribution"),
                        F.col(f"__avg{i}").alias("mean_attribution"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ),
    )
    order = Window.orderBy(F.col("mean_abs_attribution").desc_nulls_last(), F.col("feature").asc())
    return stacked.select(
        "feature",
        "mean_abs_attribution",
        "mean_attribution",
        F.col("rows").cast("bigint").alias("rows"),
        F.row_number().over(order).cast("int").alias("rank"),
    )
