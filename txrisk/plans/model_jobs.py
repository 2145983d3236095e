"""Training, scoring and evaluation jobs built from the feature tables and a model store.

Functions take DataFrames and plain parameters and return DataFrames; the
ones that write (``training_job``, ``scoring_job``, ``backfill_scoring``,
``log_metrics``) also take the paths they write to. Each job resolves its
model version once, at its start, and records it with every output row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.time import as_timestamp, utc_date
from txrisk.operators.encoding import CATEGORY_CAP, fit_encoding
from txrisk.operators.linear_model import LinearModel, explain_ranked, predict
from txrisk.operators.metrics import METRICS, daily_metrics, evaluate
from txrisk.operators.selection import holdout_flag
from txrisk.operators.training import fit_logistic
from txrisk.plans.features import FEATURE_COLUMNS, all_history_features, scoring_features, training_features
from txrisk.session import materialize
from txrisk.sources.model_store import ModelStore
from txrisk.sources.tables import append_checked, overwrite, read

# Columns the model never sees: the payment id (unique, cannot generalise),
# the raw time (the weekday and windows carry it) and the label.
NOT_FEATURES = ("tx_id", "tx_ts", "tx_fraud")
WIDE_CATEGORIES = ("customer_id", "terminal_id")
THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def model_features(columns: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
    return [c for c in columns if c not in NOT_FEATURES]


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("tx_fraud").isNotNull())


def train_rows(features: DataFrame) -> DataFrame:
    return labelled(features).where(~holdout_flag("tx_id"))


def holdout_rows(features: DataFrame) -> DataFrame:
    return labelled(features).where(holdout_flag("tx_id"))


def fit_model(features: DataFrame, cap: int = CATEGORY_CAP, max_iter: int = 20) -> tuple[DataFrame, DataFrame]:
    """Encoding table and weights table fitted on the train split of ``features``."""
    used = model_features(features.columns)
    # Encoding needs several passes and the fit many more: materialise once, without the columns that neither reads.
    rows = materialize(train_rows(features).select(*used, "tx_fraud"))
    encoding = fit_encoding(rows, used, capped=WIDE_CATEGORIES, cap=cap)
    weights = fit_logistic(rows, encoding, max_iter=max_iter)
    return encoding.to_frame(features.sparkSession), weights


def evaluate_model(features: DataFrame, model: LinearModel) -> DataFrame:
    """The six metrics of ``model`` on the holdout rows of ``features``."""
    return evaluate(predict(holdout_rows(features), model))


def evaluate_versions(features: DataFrame, weights: DataFrame) -> DataFrame:
    """The six metrics of every stored ``(model_name, version)`` on the same holdout rows.

    Versions are few (the weights table does not grow with the data), so
    each is compiled into its own scoring expression; the holdout rows are
    checkpointed once and scored by every version in one union.
    """
    rows = materialize(holdout_rows(features))
    versions = sorted((r[0], r[1]) for r in weights.select("model_name", "version").distinct().collect())
    parts = []
    for name, version in versions:
        model = LinearModel.from_table(weights, name, version)
        scored = predict(rows, model).withColumn("model_name", F.lit(name))
        parts.append(scored)
    if not parts:
        spark = features.sparkSession
        return spark.createDataFrame([], "model_name string, version bigint, metric string, value double")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = evaluate(union, group=["model_name", "model_version"]).withColumnRenamed("model_version", "version")
    # Versions keep their six rows when the holdout is empty.
    expected = [(name, version, metric) for name, version in versions for metric in METRICS]
    rows = features.sparkSession.createDataFrame(expected, "model_name string, version bigint, metric string")
    return rows.join(out, ["model_name", "version", "metric"], "left").select("model_name", "version", "metric", "value")


@dataclass
class TrainingResult:
    version: int
    metrics: DataFrame
    features_path: str
    explanations_path: str


def training_job(
    feed: DataFrame,
    store: ModelStore,
    out_root: str,
    *,
    as_of,
    model_name: str,
    run_id: str,
    run_time,
    experiment: str = "fraud_detector",
    labels: dict[str, str] | None = None,
    history: str = "filtered",
) -> TrainingResult:
    """Features, fit, new version, holdout evaluation, metrics history and explanations.

    Writes ``feature_table`` (overwrite), the new version's weights and then
    its registry row, appends to ``metrics_history`` and overwrites
    ``explanations``: one row per feature row with every feature's
    attribution in rank order, so each row's baseline plus attributions
    equals its logit. Raises on empty or one-class training data, before
    anything is registered.
    """
    features = overwrite(training_features(feed, as_of, history=history), f"{out_root}/feature_table")
    model, metrics = train_version(features, store, model_name, run_time)
    log_metrics(
        metrics, f"{out_root}/metrics_history", run_id=run_id, experiment=experiment, labels=labels, version=model.version
    )
    explanations_path = f"{out_root}/explanations"
    overwrite(explain_ranked(features, model), explanations_path)
    result = metrics.select(F.lit(model.version).cast("bigint").alias("model_version"), "metric", "value")
    return TrainingResult(model.version, result, f"{out_root}/feature_table", explanations_path)


def train_version(features: DataFrame, store: ModelStore, model_name: str, run_time) -> tuple[LinearModel, DataFrame]:
    """Fit on the train split of stored ``features``, register the next version and measure it on the holdout."""
    _, weights = fit_model(features)
    model = store.model(model_name, version=store.add_version(model_name, weights, run_time))
    return model, evaluate_model(features, model)


METRICS_HISTORY_COLUMNS = ("run_id", "experiment", "labels", "model_version", "metric", "value")


def metrics_rows(metrics: DataFrame, *, run_id: str, experiment: str, labels: dict[str, str] | None, version: int) -> DataFrame:
    pairs = [x for k, v in sorted((labels or {}).items()) for x in (F.lit(k), F.lit(v))]
    label_map = F.create_map(*pairs) if pairs else F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    return metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        label_map.alias("labels"),
        F.lit(version).cast("bigint").alias("model_version"),
        "metric",
        F.col("value").cast("double").alias("value"),
    )


def log_metrics(
    metrics: DataFrame, history_path: str, *, run_id: str, experiment: str, labels: dict[str, str] | None, version: int
) -> DataFrame:
    """Append one evaluation's metric rows to the metrics history; returns the appended rows."""
    rows = metrics_rows(metrics, run_id=run_id, experiment=experiment, labels=labels, version=version)
    rows = materialize(rows)
    append_checked(rows, history_path)
    return rows


SCORE_HISTORY_COLUMNS = (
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
    "run_id",
)


def scoring_job(
    feed: DataFrame,
    store: ModelStore,
    out_root: str,
    *,
    run_id: str,
    model_name: str = "fraud_detector",
    history: str = "filtered",
    version: int | None = None,
) -> DataFrame:
    """Latest-day features, prediction with the current version, and an append to the score history.

    The version is resolved once before any work. The append is refused
    (nothing written) when its columns or types differ from the history's.
    Returns the appended rows, read back from what was written.
    """
    model = store.model(model_name, version=version)
    features = overwrite(scoring_features(feed, history=history), f"{out_root}/feature_table_scoring")
    scores = predict(features, model).withColumn("run_id", F.lit(run_id)).select(*SCORE_HISTORY_COLUMNS)
    path = f"{out_root}/model_scores"
    append_checked(scores, path)
    return read(feed.sparkSession, path).where(F.col("run_id") == run_id)


def backfill_scoring(feed: DataFrame, model: LinearModel, out_path: str | None = None) -> DataFrame:
    """Score every payment with full-history features; written by ``tx_date`` when a path is given."""
    scored = predict(all_history_features(feed), model)
    out = scored.select(utc_date("tx_ts").alias("tx_date"), *scored.columns)
    if out_path is None:
        return out
    out.hint("rebalance", "tx_date").write.mode("overwrite").partitionBy("tx_date").parquet(out_path)
    stored = read(feed.sparkSession, out_path)
    return stored.select("tx_date", *scored.columns)


def daily_model_metrics(backfilled: DataFrame) -> DataFrame:
    return daily_metrics(backfilled.where(F.col("tx_fraud").isNotNull()))


def latest_per_payment(history: DataFrame) -> DataFrame:
    """For each payment, the rows of the latest-scored run holding it, exact repeats removed.

    One shuffle by ``tx_id``: the window and the de-duplication both run on
    that partitioning (a hash partitioning on ``tx_id`` also clusters every
    column set that contains it).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("tx_id")
    newest = history.select("*", F.max("scored_at").over(w).alias("__newest"))
    return newest.where(F.col("scored_at") == F.col("__newest")).drop("__newest").dropDuplicates()


def stamp_run(scores: DataFrame, run_id: str, scored_at) -> DataFrame:
    return scores.select("*", F.lit(run_id).alias("run_id"), as_timestamp(scored_at).alias("scored_at"))
