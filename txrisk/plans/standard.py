"""Standard runs over a data folder.

Each function here takes ``(spark, data_dir)``: it reads the Parquet tables
it needs from ``data_dir``, runs one job with the standard parameters below,
writes what the job writes into the job's folder (a new one for each run, or a
lasting one; see :mod:`txrisk.session`), and returns the job's result as a DataFrame.
They are the entry points for scheduled runs and for checking a deployment
end to end; the functions they call take explicit parameters and paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import compromises, feed_quality, network
from txrisk.operators import labels as label_ops
from txrisk.operators.distributions import compare_columns
from txrisk.operators.encoding import fit_encoding
from txrisk.operators.linear_model import LinearModel, explain, feature_importance, predict
from txrisk.operators.metrics import binned_auc, evaluate, threshold_sweep
from txrisk.operators.registry import EXPERIMENTAL, resolve_aliases, resolve_version
from txrisk.operators.selection import holdout_split as split_rows
from txrisk.operators.selection import row_cap as cap_rows
from txrisk.operators.sql_functions import register_models
from txrisk.operators.windows import window_columns
from txrisk.plans import backtest, fraud_signals
from txrisk.plans import features as feat
from txrisk.plans import model_jobs as jobs
from txrisk.plans import investigations, monitoring, schedule, sql_scripts
from txrisk.session import configure, job_folder, materialize, models_folder, run_folder
from txrisk.sources import ingest
from txrisk.sources import sql as sql_runner
from txrisk.sources.feed import read_table
from txrisk.sources.model_store import ModelStore
from txrisk.sources.tables import overwrite
from txrisk.streaming import ingest as stream_ingest
from txrisk.streaming import labels as stream_labels
from txrisk.streaming import scoring as stream_scoring

# Standard parameters of the scheduled runs.
AS_OF = "2026-03-20"
SNAPSHOT_AT = "2025-09-01 00:00:00"
MODEL_NAME = "fraud_detector"
SHADOW_MODEL_NAME = "fraud_detector_shadow"
RUN_TIME = "2025-09-01 01:00:00"
TRAIN_RUN_ID = "train_2025_09_01"
SCORE_RUN_ID = "score_2025_09_01T01"
SCORE_FULL_RUN_ID = "score_full_2025_09_01T01"
METRICS_RUN_ID = "run_2025_09_01"
METRICS_EXPERIMENT = "dummy-predictor-exp"
METRICS_LABELS = {"team": "team_name"}
ROW_CAP = 10_000
BUSY_TOP = 20
LATE_WATERMARK = "2025-08-15 00:00:00"
BACKTEST_MONTHS = (dt.date(2025, 6, 1), dt.date(2025, 7, 1), dt.date(2025, 8, 1))
SCHEDULE = ("2025-08-30 12:01:00", "2025-08-31 12:01:00", "2025-11-01 00:01:00")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "tx_raw")


def _current_model(spark: SparkSession, data_dir: str, name: str = MODEL_NAME) -> LinearModel:
    registry = read_table(spark, data_dir, "model_registry")
    weights = read_table(spark, data_dir, "model_weights")
    version = resolve_version(registry, name, EXPERIMENTAL)
    return LinearModel.from_table(weights, name, version)


# -- feature tables -----------------------------------------------------------


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "training_features")
    return overwrite(feat.training_features(_feed(spark, data_dir), AS_OF), f"{out}/feature_table")


def training_features_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "training_features_full_history")
    rows = feat.training_features(_feed(spark, data_dir), AS_OF, history="full")
    return overwrite(rows, f"{out}/feature_table")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "scoring_features")
    return overwrite(feat.scoring_features(_feed(spark, data_dir)), f"{out}/feature_table_scoring")


def scoring_features_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "scoring_features_full_history")
    rows = feat.scoring_features(_feed(spark, data_dir), history="full")
    return overwrite(rows, f"{out}/feature_table_scoring")


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.velocity_features(_feed(spark, data_dir))


def terminal_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.velocity_features(_feed(spark, data_dir), key="terminal_id")


def customer_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_snapshot(_feed(spark, data_dir), SNAPSHOT_AT)


def terminal_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud known at each payment's terminal, as of a week before the payment."""
    return feat.terminal_fraud_features(_feed(spark, data_dir))


def compromise_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the compromise history as typed windows and flag the payments that fall into them."""
    feed = _feed(spark, data_dir).select("tx_id", "tx_ts", "customer_id", "terminal_id")
    windows = compromises.parse_windows(read_table(spark, data_dir, "compromise_log"))
    stored = overwrite(windows, f"{job_folder(spark, 'compromise_windows')}/compromise_windows")
    return compromises.flag_compromised(feed, stored)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminals by the share of their cards that had fraud elsewhere within 28 days."""
    return fraud_signals.common_purchase_points(_feed(spark, data_dir))


def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close every card and terminal is to known fraud, through those it deals with."""
    return network.network_risk(feed_quality.first_deliveries(_feed(spark, data_dir)))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment set against its customer's and terminal's profile."""
    feed = _feed(spark, data_dir)
    return fraud_signals.profile_features(feed, *(read_table(spark, data_dir, f"{kind}_profiles") for kind in ("customer", "terminal")))


def travel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the speed at which its card would have travelled since the payment before."""
    return fraud_signals.travel_features(_feed(spark, data_dir), read_table(spark, data_dir, "terminal_profiles"))


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's 100 riskiest cards by the current model."""
    return investigations.daily_alerts(jobs.backfill_scoring(_feed(spark, data_dir), _current_model(spark, data_dir)))


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's frauds, by the latest reports, in cases with what they cost."""
    feed, reports = _feed(spark, data_dir), read_table(spark, data_dir, "label_updates")
    payments = feed_quality.first_deliveries(feed)
    valid, _ = label_ops.split_reports(reports, label_ops.known_ids(feed))
    labels = label_ops.merge_labels(payments.select("tx_id", "tx_fraud"), label_ops.winning_reports(valid))
    return investigations.fraud_cases(payments, labels, reports)


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each number feature's distribution differs between the training and the scoring table."""
    feed, columns = _feed(spark, data_dir), ("tx_amount", *window_columns("tx_amount", "customer_id"))
    return compare_columns(feat.training_features(feed, AS_OF), feat.scoring_features(feed), columns, ("training", "scoring"))


def row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap_rows(feat.training_features(_feed(spark, data_dir), AS_OF), ROW_CAP)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(feat.training_features(_feed(spark, data_dir), AS_OF))


# -- model: fixed weights -------------------------------------------------------


def predict_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    return predict(feat.scoring_features(_feed(spark, data_dir)), model)


def explain_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    out = job_folder(spark, "explain_predict")
    rows = explain(feat.training_features(_feed(spark, data_dir), AS_OF), model, top_k=5)
    return overwrite(rows, f"{out}/explanations")


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    return feature_importance(feat.training_features(_feed(spark, data_dir), AS_OF), model)


def _holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    return predict(jobs.holdout_rows(feat.training_features(_feed(spark, data_dir), AS_OF)), model)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(_holdout_scored(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(_holdout_scored(spark, data_dir), jobs.THRESHOLDS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return binned_auc(_holdout_scored(spark, data_dir), bins=1000)


def evaluate_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = read_table(spark, data_dir, "model_weights")
    return jobs.evaluate_versions(feat.training_features(_feed(spark, data_dir), AS_OF), weights)


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    out = job_folder(spark, "metrics_log")
    metrics = evaluate(predict(jobs.holdout_rows(feat.training_features(_feed(spark, data_dir), AS_OF)), model))
    return jobs.log_metrics(
        metrics,
        f"{out}/metrics_history",
        run_id=METRICS_RUN_ID,
        experiment=METRICS_EXPERIMENT,
        labels=METRICS_LABELS,
        version=model.version,
    )


def backfill_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    out = job_folder(spark, "backfill_scoring")
    return jobs.backfill_scoring(_feed(spark, data_dir), model, f"{out}/model_scores_backfill")


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _current_model(spark, data_dir)
    return jobs.daily_model_metrics(jobs.backfill_scoring(_feed(spark, data_dir), model))


# -- model: training and versions -----------------------------------------------


def _seeded_store(spark: SparkSession, data_dir: str, job: str) -> ModelStore:
    return ModelStore.seeded(
        spark, models_folder(spark, job), read_table(spark, data_dir, "model_weights"), read_table(spark, data_dir, "model_registry")
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = jobs.train_rows(feat.training_features(_feed(spark, data_dir), AS_OF))
    enc = fit_encoding(rows, jobs.model_features(rows.columns), capped=jobs.WIDE_CATEGORIES)
    return enc.to_frame(spark)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    _, weights = jobs.fit_model(feat.training_features(_feed(spark, data_dir), AS_OF))
    return weights


def register_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the current experimental weights again as the model's next version."""
    configure(spark)
    store = _seeded_store(spark, data_dir, "register_model_version")
    current = store.resolve(MODEL_NAME)
    weights = store.weights().where((F.col("model_name") == MODEL_NAME) & (F.col("version") == current))
    store.add_version(MODEL_NAME, weights.select("feature", "category", "weight", "mean"), RUN_TIME)
    return store.registry()


def resolve_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return resolve_aliases(read_table(spark, data_dir, "model_registry"))


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "training_job")
    feed = _feed(spark, data_dir)
    store = _seeded_store(spark, data_dir, "training_job")
    result = jobs.training_job(
        feed,
        store,
        out,
        as_of=AS_OF,
        model_name=MODEL_NAME,
        run_id=TRAIN_RUN_ID,
        run_time=RUN_TIME,
    )
    return result.metrics


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "scoring_job")
    store = _seeded_store(spark, data_dir, "scoring_job")
    return jobs.scoring_job(_feed(spark, data_dir), store, out, run_id=SCORE_RUN_ID, model_name=MODEL_NAME)


def scoring_job_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "scoring_job_full_history")
    store = _seeded_store(spark, data_dir, "scoring_job_full_history")
    return jobs.scoring_job(
        _feed(spark, data_dir), store, out, run_id=SCORE_FULL_RUN_ID, model_name=MODEL_NAME, history="full"
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three monthly fits, each measured on the month after it."""
    return backtest.rolling_backtest(_feed(spark, data_dir), BACKTEST_MONTHS)


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three scheduled runs of ingest, training and scoring over one store; each opens the store afresh."""
    root, feed = run_folder(spark, "scheduled_runs"), _feed(spark, data_dir)
    registry = read_table(spark, data_dir, "model_registry")
    for run_time in SCHEDULE:
        schedule.ScheduledRuns(spark, root, registry, MODEL_NAME).run(feed, run_time)
    return schedule.ScheduledRuns(spark, root, registry, MODEL_NAME).scores()


# -- feed quality -----------------------------------------------------------------


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feed row; valid rows go to the transactions table, the rest to quarantine."""
    out = job_folder(spark, "validate_feed")
    checked = materialize(feed_quality.validate(_feed(spark, data_dir)))
    overwrite(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/tx/valid")
    overwrite(checked.where(F.col("reason").isNotNull()), f"{out}/tx/quarantine")
    return checked


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.first_deliveries(_feed(spark, data_dir))


def label_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.label_join_fanout(_feed(spark, data_dir))


# -- labels -----------------------------------------------------------------------


def merge_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fraud reports into a labels table built from the feed; quarantine the rest."""
    out = job_folder(spark, "merge_label_updates")
    feed = _feed(spark, data_dir)
    reports = read_table(spark, data_dir, "label_updates")
    valid, quarantined = label_ops.split_reports(reports, label_ops.known_ids(feed))
    overwrite(quarantined, f"{out}/tx/label_quarantine")
    base = feed_quality.first_deliveries(feed).select("tx_id", "tx_fraud")
    return overwrite(label_ops.merge_labels(base, label_ops.winning_reports(valid)), f"{out}/tx/txlabels")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return label_ops.coverage(read_table(spark, data_dir, "label_updates"), label_ops.known_ids(feed))


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    valid, _ = label_ops.split_reports(read_table(spark, data_dir, "label_updates"), label_ops.known_ids(feed))
    return monitoring.label_disagreement(feed, valid)


# -- monitoring -------------------------------------------------------------------


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.daily_summary(_feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrivals(_feed(spark, data_dir))


def fraud_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.fraud_rate_by_weekday(feat.training_features(_feed(spark, data_dir), AS_OF))


def customer_terminal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.customer_terminal_usage(_feed(spark, data_dir), read_table(spark, data_dir, "customer_terminals"))


def busy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.busy_customers(_feed(spark, data_dir), BUSY_TOP)


# -- ingest and SQL ---------------------------------------------------------------


def _profiles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ("customer_profiles", "terminal_profiles", "customer_terminals")}


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "ingest_job")
    return ingest.ingest_job(spark, _feed(spark, data_dir), _profiles(spark, data_dir), out)


def ingest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_labels(_feed(spark, data_dir), job_folder(spark, "ingest_labels"))


def ingest_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return ingest.ingest_dimensions(spark, _profiles(spark, data_dir), job_folder(spark, "ingest_dimensions"))


# A parameterised report query: daily payments and amounts for one label value.
DAILY_LABEL_TOTALS = """
SELECT to_date(tx_ts) AS tx_date, count(*) AS payments, sum(tx_amount) AS amount
FROM tx_raw
WHERE tx_fraud = :label AND tx_ts IS NOT NULL
GROUP BY to_date(tx_ts)
"""

DRY_RUN_QUERY = (
    "SELECT tx_id, tx_ts, customer_id, CAST(tx_amount AS double) AS amount, tx_fraud FROM tx_raw WHERE tx_fraud = 1"
)


def sql_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_folder(spark, "sql_to_table")
    views = {"tx_raw": _feed(spark, data_dir)}
    return sql_runner.sql_to_table(spark, DAILY_LABEL_TOTALS, f"{out}/daily_fraud_totals", views, args={"label": 1})


def sql_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_runner.dry_run(spark, DRY_RUN_QUERY, {"tx_raw": _feed(spark, data_dir)})


def sql_model_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each terminal's expected loss on the latest day, by SQL text that calls two models."""
    payments = feat.scoring_features(_feed(spark, data_dir), history="full")
    register_models(spark, [_current_model(spark, data_dir, name) for name in (MODEL_NAME, SHADOW_MODEL_NAME)])
    out, names = job_folder(spark, "sql_model_functions"), {"model": MODEL_NAME, "shadow": SHADOW_MODEL_NAME}
    return sql_runner.sql_to_table(spark, sql_scripts.TERMINAL_LOSSES, f"{out}/terminal_losses", {"payments": payments}, names)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, nulls, distinct values and padding of every column of the base tables, by a SQL script."""
    views = {"tx_raw": _feed(spark, data_dir), "label_updates": read_table(spark, data_dir, "label_updates"), **_profiles(spark, data_dir)}
    out = f"{job_folder(spark, 'profile_tables')}/column_profile"
    return sql_runner.run_script(spark, sql_scripts.PROFILE_COLUMNS, out, views, {"tables": list(views)})


# -- streams ----------------------------------------------------------------------


def _arrivals(data_dir: str, name: str) -> str:
    """A file-stream source for table ``name`` of the folder: a glob matching its file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the date-partitioned transactions table until all has arrived."""
    configure(spark)
    out = job_folder(spark, "incremental_ingest")
    return stream_ingest.ingest_available(spark, _arrivals(data_dir, "tx_raw"), f"{out}/tx/tx", f"{out}/_checkpoints/ingest")


def label_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fraud reports into the labels table until all have arrived."""
    out = job_folder(spark, "label_updates_stream")
    return stream_labels.run_label_stream(spark, _feed(spark, data_dir), _arrivals(data_dir, "label_updates"), f"{out}/tx")


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the current experimental model, scoring each payment once."""
    configure(spark)
    model = _current_model(spark, data_dir)
    out = job_folder(spark, "incremental_scoring")
    return stream_scoring.run_scoring_stream(spark, model, _arrivals(data_dir, "tx_raw"), out)
