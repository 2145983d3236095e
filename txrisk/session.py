"""Session settings and the shared folder that jobs write into.

Every job in this package computes dates, weekdays and epoch seconds in UTC,
so :func:`configure` pins the session time zone before anything is planned.
Tables that a job writes (feature tables, score history, model versions,
stream checkpoints) live under one shared root. On a cluster that root is the
folder the cluster names in ``spark.checkpoint.dir``; it is read from the
session and only set here when it is missing in a local session (as in tests).

Each run of a job gets a folder of its own, unless ``spark.txrisk.root`` names
a lasting one: then histories grow from run to run, streams resume, and tables
that are created only when absent are found.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.caseSensitive": "false",
    # Bounds what a Python task holds of rows with long texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC time zone, AQE) and return the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, the
    given ``fallback`` (or, in a local session, the SQL warehouse folder)
    becomes the checkpoint folder, so that ``DataFrame.checkpoint`` and the
    jobs agree on one place. A cluster must name a folder that all of its
    machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not fallback and not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = fallback or spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/txrisk/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The lasting folder of ``job`` below ``spark.txrisk.root``, or a new one for this run when that is unset."""
    root = spark.conf.get("spark.txrisk.root", None)
    return f"{root.rstrip('/')}/{job}" if root else run_folder(spark, job)


def models_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps model versions: one folder for all jobs below ``spark.txrisk.root``, so that
    scoring uses what training registered, or a new one for this run when that is unset."""
    root = spark.conf.get("spark.txrisk.root", None)
    return f"{root.rstrip('/')}/models" if root else f"{run_folder(spark, job)}/models"


def materialize(df):
    """Compute ``df`` once: store it under the shared root and return the stored rows.

    Columns are compressed, and later steps read only those they need. The
    rows survive a lost executor.
    """
    path = run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
