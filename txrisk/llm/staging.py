"""Intermediate tables of a job, written once to the shared folder and read by its later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txrisk.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new folder of the shared root and return the stored table.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
