"""Model versions: resolving aliases and registering a new version.

The registry is a table ``(model_name, version, aliases, created_at)``. An
alias may be held by several versions; it resolves to the highest version of
the model that holds it. Aliases compare exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.time import as_timestamp, date_stamp

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)
EXPERIMENTAL = "experimental"


def resolve_aliases(registry: DataFrame) -> DataFrame:
    """One row per (model_name, alias): the highest version holding it and its created_at."""
    pairs = registry.select("model_name", "version", "created_at", F.explode("aliases").alias("alias"))
    best = pairs.groupBy("model_name", "alias").agg(F.max(F.struct("version", "created_at")).alias("__v"))
    return best.select(
        "model_name", "alias", F.col("__v.version").alias("version"), F.col("__v.created_at").alias("created_at")
    )


def resolve_version(registry: DataFrame, model_name: str, alias: str = EXPERIMENTAL) -> int:
    """The version ``alias`` points at for ``model_name``; raises when no version holds it."""
    row = (
        registry.where((F.col("model_name") == model_name) & F.array_contains("aliases", alias))
        .agg(F.max("version"))
        .first()
    )
    if row is None or row[0] is None:
        raise LookupError(f"no version of {model_name} holds alias {alias!r}")
    return int(row[0])


def next_version(registry: DataFrame, model_name: str) -> int:
    """One more than the highest version of ``model_name`` (1 for a new model)."""
    top = registry.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    return 1 if top is None else int(top) + 1


def version_row(registry: DataFrame, model_name: str, version: int, run_time) -> DataFrame:
    """The registry row of a new version: tagged experimental and with the run date."""
    spark = registry.sparkSession
    ts = as_timestamp(run_time)
    return spark.range(1).select(
        F.lit(model_name).alias("model_name"),
        F.lit(version).cast("bigint").alias("version"),
        F.array(F.lit(EXPERIMENTAL), date_stamp(ts)).alias("aliases"),
        ts.alias("created_at"),
    )
