"""Table sinks addressed by path: overwrite, append with a schema check,
create-if-absent, and overwrite of selected date partitions.

Tables are Parquet folders. A table counts as present once a write finished:
then Spark's ``_SUCCESS`` marker lies in it, or the log of a streaming sink. A
run that failed half way may leave files without either and is redone. Paths
come from the caller; nothing here deletes a folder it did not create in the
same call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the existing table."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if absent."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything is stored at ``path``."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a finished table is stored at ``path``, whether a batch job or a stream wrote it."""
    return path_exists(spark, f"{path}/_SUCCESS") or written_by_stream(spark, path)


def _visible(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, jpath = _fs_path(spark, path)
    found = fs.listStatus(jpath) if fs.exists(jpath) else []
    names = [status.getPath().getName() for status in found if status.isDirectory() == folders]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders in a folder, none when it doesn't exist."""
    return _visible(spark, path, True)


def has_files(spark: SparkSession, path: str) -> bool:
    """True when visible files lie directly in a folder."""
    return bool(_visible(spark, path, False))


def written_by_stream(spark: SparkSession, path: str) -> bool:
    """True when a streaming file sink owns the table: readers then follow its log of files."""
    return path_exists(spark, f"{path}/_spark_metadata")


def read(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a table; ``schema`` is needed only where it may have no rows."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read(df.sparkSession, path, df.schema)


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> tuple[DataFrame, bool]:
    """Create the table at ``path`` from ``df`` unless it already exists.

    Returns the stored table and whether this call wrote it. An existing
    table is left exactly as it is, even if ``df`` has changed since.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        return read(spark, path, df.schema), False
    return overwrite(df, path, partition_by), True


def _comparable(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has the columns and types of the table at ``path``."""
    stored = read(df.sparkSession, path).schema
    # Partition columns are read back last; compare as stored.
    ours = T.StructType([df.schema[c] for c in df.columns if c not in partition_by] + [df.schema[c] for c in partition_by])
    if _comparable(stored) != _comparable(ours):
        raise SchemaMismatch(f"writing to {path}: table has {stored.simpleString()}, rows have {ours.simpleString()}")


def append_checked(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path`` after checking its schema.

    The first append creates the table. Later appends must have the same
    column names, order and types as the stored table, else
    :class:`SchemaMismatch` is raised and nothing is written. Returns ``df``.
    """
    if table_exists(df.sparkSession, path):
        check_schema(df, path, partition_by or ())
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rewrite only the partitions of ``path`` that occur in ``df`` (dynamic overwrite).

    Spark leaves no ``_SUCCESS`` marker in this mode, so it is added here.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    fs, marker = _fs_path(spark, f"{path}/_SUCCESS")
    fs.create(marker, True).close()
