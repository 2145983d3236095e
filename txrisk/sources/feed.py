"""Reading the raw payment feed and the tables around it.

The feed delivers one row per delivery of a payment:
``tx_id, tx_ts, customer_id, terminal_id, tx_amount, tx_fraud, ingested_at``.
The training and scoring jobs see it as two tables, transactions and labels,
split from the same rows without any deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TX_COLUMNS = ("tx_id", "tx_ts", "customer_id", "terminal_id", "tx_amount")
LABEL_COLUMNS = ("tx_id", "tx_fraud")
FEED_COLUMNS = TX_COLUMNS + ("tx_fraud", "ingested_at")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def transactions(feed: DataFrame) -> DataFrame:
    """The five transaction columns of each feed row, repeats kept."""
    return feed.select(*TX_COLUMNS)


def labels(feed: DataFrame) -> DataFrame:
    """Payment id and fraud label of each feed row, nulls and repeats kept."""
    return feed.select(*LABEL_COLUMNS)
