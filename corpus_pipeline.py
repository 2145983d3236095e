"""From raw documents to encoded training text.

Each stage takes the documents that its predecessor kept, as a stored table:
rule-based quality filtering, near-duplicate removal, removal of repeated
strings, benchmark decontamination, and encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import bpe, decontamination, minhash_dedup, quality_rules, suffix_dedup
from txrisk.llm.staging import stage
from txrisk.session import configure
from txrisk.sources.feed import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    configure(spark)
    return quality_rules.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that links of at least 80% similarity hold together."""
    return minhash_dedup.drop_near_duplicates(docs, percent=80)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings that also occur elsewhere."""
    return suffix_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether decoding those restores the text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, vocabulary)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is stored before the next stage reads it."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
