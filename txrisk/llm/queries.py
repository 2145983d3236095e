"""One job per operator over the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import (
    bpe,
    decontamination,
    hilbert_sharding,
    lexical_search,
    minhash_dedup,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    token_alignment,
    toxicity,
    url_filter,
    warc_archive,
)
from txrisk.session import configure, run_folder
from txrisk.sources.feed import read_table

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, 40 shards cut along a Hilbert curve."""
    return hilbert_sharding.document_shards(read_table(configure(spark), data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or else by path template."""
    return url_filter.filter_urls(read_table(configure(spark), data_dir, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records."""
    path = run_folder(configure(spark), "warc-archive")
    warc_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and whether the adaptive rules keep it."""
    return quality_rules.quality_report(read_table(configure(spark), data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 50,000-token byte-level vocabulary and decoded again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encoding_digests(read_table(configure(spark), data_dir, "documents"), vocabulary)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates and whether it represents it."""
    return minhash_dedup.near_duplicates(read_table(configure(spark), data_dir, "documents"), percent=85)


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all repeated 200-byte strings leaves of every document."""
    return suffix_dedup.repeats_report(read_table(configure(spark), data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and the share of its shingles found there."""
    tables = (read_table(configure(spark), data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_items(*tables)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's learned quality score; a third of the labels is held out."""
    tables = (read_table(configure(spark), data_dir, name) for name in ("documents", "labels"))
    return quality_classifier.held_out_scores(*tables)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's learned toxicity score; a fifth of the labels is held out."""
    tables = (read_table(configure(spark), data_dir, name) for name in ("documents", "labels"))
    return toxicity.held_out_toxicity(*tables)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    tables = (read_table(configure(spark), data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.rank_documents(*tables)


def align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_documents(read_table(configure(spark), data_dir, "documents"), *files)
