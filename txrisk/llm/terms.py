"""The words of documents as hashed features, and which of them tell two kinds of documents apart."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.staging import stage

#: Hashed features, and the lengths of word beginnings that are features beside the word
#: itself (words are inflected and compounded).
FEATURES = 1 << 18
BEGINNINGS = (3, 4, 5, 6)

#: A feature is clear if its share of documents differs between the labels by so many standard errors.
CLEAR_ERRORS = 5.0

#: Words whose features a task remembers.
KNOWN_WORDS = 200_000

_GAPS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_features(word: bytes) -> set[int]:
    """The hashed features of one lower-case word."""
    text = word.decode("utf-8", "replace")
    parts = [word, *(text[:n].encode() + b"*" for n in BEGINNINGS if len(text) > n)]
    return {zlib.crc32(p) % FEATURES for p in parts}


class Terms:
    """Feature counts of texts, limited to ``chosen`` features when given."""

    def __init__(self, chosen: list[int] | None = None):
        self._place = None if chosen is None else {f: i for i, f in enumerate(chosen)}
        self._known: dict[bytes, tuple[int, ...]] = {}

    def _features(self, word: bytes) -> tuple[int, ...]:
        found = word_features(word)
        return tuple(found) if self._place is None else tuple(self._place[f] for f in found if f in self._place)

    def count(self, text: str | None) -> dict[int, int]:
        """How many words of ``text`` have each feature; null and empty texts have none."""
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        counts: dict[int, int] = {}
        for word, n in Counter((text or "").lower().encode("utf-8", "replace").translate(_GAPS).split()).items():
            features = self._known.get(word)
            if features is None:
                features = self._known[word] = self._features(word)
            for f in features:
                counts[f] = counts.get(f, 0) + n
        return counts


def _documents_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of either label each feature occurs, within the task."""
    terms, seen = Terms(), np.zeros((2, FEATURES), dtype=np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            seen[label, list(terms.count(text.as_py()))] += 1
    found = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[1, found]), pa.array(seen[0, found])], ["feature", "ones", "zeros"])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text, label`` of at most ``per_label`` documents labelled 1 and as many labelled 0, chosen by a hash of their id."""
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    usable = usable.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    ones, zeros = (usable.where(F.col("label") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for side in (1, 0))
    chosen = stage(ones.unionByName(zeros), f"{label}-labels")
    return stage(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"), f"{label}-sample")


def clear_features(sample: DataFrame, most: int) -> list[int]:
    """The features that tell the labels of ``sample`` apart best, at most ``most``."""
    sizes = sample.agg(F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros")).first()
    counts = sample.mapInArrow(_documents_by_label, "feature bigint, ones bigint, zeros bigint")
    counts = counts.groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    share = (F.col("ones") + F.col("zeros") + 1) / (sizes.ones + sizes.zeros + 2)
    error = F.sqrt(share * (1 - share) * (1 / sizes.ones + 1 / sizes.zeros))
    clear = counts.select("feature", (F.abs(F.col("ones") / sizes.ones - F.col("zeros") / sizes.zeros) / error).alias("errors"))
    best = clear.where(F.col("errors") > CLEAR_ERRORS).orderBy(F.desc("errors"), "feature").limit(most)
    return [r.feature for r in best.collect()]
