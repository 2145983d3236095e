"""Finding benchmark items inside training documents.

A short item hardly resembles the long document that holds it, so items are
searched by containment: the share of the item's 5-word shingles that the
document has. An item is known by a MinHash sketch, its shingles of lowest
hash. Items are partitioned by size, since the sketch of a short item is
nearly all of it and that of a long one a small part: each partition states
how many sketch shingles a document must have to stay a candidate. Candidates
are then verified on all shingles, as text.

Everything is built from DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.staging import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

#: Shingles in an item's sketch, at most.
SKETCH = 32

#: Standard errors by which a candidate's sketch may fall short of ``MIN_CONTAINMENT``.
SLACK = 5.0


def words(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")


def _with_words(df: DataFrame, *columns: str) -> DataFrame:
    """The words of ``text`` as the column ``words``.

    They come out of a generator, whose result the optimizer never copies into
    later expressions; otherwise a text would be split anew for every shingle.
    """
    return df.select(*columns, F.explode(F.array(words(F.col("text")))).alias("words"))


def _text(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def _runs(length: int, make) -> Column:
    """Every run of so many of the column ``words``; none when there are fewer."""
    tokens = F.col("words")
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(tokens) - length, F.lit(0))), lambda i: i + length <= F.size(tokens))
    return F.transform(places, lambda i: make(*(F.get(tokens, i + k) for k in range(length))))


def item_shingles(make=_text) -> Column:
    """Every run of five of an item's ``words``, or all words of a shorter item, as text or as ``make`` gives."""
    out = _runs(SHINGLE_WORDS, make)
    for length in range(1, SHINGLE_WORDS):
        out = F.when(F.size("words") == length, _runs(length, make)).otherwise(out)
    return out


def document_shingles(short: list[int], make=_text) -> Column:
    """Every run of five of a document's ``words``, and those of the lengths ``short`` that shorter items have."""
    return F.concat(_runs(SHINGLE_WORDS, make), *(_runs(length, make) for length in short))


def item_sketches(items: DataFrame) -> DataFrame:
    """``hash, item_id, needed``: each item's lowest shingle hashes, and how many of them a candidate must have.

    Items fall into partitions by the power of two of their size. ``needed``
    follows from the smallest sketch in the partition.
    """
    hashes = F.sort_array(F.array_distinct(item_shingles(F.xxhash64)))
    sized = _with_words(items, "item_id").select("item_id", hashes.alias("hashes"))
    sized = sized.where(F.size("hashes") > 0).select(
        "item_id", F.slice("hashes", 1, SKETCH).alias("sketch"), F.floor(F.log2(F.size("hashes"))).alias("partition")
    )
    smallest = sized.groupBy("partition").agg(F.min(F.size("sketch")).alias("n"))
    spread = F.sqrt(F.col("n") * MIN_CONTAINMENT * (1 - MIN_CONTAINMENT))
    needed = F.greatest(F.lit(1), F.floor(F.col("n") * MIN_CONTAINMENT - SLACK * spread)).alias("needed")
    return sized.join(smallest, "partition").select(F.explode("sketch").alias("hash"), "item_id", needed)


def _holders(documents: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``item_id`` and ``containment`` of each row of ``documents`` that holds an item.

    Candidates are known by a hash of the whole row, so texts without a
    ``doc_id``, or with the same one, don't add up. Should two hashes be equal,
    the verification still looks at each text alone.
    """
    sketches = stage(item_sketches(items), "item-sketches")
    sizes = _with_words(items).select(F.size("words").alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    short = sorted(r.n for r in sizes.collect())
    documents = documents.select(*columns, "text", F.xxhash64(*columns, "text").alias("row"))
    hashed = _with_words(documents, "row").select("row", F.explode(document_shingles(short, F.xxhash64)).alias("hash"))
    hits = hashed.join(sketches, "hash").groupBy("row", "item_id", "needed").agg(F.count_distinct("hash").alias("shared"))
    candidates = stage(hits.where("shared >= needed").select("row", "item_id").distinct(), "item-candidates")

    whole_items = _with_words(items, "item_id").select("item_id", F.array_distinct(item_shingles()).alias("item"))
    suspects = documents.join(candidates.join(whole_items, "item_id"), "row")
    found = F.size(F.array_intersect("item", document_shingles(short))) / F.size("item")
    verified = _with_words(suspects, *columns, "item_id", "item").select(*columns, "item_id", found.alias("containment"))
    return verified.where(F.col("containment") >= MIN_CONTAINMENT)


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment`` of each document (``doc_id, text``) that has at least ``MIN_CONTAINMENT`` of an item's shingles.

    ``items`` has ``item_id, text``. Null and empty texts match nothing. An
    item of fewer than five words is found wherever these words follow each other.
    Each row is judged by itself: repeated documents and items give repeated rows.
    """
    return _holders(documents, items, "doc_id")


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold an item; each text is judged by itself, whatever its ``doc_id``."""
    digest = F.sha2("text", 256)
    holders = _holders(documents.select("doc_id", "text", digest.alias("_leak")), items, "doc_id", "_leak")
    leaks = stage(holders.select("_leak").distinct(), "contaminated")
    return documents.join(leaks, digest == leaks["_leak"], "left_anti")
