"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document's set holds its distinct 5-word shingles. One permutation scatters
the shingles over a ring of 2^32 places; a second one, shifted along the ring
once per coordinate, ranks them. The lowest rank under each shift is one
coordinate of the signature. Documents that agree in a whole band of
coordinates are candidates, which the full sets confirm.

Groups of near copies can be very large, so their pairs are not listed.
Equal sets are one node. In each bucket the member with the most company is
compared with all others first; only members that this leaves in different
components are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.components import connected_components
from txrisk.llm.rolling import SliceHashes, grouped, joined, mix
from txrisk.llm.staging import stage

SHINGLE_WORDS = 5

#: Documents are linked when 100 * intersection >= this * union, unless the caller sets another limit.
LINK_PERCENT = 85

#: Coordinates in a band.
ROWS = 6

#: A pair at the limit shares no band with this probability at most.
MISSED = 5e-6

#: Pairs are not compared in full when their signatures agree in so few
#: coordinates that a pair at the limit lies this many standard deviations above.
DEVIATIONS = 7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_STEP = np.uint64(0xA0761D6478BD642F)


def band_count(percent: int) -> int:
    """Bands that a signature needs for pairs of ``percent`` similarity: 26 for 85, 41 for 80."""
    missed = 1 - (percent / 100) ** ROWS
    return next(n for n in count(1) if missed**n <= MISSED)


def least_agreement(percent: int) -> float:
    """Coordinates in which two signatures must agree for the pair to be compared in full."""
    n, share = band_count(percent) * ROWS, percent / 100
    return n * share - DEVIATIONS * math.sqrt(n * share * (1 - share))


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as hashes, with the index of their text, in order of both.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    than five words has one shingle of all its words, a text without words none.
    """
    data, offsets = joined(texts)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    data = _LOWER[data]
    gap = np.r_[True, _SPACE[data], True]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    solid = ~gap[1:-1]
    starts = np.flatnonzero(solid & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid & (gap[2:] | edge[1:])) + 1
    words = SliceHashes(data).of(starts, ends)
    text = np.searchsorted(offsets, starts, side="right") - 1

    n_words = np.bincount(text, minlength=len(texts))
    last = len(words) - SHINGLE_WORDS + 1
    full = np.zeros(max(0, last), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        full = full * _WORD_STEP + words[k : k + len(full)]
    inside = text[: len(full)] == text[SHINGLE_WORDS - 1 :][: len(full)]
    hashes, owner = [full[inside]], [text[: len(full)][inside]]
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    at = np.searchsorted(text, short)
    whole = n_words[short].astype(np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        has = n_words[short] > k
        whole[has] = whole[has] * _WORD_STEP + words[at[has] + k]
    hashes, owner = mix(np.concatenate([*hashes, whole])), np.concatenate([*owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
    return owner[new], hashes[new]


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of MinHash coordinates for each set; sets lie one after the other from ``starts``."""
    places = (mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), dtype=np.uint32)
    ranks, high = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF), out=ranks)  # the ring shifted by k steps
        for factor, shift in ((0x85EBCA6B, 16), (0xC2B2AE35, 13)):
            np.right_shift(ranks, np.uint32(shift), out=high)
            np.bitwise_xor(ranks, high, out=ranks)
            np.multiply(ranks, np.uint32(factor), out=ranks)
        np.minimum.reduceat(ranks, starts, out=out[k])
    return out.T


_PRINTS = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, signature binary, bands array<bigint>"


def _prints(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    """Set size, set fingerprint, signature (low byte of each coordinate) and band keys of each document."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].to_pylist()]
        for first, group in grouped(texts):
            owner, hashes = shingle_sets(group)
            sizes = np.bincount(owner, minlength=len(group))
            some = np.flatnonzero(sizes)
            starts = np.searchsorted(owner, some)
            prints = np.zeros((2, len(group)), dtype=np.uint64)
            signature, bands = [None] * len(group), [None] * len(group)
            if len(some):
                for row, salt in zip(prints, (0x1D8E4E27C47D124F, 0x72B22B96E169B471), strict=True):
                    row[some] = np.add.reduceat(mix(hashes ^ np.uint64(salt)), starts)
                found = signatures(hashes, starts, n_bands * ROWS)
                low = found.astype(np.uint8)
                keys = np.zeros((len(some), n_bands), dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64)
                for k in range(ROWS):
                    keys = mix(keys * _WORD_STEP + found[:, k::ROWS])
                for i, row, key in zip(some.tolist(), low, keys.view(np.int64), strict=True):
                    signature[i], bands[i] = row.tobytes(), key
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, len(group)),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.array(signature, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "signature", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, group in grouped([t or b"" for t in batch["text"].to_pylist()]):
            owner, hashes = shingle_sets(group)
            bounds = np.searchsorted(owner, np.arange(len(group) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(bounds, hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["node"].slice(first, len(group)), sets], ["node", "shingles"])


@F.arrow_udf(T.IntegerType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Equal coordinates of two signatures."""
    x, y = (np.frombuffer(b"".join(s.to_pylist()), dtype=np.uint8).reshape(len(s), -1) for s in (a, b))
    return pa.array((x == y).sum(axis=1), pa.int32())


def _could_link(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of ``table`` for both nodes of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; pairs with unlike signatures are dismissed first."""
    agree = _agreement("signature_a", "signature_b") >= least_agreement(percent)
    close = _with_both(pairs, nodes, "signature").where(agree).select("a", "b")
    full = _with_both(close, sets, "shingles").withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    return stage(full.where(100 * F.col("common") >= percent * union).select("a", "b"), "similar-pairs")


def _open_pairs(
    members: DataFrame, nodes: DataFrame, leaders: DataFrame, groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Pairs that share a bucket but no component yet, and could still be linked.

    In each bucket, only members outside the leader's component look for
    partners. What sets them apart from their leader's set is known: two
    members of one leader differ in all shingles by which one of them differs
    from it, except those that both do. Most changes to a copy are its own, so
    this rules out nearly all pairs of copies that are each too far from the
    leader. A pair comes from the first bucket that it shares.
    """
    component = F.coalesce("component", "node")
    placed = members.join(groups, "node", "left").withColumn("component", component)
    mains = leaders.withColumnRenamed("leader", "node").join(groups, "node", "left")
    mains = mains.select("key", F.col("node").alias("leader"), component.alias("main"))
    placed = stage(placed.join(mains, "key").select("key", "node", "n_shingles", "component", "main", "leader"), "placed-members")
    keys = placed.where("component != main").select("key").distinct()
    rest = stage(placed.join(keys, "key", "left_semi"), "open-buckets")

    led = _with_both(rest.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), sets, "shingles")
    changes = F.concat(F.array_except("shingles_a", "shingles_b"), F.array_except("shingles_b", "shingles_a"))
    led = stage(led.select(F.col("a").alias("node"), F.col("b").alias("leader"), changes.alias("changes")), "changes")
    changed = led.select("leader", "node", F.explode("changes").alias("shingle"))
    own = changed.groupBy("leader", "shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    own = own.groupBy("leader", "node").agg(F.count("*").alias("own"))
    common = (F.size("changes") - F.coalesce("own", F.lit(0))).alias("common")
    measured = led.join(own, ["leader", "node"], "left").select("leader", "node", F.size("changes").alias("changed"), common)
    # Two sets are similar enough if they differ in at most this share of their summed sizes.
    allowed = F.lit(100 - percent) * F.col("n_shingles")
    sized = rest.join(measured, ["leader", "node"]).join(nodes.select("node", "bands"), "node")
    sized = sized.select("key", "node", "component", "main", "bands", "common", (F.lit(100 + percent) * F.col("changed") - allowed).alias("excess"))
    sized = stage(sized, "open-members")

    def could_link(excess: Column, common: Column) -> Column:
        return excess <= 2 * (100 + percent) * common

    least = sized.groupBy("key").agg(
        F.min("excess").alias("least"), F.min(F.col("excess") - 2 * (100 + percent) * F.col("common")).alias("least_apart")
    )
    seekers = sized.where("component != main").join(least, "key")
    seekers = seekers.where(could_link(F.col("excess") + F.col("least"), F.col("common")) & (F.col("excess") + F.col("least_apart") <= 0))
    others = sized.select("key", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "excess", "common", "bands")))
    possible = could_link(F.col("excess") + F.col("excess_b"), F.least("common", "common_b"))
    first = F.get(F.array_intersect("bands", "bands_b"), F.lit(0)) == F.col("key")
    pairs = seekers.drop("least", "least_apart").join(others, "key").where((F.col("component") != F.col("component_b")) & possible & first)
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``documents`` (``doc_id, text``).

    Documents are linked from a similarity of ``percent`` on.
    ``component_id`` is the smallest ``doc_id`` that links reach, and only that
    document is ``kept``. A text without words links with nothing. A row
    without ``doc_id`` is never linked: its component is null and it is kept.
    Rows that share a ``doc_id`` share a component.
    """
    rows = documents.select("doc_id", F.encode("text", "UTF-8").alias("text"))
    prints = stage(rows.mapInArrow(partial(_prints, n_bands=band_count(percent)), _PRINTS), "minhash-prints")
    known = prints.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = stage(known.groupBy("print_a", "print_b", "n_shingles").agg(F.min("doc_id").alias("node")), "equal-sets")
    equal = known.join(same, ["print_a", "print_b", "n_shingles"])
    nodes = equal.where("doc_id = node").dropDuplicates(["node"]).select("node", "n_shingles", "signature", "bands")
    nodes = stage(nodes, "minhash-nodes")

    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(entries.join(buckets, "key"), "minhash-buckets")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = members.join(company, "node").groupBy("key").agg(F.max(F.struct("company", "node", "n_shingles")).alias("top"))
    leaders = stage(leaders.select("key", F.col("top.node").alias("leader"), F.col("top.n_shingles").alias("leader_size")), "leaders")
    stars = members.join(leaders, "key").where((F.col("node") != F.col("leader")) & _could_link("n_shingles", "leader_size", percent))
    stars = stage(stars.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(), "star-pairs")

    # Texts are shuffled by id whatever the number of members, so that cost grows evenly with the corpus.
    texts = rows.withColumnRenamed("doc_id", "node").hint("merge").join(members.select("node").distinct(), "node", "left_semi")
    sets = stage(texts.mapInArrow(_sets, "node bigint, shingles array<bigint>"), "shingle-sets")
    links = _confirmed(stars, nodes, sets, percent)
    open_pairs = _open_pairs(members, nodes, leaders, connected_components(links), sets, percent)
    links = links.unionByName(_confirmed(open_pairs.join(stars, ["a", "b"], "left_anti"), nodes, sets, percent))

    copies = equal.where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return prints.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """One document of every component, with all its columns: the one of smallest ``doc_id``.

    Rows are numbered first, so that each text is judged by itself, also if its
    ``doc_id`` is null or occurs again with another text. A document without
    ``doc_id`` stays only if its component has none with one.
    """
    numbered = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered = stage(numbered, "numbered-documents")  # numbers may differ when they are made again
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "document.text"), percent)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    ranked = numbered.select("row", "document.doc_id").join(groups, "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = stage(ranked.groupBy("component_id").agg(first.alias("first")).select("first.row"), "kept-rows")
    return numbered.join(kept, "row", "left_semi").select("document.*")
