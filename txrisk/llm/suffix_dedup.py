"""Exact removal of long repeated byte strings, by ranking blocks of positions with ever longer prefixes.

A position is repeated when the ``THRESHOLD`` bytes from it also start
elsewhere, in the same text or another. Suffix sorting finds these positions
by ranking every position by a short prefix and doubling its length. Most
positions have a unique prefix at once, so they are ranked in blocks here:

1. Among the prefixes of ``SEED`` bytes inside each window of ``THRESHOLD``
   bytes, the one with the lowest hash stands for the window. Equal windows
   choose equal prefixes at equal offsets, so neighbouring windows with one
   choice form a block, and blocks are compared by prefix only.
2. A block whose common prefix occurs once is unique and leaves. A block whose
   whole stretch occurs again is repeated in all of its windows.
3. Every other block is cut into smaller ones. The bytes that all of a smaller
   block's windows share reach further, so it is ranked again by the pair of
   its old rank and the longer common string (``THRESHOLD`` + 1 less the
   windows in it). After a few rounds blocks are single windows, whose common
   string is the window itself.

Spark groups and joins the ranks; the tasks only hash slices of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.llm.rolling import SliceHashes, grouped, joined
from txrisk.llm.staging import stage

THRESHOLD = 200
SEED = 48

#: Most windows in one block of each later round.
STEPS = (40, 8, 1)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    count = len(keys) - width + 1
    filled = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled[: len(keys)] = keys
    rows = filled.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


_BLOCK = {"first": pa.int32(), "lead": pa.int16(), "windows": pa.int16(), "seed": pa.int64(), "whole": pa.int64()}


def window_blocks(texts: list[bytes]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All windows of some texts as blocks with one chosen prefix each, and the index of each block's text.

    ``first`` is the first window's offset in its text, ``windows`` their
    number, ``lead`` the bytes from the first window's start to the chosen
    prefix. ``seed`` identifies the prefix, ``whole`` the stretch from the
    first window's start to the last one's end with the prefix's place in it.
    """
    data, offsets = joined(texts)
    if len(data) < THRESHOLD:
        return np.zeros(0, dtype=np.int64), {k: np.zeros(0, dtype=np.int64) for k in _BLOCK}
    hashes = SliceHashes(data)
    prefixes = hashes.every(SEED)
    # The upper half of the hash decides, then the earlier place.
    keys = (prefixes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(prefixes), dtype=np.uint64)
    chosen = (_lowest(keys, THRESHOLD - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(chosen)]
    inside = starts + THRESHOLD <= offsets[1:][text]
    starts, chosen, text = starts[inside], chosen[inside], text[inside]
    head = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
    windows = np.diff(head, append=len(starts))
    first, chosen, text = starts[head], chosen[head], text[head]
    whole = hashes.of(first, first + windows - 1 + THRESHOLD) + (chosen - first).astype(np.uint64)
    return text, {
        "first": first - offsets[text],
        "lead": chosen - first,
        "windows": windows,
        "seed": prefixes[chosen].view(np.int64),
        "whole": whole.view(np.int64),
    }


def _blocks_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for start, group in grouped(texts):
            text, blocks = window_blocks(group)
            rows = pa.array(start + text)
            columns = {"doc": batch["doc"].take(rows), "print": batch["print"].take(rows)}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v, _BLOCK[k]) for k, v in blocks.items()})


def _ranked(blocks: DataFrame, rank: list[str]) -> DataFrame:
    """The blocks whose rank occurs again, with ``mixed``: whether their stretches differ."""
    ranks = (
        blocks.groupBy(*rank)
        .agg(F.sum("copies").alias("_n"), F.min("whole").alias("_low"), F.max("whole").alias("_high"))
        .where("_n > 1")
        .select(*rank, (F.col("_low") != F.col("_high")).alias("mixed"))
    )
    return blocks.join(ranks, rank)


def _cut(pieces: DataFrame, step: int) -> DataFrame:
    """Blocks of at most ``step`` windows, cut at fixed distances from the chosen prefix, ranked by their common string.

    ``bytes`` is a block's stretch of text. Equal windows lie at equal
    distances from equal prefixes and so fall into blocks of one rank.
    """
    nearest = F.col("lead") - F.col("windows") + 1
    cells = F.sequence(F.floor(nearest / step), F.floor(F.col("lead") / step))
    far = F.least("lead", F.col("cell") * step + step - 1)
    near = F.greatest(nearest, F.col("cell") * step)
    cut = pieces.withColumn("cell", F.explode(cells)).select(
        "doc",
        "print",
        "copies",
        "seed",
        "cell",
        (F.col("first") + F.col("lead") - far).cast("int").alias("first"),
        far.cast("int").alias("lead"),
        (far - near + 1).cast("int").alias("windows"),
        F.substring("bytes", (F.col("lead") - far + 1).cast("int"), (far - near + THRESHOLD).cast("int")).alias("bytes"),
    )
    common = F.substring("bytes", (F.col("lead") - F.col("cell") * step + 1).cast("int"), F.lit(THRESHOLD + 1 - step))
    return cut.withColumns({"common": F.xxhash64(common), "whole": F.xxhash64("lead", "bytes")})


def _keyed(documents: DataFrame) -> DataFrame:
    """Each row as ``row``, with ``doc`` and ``print``, which together tell apart all rows that differ."""
    return documents.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"),
        (F.crc32(_bytes(F.col("text"))) - 2**31).cast("int").alias("print"),
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
    )


def _bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def _span(first: str = "first", windows: str = "windows") -> list[Column]:
    return [F.col("doc"), F.col("print"), F.col(first).cast("int").alias("start"), (F.col(first) + F.col(windows) - 1 + THRESHOLD).cast("int").alias("end")]


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc, print, start, end`` of byte runs covered by repeated windows; runs may overlap."""
    schema = "doc bigint, print int, first int, lead smallint, windows smallint, seed bigint, whole bigint"
    texts = _keyed(documents.select("doc_id", "text")).select("doc", "print", _bytes(F.col("row.text")).alias("text"))
    blocks = texts.mapInArrow(_blocks_of_batches, schema).withColumn("copies", F.lit(1))
    repeated = stage(_ranked(blocks, ["seed"]).drop("copies"), "repeated-blocks")
    spans = [repeated.where("NOT mixed").select(*_span())]

    # Of equal blocks in mixed company one goes on to stand for all.
    mixed = repeated.where("mixed")
    place = F.struct("doc", "print", "first", "lead", "windows")
    kinds = stage(mixed.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "block-kinds")
    spans.append(mixed.join(kinds.where("copies > 1"), ["seed", "whole"]).select(*_span()))
    wanted = kinds.groupBy("at.doc", "at.print").agg(
        F.collect_list(F.struct("seed", "copies", "at.first", "at.lead", "at.windows")).alias("blocks")
    )
    pieces = (
        texts.join(wanted, ["doc", "print"])
        .select("doc", "print", "text", F.explode("blocks").alias("b"))
        .select("doc", "print", "b.*", F.expr(f"substring(text, b.first + 1, b.windows + {THRESHOLD - 1})").alias("bytes"))
    )
    pieces = stage(pieces, "block-texts")
    for step in STEPS:
        ranked = stage(_ranked(_cut(pieces, step), ["seed", "cell", "common"]), "ranked-blocks")
        spans.append(ranked.where("NOT mixed AND copies = 1").select(*_span()))
        pieces = ranked.where("mixed").select("doc", "print", "copies", "seed", "first", "lead", "windows", "bytes")
    out = spans[0]
    for more in spans[1:]:
        out = out.unionByName(more)
    return out


_CUT_TEXT = T.StructType(
    [
        T.StructField("text", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


def cut_spans(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int, int]:
    """``text`` without the given (start, end) runs, its length, the bytes removed and the maximal runs removed."""
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in spans[np.argsort(spans[:, 0], kind="stable")].tolist():
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            removed += end - start
            at = end
        elif end > at:
            removed += end - at
            at = end
    return b"".join([*kept, text[at:]]), len(text), removed, runs


@F.arrow_udf(_CUT_TEXT)
def _without_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for text, start, end in zip(texts, starts, ends, strict=True):
        data = text.as_py()
        if start.is_valid:
            rows.append(cut_spans(data, np.column_stack([start.values.to_numpy(), end.values.to_numpy()])))
        else:
            rows.append((data, len(data), 0, 0))
    columns = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), *[pa.int64()] * 3), strict=True)], _CUT_TEXT.names)


def remove_repeats(documents: DataFrame, cut: str = "cut") -> DataFrame:
    """All rows and columns of ``documents`` (``doc_id, text``) with a struct ``cut`` of the text left and its counts.

    Every byte covered by a string of ``THRESHOLD`` bytes that also starts
    elsewhere goes, in all of its places; strings never span two texts.
    ``cut.text`` has the remaining bytes. A column of the struct's name is replaced. A null text is empty. Repeated rows
    are copies of each other, so texts of ``THRESHOLD`` bytes or more vanish.
    """
    spans = repeated_spans(documents).groupBy("doc", "print").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    left = _without_spans(_bytes(F.col("row.text")), F.col("_spans.start"), F.col("_spans.end"))
    rows = _keyed(documents.drop(cut)).join(spans, ["doc", "print"], "left")
    return rows.select("row.*", left.alias(cut))


def repeats_report(documents: DataFrame) -> DataFrame:
    """One row per document: its size, the bytes and runs removed, and a digest of what is left."""
    return remove_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.text", 256).alias("kept_sha256")
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated strings cut out of ``text`` (and ``n_chars``, where present, brought up to date).

    A character that a cut splits goes too, together with any U+FFFD of that text.
    """
    name = "cut"
    while name in documents.columns:
        name += "_"
    cut = remove_repeats(documents, name)
    left = F.col(f"{name}.text").cast("string")
    whole = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("\ufffd"), F.lit("")))
    edited = cut.withColumn("text", F.when(F.col(f"{name}.n_removed") > 0, whole).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        edited = edited.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return edited.select(*documents.columns)
