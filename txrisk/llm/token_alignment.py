"""Aligning the tokens of two tokenizers over a corpus.

Corpora repeat themselves, so rows are first grouped by their full text. Each
distinct text is tokenised and aligned once, and its token pairs count as
often as the text occurs. Measures of a text are then joined to all rows
that have it.

Both tokenizers cut the same bytes. Where two tokens overlap they are linked;
where both end together, a group of tokens that stand for each other ends.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.bpe import WORDS, byte_alphabet
from txrisk.llm.staging import stage

#: Links are looked up in a table of the pairs that hold more than this share of all links. There are fewer
#: than ``1 / COMMON_SHARE`` of those, so the table has a fixed size; other pairs are joined.
COMMON_SHARE = 1 / 400_000

#: Texts are encoded in lists of about this many characters.
BATCH_CHARS = 1 << 18


class ByteTokenizer:
    """A byte-level BPE vocabulary given as the JSON text of its file; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        content, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"] for t in content["added_tokens"]}
        spelled = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        # The library merges pairs in the order of these ranks: single bytes first, then as the file lists its merges.
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        in_order = [bytes([b]) for b in range(256)] + [bytes(alphabet[c] for c in a + b) for a, b in merges]
        self._encoding = tiktoken.Encoding(
            "text", pat_str=WORDS.pattern, mergeable_ranks={token: rank for rank, token in enumerate(in_order)}, special_tokens={}
        )
        self._ids = np.array([spelled[token] for token in in_order], dtype=np.int64)
        self._lengths = np.array([len(token) for token in in_order], dtype=np.int64)
        self.n_ids = int(self._ids.max()) + 1

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and end offsets of the tokens of each text, in UTF-8 bytes."""
        found = (np.array(self._encoding.encode_ordinary(t), dtype=np.int64) for t in texts)
        return [(self._ids[ranks], np.cumsum(self._lengths[ranks])) for ranks in found]


class PieceTokenizer:
    """A sentencepiece model given as the bytes of its file."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.n_ids = self._model.get_piece_size()
        pieces = ((i, self._model.id_to_piece(i)) for i in range(self.n_ids))
        self._bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self._lengths = np.array([len(b) for b in self._bytes], dtype=np.int64)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids and end offsets of the tokens of each text after a space; None where the tokens don't give back these bytes."""
        out = []
        for text, ids in zip(texts, self._model.encode(texts, num_threads=1), strict=True):
            same = b"".join(map(self._bytes.__getitem__, ids)) == b" " + text.encode()
            ids = np.array(ids, dtype=np.int64)
            out.append((ids, np.cumsum(self._lengths[ids])) if same else None)
        return out


@functools.lru_cache(maxsize=2)
def _tokenizers(byte_definition: str, piece_definition: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """One pair of tokenizers per Python process."""
    return ByteTokenizer(byte_definition), PieceTokenizer(piece_definition)


def _decimal_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each number below ``n`` its digits with a place for a separator behind them, and which of these places it uses."""
    width = len(str(n - 1))
    powers = 10 ** np.arange(width - 1, -1, -1)
    numbers = np.arange(n)[:, None]
    used = numbers >= np.where(powers == 1, 0, powers)
    return np.c_[numbers // powers % 10 + 48, np.zeros(n)].astype(np.uint8), np.c_[used, np.ones(n, dtype=bool)]


@functools.lru_cache(maxsize=2)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _decimal_table(n)


class Alignment:
    """The tokens of two tokenizers over the same bytes, each given by ids and end offsets."""

    def __init__(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]):
        (self.a, self.a_ends), (self.b, self.b_ends) = a, b
        self.group_ends = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all overlapping pairs: one for each stretch between neighbouring ends of either side."""
        ends = np.union1d(self.a_ends, self.b_ends)
        return self.a[np.searchsorted(self.a_ends, ends)], self.b[np.searchsorted(self.b_ends, ends)]

    def groups_text(self) -> bytes:
        """All groups as ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = (np.searchsorted(ends, self.group_ends) for ends in (self.a_ends, self.b_ends))
        a_group, b_group = (np.searchsorted(self.group_ends, ends) for ends in (self.a_ends, self.b_ends))
        places_a = np.arange(len(self.a)) + np.r_[0, b_last + 1][a_group]
        places_b = np.arange(len(self.b)) + (a_last + 1)[b_group]
        tokens, after = np.empty(len(self.a) + len(self.b), dtype=np.int64), np.full(len(self.a) + len(self.b), ord(","), dtype=np.uint8)
        tokens[places_a], tokens[places_b] = self.a, self.b
        after[places_a[a_last]], after[places_b[b_last]] = ord("|"), ord(";")
        digits, used = _decimals(1 << int(tokens.max()).bit_length())
        text = digits[tokens]
        text[:, -1] = after
        return text[used[tokens]].tobytes()[:-1]


_ALIGNED = "text_id bigint, digest string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    first, texts, size = 0, [], 0
    for i, text in enumerate(batch["text"]):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= BATCH_CHARS:
            yield first, texts
            first, texts, size = i + 1, [], 0
    if texts:
        yield first, texts


def align_texts(texts: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> tuple[DataFrame, int]:
    """Align each row of ``texts`` (``text_id, digest, copies, text``); the files are read by the driver.

    Returns the rows with their token, group and link counts, a digest of the
    groups, and the distinct linked pairs with how often each occurs. A pair is
    one number: the first tokenizer's id times the returned factor, plus the second's.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        definitions = [file.read()]
    with open(piece_tokenizer, "rb") as file:
        definitions.append(file.read())
    n_ids = PieceTokenizer(definitions[1]).n_ids
    shared = texts.sparkSession.sparkContext.broadcast(tuple(definitions))  # vocabularies have a fixed size

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_side, second_side = _tokenizers(*shared.value)
        for batch in batches:
            for first, part in _batches(batch):
                counts, digests, pairs, times = [], [], [], []
                for a, b in zip(first_side.encode([" " + t for t in part]), second_side.encode(part), strict=True):
                    if b is None:
                        counts.append((0, 0, 0, 0))
                        digests.append("")
                        pairs.append([])
                        times.append([])
                        continue
                    alignment = Alignment(a, b)
                    linked_a, linked_b = alignment.links()
                    distinct, n = np.unique(linked_a * n_ids + linked_b, return_counts=True)
                    counts.append((len(a[0]), len(b[0]), len(alignment.group_ends), len(linked_a)))
                    digests.append(hashlib.sha256(alignment.groups_text()).hexdigest())
                    pairs.append(distinct)
                    times.append(n)
                kept = [batch[c].slice(first, len(part)) for c in ("text_id", "digest", "copies")]
                measured = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
                lists = [pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*kept, *measured, pa.array(digests), *lists], names)

    names = [c.split(" ")[0] for c in _ALIGNED.split(", ")]
    return texts.mapInArrow(align, _ALIGNED), n_ids


def pair_counts(aligned: DataFrame, n_ids: int) -> DataFrame:
    """``pair, count, best`` of all linked pairs: its links in the corpus, and whether no pair of its second token has more."""
    linked = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = linked.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum(F.col("p.times") * F.col("copies")).alias("count"))
    counts = stage(counts, "pair-counts")
    partner = F.col("pair") % n_ids
    highest = counts.groupBy(partner.alias("partner")).agg(F.max("count").alias("highest"))
    return counts.join(highest, partner == F.col("partner")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


_LOOKED_UP = "text_id bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<int>"


def _link_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``text_id, n_best, count_sum``: links of the text that are best ones, and the sum of all its links' counts."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") > total * COMMON_SHARE).orderBy("pair").toArrow()
    pair, count, best = (common[c].to_numpy() for c in ("pair", "count", "best"))
    table = aligned.sparkSession.sparkContext.broadcast((pair, count, best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = table.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(len(batch)), batch["pairs"].value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            known = pair[at] == pairs if len(pair) else np.zeros(len(pairs), dtype=bool)
            sums = np.zeros((2, len(batch)), dtype=np.int64)
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * count[at[known]])
            ends = np.r_[0, np.cumsum(np.bincount(row[~known], minlength=len(batch)))].astype(np.int32)
            rest = [pa.ListArray.from_arrays(ends, x[~known]) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch["text_id"], *map(pa.array, sums), *rest], ["text_id", "n_best", "count_sum", "pairs", "times"])

    looked_up = stage(aligned.select("text_id", "pairs", "times").mapInArrow(look_up, _LOOKED_UP), "common-pairs")
    rare = looked_up.select("text_id", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("text_id", "p.pairs", "p.times")
    rare = rare.join(counts, F.col("pairs") == F.col("pair"))
    rare = rare.select("text_id", (F.col("times") * F.col("best").cast("int")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    both = looked_up.select("text_id", "n_best", "count_sum").unionByName(rare)
    return both.groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``doc_id``, ``MEASURES`` and ``groups_sha256`` for every row of ``documents`` (``doc_id, text``).

    ``n_a`` and ``n_b`` count the tokens of the byte-level and the
    sentencepiece vocabulary, ``n_groups`` and ``n_links`` their groups and
    links. A pair's count is its number of links in all rows; ``count_sum``
    adds it up over the links, and ``n_best`` counts the links whose second
    token has no more frequent partner. A null or empty text, and one that the
    tokens don't spell exactly, has zeros and an empty digest. Repeated rows stay.
    """
    texts = documents.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = stage(texts.select(F.monotonically_increasing_id().alias("text_id"), F.sha2("text", 256).alias("digest"), "copies", "text"), "distinct-texts")
    aligned, n_ids = align_texts(texts, byte_tokenizer, piece_tokenizer)
    aligned = stage(aligned, "aligned-texts")
    counts = stage(pair_counts(aligned, n_ids), "ranked-pairs")
    measured = aligned.drop("pairs", "times", "copies").join(_link_measures(aligned, counts), "text_id").drop("text_id")
    rows = documents.select("doc_id", F.sha2("text", 256).alias("digest")).join(stage(measured, "text-measures"), "digest", "left")
    zeros = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in MEASURES]
    return rows.select("doc_id", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
