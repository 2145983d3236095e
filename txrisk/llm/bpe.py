"""Byte-level BPE encoding and decoding with a published vocabulary file.

Merging works on segment trees. The leaves of a word's tree are its adjacent
token pairs, valued by merge rank and place; the root therefore names the
leftmost pair of lowest rank. A merge changes three leaves and the nodes above
them, so a word of n bytes takes O(n log n) steps however long it is. The
trees of many words are held in one array and advance together.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level BPE splits text into words before merging; part of the published vocabulary.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Words never join visible characters across white space, so runs of visible
#: characters, with the space before them, can be encoded on their own and
#: remembered: between one and two times so many of the pieces last used.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(rf" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
CACHED_PIECES = 120_000
CACHED_LENGTH = 40

#: Texts are encoded in lists of about this many characters.
BATCH_CHARS = 1 << 20

#: Leaves of all trees that advance together.
TREE_LEAVES = 1 << 15
#: Fewer words of about one length than this are merged one by one.
FEW_WORDS = 16

_NONE = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable Latin-1, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes with the vocabulary of a tokenizer file given as JSON text."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        spelled = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        spelled |= {i: text.encode() for text, i in self.special.items()}
        self._span = max(spelled) + 1
        in_order = [spelled.get(i, b"") for i in range(self._span)]
        self._bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self._lengths = np.array([len(x) for x in in_order], dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in alphabet.items():
            self._byte_ids[byte] = vocabulary[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocabulary[a] * self._span + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._rank_of = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._special_ids = {text: i.to_bytes(4, "little") for text, i in self.special.items()}
        self._known: dict[str, bytes] = dict(self._special_ids)
        self._older: dict[str, bytes] = {}

    def _pair_values(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: merge rank, then place; none for pairs that don't merge."""
        key = left * self._span + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (right >= 0) & (left >= 0), self._ranks[at] * width + place, _NONE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Token ids of words of at most ``width`` (a power of two) bytes each."""
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        # A word's tokens stand at the places of their first bytes, with an empty place before and after the word.
        row = width + 2
        tokens = np.full((n, row), -1, dtype=np.int64)
        tokens[:, 1:-1][np.arange(width) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.arange(1, n * row + 1)
        before = np.arange(-1, n * row - 1)
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        tree[:, width:] = self._pair_values(tokens[:, 1:-1], tokens[:, 2:], np.arange(width), width)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        tokens, tree = tokens.ravel(), tree.ravel()

        def update(base: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
            """Set one leaf in each of several trees, which start at ``base``, and renew the nodes above."""
            node = place + width
            tree[base + node] = value
            for _ in range(width.bit_length() - 1):
                pair = base + (node & -2)
                node >>= 1
                tree[base + node] = np.minimum(tree[pair], tree[pair + 1])

        live = np.arange(n)
        while len(live):
            root = tree[live * (2 * width) + 1]
            live, root = live[root != _NONE], root[root != _NONE]
            base, start = live * (2 * width), live * row + 1
            place = root & (width - 1)
            at = start + place
            gone = after[at]
            following, preceding = after[gone], before[at]
            tokens[at] = merged = self._merged[root // width]
            tokens[gone] = -1
            after[at], before[following] = following, at
            update(base, gone - start, _NONE)
            update(base, place, self._pair_values(merged, tokens[following], place, width))
            inner = np.flatnonzero(preceding >= start)
            place = (preceding - start)[inner]
            update(base[inner], place, self._pair_values(tokens[preceding[inner]], merged[inner], place, width))
        kept = tokens.reshape(n, row) >= 0
        ids, ends = tokens[kept.ravel()].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [ids[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def _merge_alone(self, word: bytes, width: int) -> bytes:
        """Token ids of one word: the same tree in plain integers, faster than arrays of a few elements."""
        n = len(word)
        ids = self._byte_ids[np.frombuffer(word, dtype=np.uint8)]
        tokens = [*ids.tolist(), -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        leaves = np.full(width, _NONE, dtype=np.int64)
        leaves[:n] = self._pair_values(ids, np.append(ids[1:], -1), np.arange(n), width)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [_NONE, *np.concatenate(levels[::-1]).tolist()]

        def update(place: int, left: int, right: int) -> None:
            """Set the leaf of a pair and renew the nodes above as far as they change."""
            rank = self._rank_of.get(left * self._span + right) if right >= 0 else None
            node, value = place + width, _NONE if rank is None else rank * width + place
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone, preceding = after[at], before[at]
            following = after[gone]
            merged = int(self._merged[rank])
            tokens[at], tokens[gone] = merged, -1
            after[at], before[following] = following, at
            update(gone, -1, -1)
            update(at, merged, tokens[following])
            if preceding >= 0:
                update(preceding, tokens[preceding], merged)
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids, as little-endian 32-bit integers, of each piece."""
        found = [WORDS.findall(p) for p in pieces]
        words = list({w for ws in found for w in ws})
        encoded = [w.encode() for w in words]
        ids: dict[str, bytes] = {}
        classes: dict[int, list[int]] = {}
        for i, word in enumerate(encoded):
            classes.setdefault(max(4, 1 << (len(word) - 1).bit_length()), []).append(i)
        for width, members in classes.items():
            step = max(1, TREE_LEAVES // width)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                if len(part) < FEW_WORDS:
                    ids.update((words[i], self._merge_alone(encoded[i], width)) for i in part)
                    continue
                ids.update(zip([words[i] for i in part], self._merge([encoded[i] for i in part], width), strict=True))
        return [b"".join([ids[w] for w in ws]) for ws in found]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers; special tokens in a text get their own ids."""
        split = []
        for text in texts:
            parts = self._special.split(text) if self._special else [text]
            split.append([p for i, part in enumerate(parts) for p in ([part] if i % 2 else _PIECES.findall(part))])
        missing = []
        for piece in set().union(*split).difference(self._known):
            if piece in self._older:
                self._known[piece] = self._older[piece]
            else:
                missing.append(piece)
        self._known.update(zip(missing, self._encode_pieces(missing), strict=True))
        out = [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]
        for piece in missing:
            if len(piece) > CACHED_LENGTH:
                del self._known[piece]
        if len(self._known) > CACHED_PIECES:
            self._older, self._known = self._known, dict(self._special_ids)
        return out

    def decode_batch(self, batch: list[bytes]) -> list[bytes]:
        """The UTF-8 text of each array of token ids (little-endian 32-bit integers); bytes that aren't UTF-8 become U+FFFD."""
        tokens = np.frombuffer(b"".join(batch), dtype="<u4")
        lengths = self._lengths[tokens]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[tokens] - ends + lengths, lengths)
        data = self._bytes[places].tobytes()
        bounds = np.r_[0, ends][np.cumsum([0, *(len(ids) // 4 for ids in batch)])].tolist()
        return [data[i:j].decode("utf-8", "replace").encode() for i, j in zip(bounds, bounds[1:], strict=False)]


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    """One encoder per Python process and vocabulary, so remembered pieces serve all of its tasks."""
    return Encoder(definition)


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array in lists of about ``BATCH_CHARS`` characters; null is empty."""
    batch, size = [], 0
    for value in texts:
        batch.append(value.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


_ENCODED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("same", T.BooleanType())])


def encode_texts(
    df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", restored: str = "restored"
) -> DataFrame:
    """Add the token ids of ``text`` as an array column; a null or empty text has none.

    The column ``restored`` tells whether decoding them gives the text back.
    ``tokenizer_file`` is read by the driver and broadcast (a vocabulary has a fixed size).
    """
    shared = _broadcast(df, tokenizer_file)

    @F.arrow_udf(_ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        found, same = [], []
        for batch in _batches(texts):
            encoded = encoder.encode_batch(batch)
            same += [decoded == source.encode() for decoded, source in zip(encoder.decode_batch(encoded), batch, strict=True)]
            found += encoded
        offsets = np.zeros(len(found) + 1, dtype=np.int32)
        np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
        arrays = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), dtype="<i4"))
        return pa.StructArray.from_arrays([arrays, pa.array(same, pa.bool_())], _ENCODED.names)

    kept = [F.col(f"`{c}`") for c in df.columns if c not in (ids, restored)]
    encoded = df.select(F.struct(*kept).alias("row"), encode(text).alias("encoded"))
    return encoded.select("row.*", F.col("encoded.ids").alias(ids), F.col("encoded.same").alias(restored))


def decode_ids(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the text of an array column of token ids; a null array gives an empty text."""
    shared = _broadcast(df, tokenizer_file)

    @F.arrow_udf(T.StringType())
    def decode(arrays: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        tokens = [a.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if a.is_valid else b"" for a in arrays]
        return pa.array(encoder.decode_batch(tokens), pa.binary()).cast(pa.string())

    return df.withColumn(text, decode(ids))


def _broadcast(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


_DIGESTS = T.StructType(
    [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
)


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document; returns the token count and digests of the ids and of the decoded text.

    The ids are digested as little-endian 32-bit integers and don't leave the task.
    """
    shared = _broadcast(documents, tokenizer_file)

    @F.arrow_udf(_DIGESTS)
    def digest(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        found = []
        for batch in _batches(texts):
            encoded = encoder.encode_batch(batch)
            for ids, decoded in zip(encoded, encoder.decode_batch(encoded), strict=True):
                found.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        n, ids_digests, decoded_digests = zip(*found, strict=True) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded_digests, pa.string())], _DIGESTS.names
        )

    return documents.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
