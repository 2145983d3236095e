"""Exact ranked search for a set of queries: the highest-scoring documents by weighted terms.

A document is a vector of impacts, one for each term: the term's weight times
its saturated frequency. A query's score is the sum of the impacts of its
terms, an inner product. As in the LEMP method for such products, vectors are
ordered by length and cut into buckets. By the Cauchy-Schwarz inequality a
query's score is at most the root of its number of terms times the vector's
length, so for each query whole buckets of short vectors drop out. Inside a
bucket the coordinates of the query's weightiest terms bound the score more
closely. What is left is scored exactly, in integers.

The longest vectors are searched first; the scores found there are the bar
that all others have to pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.rolling import grouped
from txrisk.llm.staging import stage

TOP = 50

#: Queries are searched in blocks of so many terms (or a single longer query), which bounds what tasks hold of them.
BLOCK_TERMS = 200_000

#: Vectors in a bucket.
BUCKET = 4096

#: Share of the vectors, the longest ones, that set the bar.
FIRST_SHARE = 1 / 16

#: A query's terms are taken in order of weight until they are in so many vectors of a bucket on average;
#: these are the coordinates that bound its scores.
BOUND_SHARE = 0.25

#: ASCII letters, digits and all other characters make up terms; the rest separates them. Only A-Z are lower-cased.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_VECTORS = "doc_id bigint, n_terms bigint, terms array<int>, times array<int>"


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The known ones of ``words`` by ascending number, and how often each occurs."""
    known = [numbers[w] for w in words if w in numbers]
    return np.unique(np.array(known, dtype=np.int32), return_counts=True)


def term_vectors(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and those in ``numbers`` with their frequency."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in grouped([t or b"" for t in batch["text"].to_pylist()]):
                split = [split_terms(t) for t in texts]
                terms, times = zip(*(_numbered(words, shared.value) for words in split), strict=True)
                lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, times)]
                columns = [batch["doc_id"].slice(first, len(texts)), pa.array(map(len, split), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    return documents.select("doc_id", F.encode("text", "UTF-8").alias("text")).mapInArrow(count, _VECTORS)


def term_weights(vectors: DataFrame, n_known: int, n_docs: int) -> np.ndarray:
    """The weight of each numbered term: 1000 times the logarithm of its rarity, rounded down."""
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(n_known, dtype=np.int64)
    holders[found["term"].to_numpy()] = found["count"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], dtype=np.int64)


def impact_vectors(vectors: DataFrame, weights: np.ndarray, n_docs: int, all_terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts`` of the documents with any known term; impacts are integers."""
    shared = vectors.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            sizes = batch["terms"].value_lengths().to_numpy()
            # In Python's integers: the product of a very long text and a large corpus may pass 64 bits.
            norms = np.array([50 + 50 * n * n_docs // all_terms for n in batch["n_terms"].to_pylist()], dtype=np.int64)
            impacts = shared.value[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(norms, sizes)))
            ends = np.r_[0, np.cumsum(sizes)]
            squares = np.r_[0.0, np.cumsum(impacts.astype(np.float64) ** 2)]
            lengths = np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0))
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(impacts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths), batch["terms"], lists], ["doc_id", "length", "terms", "impacts"])

    return vectors.where(F.size("terms") > 0).mapInArrow(weigh, "doc_id bigint, length double, terms array<int>, impacts array<bigint>")


class Bucket:
    """Vectors in order of decreasing length, with the places of each term."""

    def __init__(self, batch: pa.RecordBatch, n_known: int):
        self.doc_ids, self.lengths = batch["doc_id"].to_pylist(), batch["length"].to_numpy()
        sizes = batch["terms"].value_lengths().to_numpy()
        terms, impacts = batch["terms"].flatten().to_numpy(), batch["impacts"].flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.rows, self.impacts = np.repeat(np.arange(len(batch)), sizes)[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_known + 1))

    def add_up(self, terms: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The summed impacts of ``terms`` for the first ``n_rows`` vectors, and the sum of their squares."""
        places = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms]) if len(terms) else np.zeros(0, dtype=np.int64)
        rows, impacts = self.rows[places], self.impacts[places]
        inside = rows < n_rows
        rows, impacts = rows[inside], impacts[inside]
        sums = np.zeros(n_rows, dtype=np.int64)
        np.add.at(sums, rows, impacts)
        return sums, np.bincount(rows, impacts.astype(np.float64) ** 2, n_rows)

    def search(self, terms: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors that score at least ``bar`` (and above 0) for a query of ``terms``, weightiest first."""
        n_rows = int(np.searchsorted(-self.lengths, -bar / math.sqrt(len(terms)) * (1 - 1e-9), side="right"))
        if not n_rows:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        held = np.cumsum(self.starts[terms + 1] - self.starts[terms])
        first = int(np.searchsorted(held, BOUND_SHARE * n_rows, side="right"))
        sums, squares = self.add_up(terms[:first], n_rows)
        left = np.sqrt((len(terms) - first) * np.maximum(self.lengths[:n_rows] ** 2 * (1 + 1e-9) - squares, 0))
        rows = np.flatnonzero(sums + left * (1 + 1e-9) >= bar)
        scores = (sums + self.add_up(terms[first:], n_rows)[0])[rows] if len(rows) else sums[rows]
        good = scores >= max(bar, 1)
        return rows[good], scores[good]


def _highest(found: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
    return sorted(found)[:top]


def search(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], bars: dict[int, int], n_known: int, top: int) -> DataFrame:
    """``query, doc_id, score``: candidates that hold every query's ``top`` documents among ``vectors``.

    Queries are numbered, with their terms weightiest first. Documents below a query's bar are left out.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((queries, bars))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, known_bars = shared.value
        bars = dict(known_bars)
        best: dict[int, list[tuple[int, int]]] = {}
        for whole in batches:
            for start in range(0, len(whole), BUCKET):
                bucket = Bucket(whole.slice(start, BUCKET), n_known)
                for query, terms in queries:
                    rows, scores = bucket.search(terms, bars.get(query, 0))
                    if len(rows):
                        found = best.get(query, []) + [(-s, bucket.doc_ids[r]) for r, s in zip(rows.tolist(), scores.tolist(), strict=True)]
                        best[query] = found = _highest(found, top)
                        if len(found) == top:
                            bars[query] = max(bars.get(query, 0), -found[-1][0])
        rows = [(query, doc_id, -score) for query, found in best.items() for score, doc_id in found]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return vectors.mapInArrow(find, "query bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each query with their rank; Spark keeps no more than these from any task."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, texts: list[bytes], top: int) -> DataFrame:
    """``query, rank, doc_id, score`` for one block of queries, numbered by their place."""
    split = [sorted(set(split_terms(t))) for t in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*split)))}
    vectors = stage(term_vectors(documents, numbers), "term-vectors")
    n_docs, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    weights = term_weights(vectors, len(numbers), n_docs)
    queries = []
    for i, terms in enumerate(split):
        own = np.array([numbers[t] for t in terms], dtype=np.int64)
        if len(own):
            queries.append((i, own[np.argsort(-weights[own], kind="stable")]))

    impacts = impact_vectors(vectors, weights, n_docs, all_terms or 1)
    ordered = impacts.repartitionByRange(F.desc("length"), F.xxhash64("doc_id")).sortWithinPartitions(F.desc("length"))
    ordered = stage(ordered, "ordered-vectors")
    edge = ordered.agg(F.percentile_approx("length", 1 - FIRST_SHARE, 1000)).first()[0] or 0.0
    first = stage(_ranked(search(ordered.where(F.col("length") >= edge), queries, {}, len(numbers), top), top), "first-hits")
    bars = dict(first.where(F.col("rank") == top).select("query", "score").toArrow().to_pandas().itertuples(index=False, name=None))
    rest = search(ordered.where(F.col("length") < edge), queries, bars, len(numbers), top)
    return stage(_ranked(first.drop("rank").unionByName(rest), top), "hits")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents (``doc_id, text``) of each row of ``items`` (``item_id, text``).

    Equal scores rank by ascending ``doc_id``; documents that share no term
    with an item don't appear. Terms are runs of letters, digits and non-ASCII
    characters. Null and empty texts have none. Repeated documents are ranked
    each, repeated items are each answered.
    """
    numbered = stage(items.select("item_id", "text", F.monotonically_increasing_id().alias("row")), "queries")
    size = F.length(F.coalesce("text", F.lit(""))) / 2 + 1  # a term and its separator take two characters at least
    partition = F.shiftright("row", 33)  # rows of one partition are numbered in a run
    before = F.sum(size).over(Window.partitionBy(partition).orderBy("row"))
    blocks = stage(numbered.select("row", partition.alias("part"), F.floor(before / BLOCK_TERMS).alias("block")), "query-blocks")
    answers = []
    for part, block in blocks.select("part", "block").distinct().orderBy("part", "block").collect():
        inside = blocks.where((F.col("part") == part) & (F.col("block") == block))
        rows = numbered.join(inside, "row").select("item_id", "text").collect()
        found = _search_block(documents, [(r.text or "").encode() for r in rows], top)
        ids = documents.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query bigint, item_id bigint")
        answers.append(found.join(ids, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    if not answers:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out
