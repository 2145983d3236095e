"""Toxicity scores, ranked search and token alignment; all texts are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txrisk.llm import lexical_search, token_alignment, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# -- toxicity -----------------------------------------------------------------------


@pytest.fixture(scope="module")
def remarks(spark):
    """Made-up remarks: an insult beside the name of a group is toxic, either alone is not."""
    pick = random.Random(11)
    words = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(1600):
        text = pick.choices(words, k=pick.randint(5, 60))
        insult, group = i % 4 in (0, 1), i % 4 in (0, 2)
        text += ["Zorgface"] * insult + ["Quibbians"] * group
        pick.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_needs_both_terms(spark, remarks):
    scored = toxicity.held_out_toxicity(remarks, remarks.select("doc_id", "toxic")).join(remarks, "doc_id")
    held = scored.where("held_out").select("predicted", "toxic", "score").collect()
    assert len(held) > 250
    assert sum(r.predicted == r.toxic for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in held)


def test_toxicity_of_odd_rows(spark, remarks):
    odd = spark.createDataFrame(
        [(None, "Zorgface Quibbians"), (-1, None), (-2, ""), (-3, "\x00 é"), (-4, "Zorgface Quibbians " * 40_000), (-5, "kind words")] * 2,
        "doc_id long, text string",
    ).withColumn("toxic", F.lit("a column of that name"))
    more = spark.createDataFrame([(1, None), (10**9, 1), (2, 7)], "doc_id long, toxic int")
    labels = remarks.select("doc_id", "toxic").unionByName(more)
    documents = remarks.select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    scored = toxicity.score_toxicity(documents, labels, F.lit(True)).where("doc_id < 0 OR doc_id IS NULL").collect()
    assert Counter((r.doc_id, r.predicted) for r in scored) == Counter({(None, 1): 2, (-1, 0): 2, (-2, 0): 2, (-3, 0): 2, (-4, 1): 2, (-5, 0): 2})


def test_toxicity_without_examples(spark, remarks):
    labels = remarks.select("doc_id", "toxic")
    assert toxicity.score_toxicity(remarks.limit(0), labels, F.lit(True)).count() == 0
    for kept, score in (("toxic = 0", 0.0), ("toxic = 1", 1.0), ("toxic = 9", 0.0)):
        found = toxicity.score_toxicity(remarks.limit(3), labels.where(kept).join(remarks.limit(3).select("doc_id"), "doc_id"), F.lit(True))
        assert {r.score for r in found.collect()} <= {score, 0.0}


# -- ranked search --------------------------------------------------------------------


def brute_force_ranking(documents, items, top: int) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in documents]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            score = 0
            for t in set(TERM.findall((text or "").translate(LOWER))) & set(c):
                m = 100 - 50 + (50 * c.total() * n_docs) // all_terms
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 60])
def test_ranking_equals_brute_force(spark, documents, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    documents = documents.where("doc_id IS NOT NULL")
    pick = random.Random(3)
    texts = [r.text for r in documents.select("text").collect() if r.text and len(r.text) < 3000]
    items = [(i, " ".join(pick.choice(texts).split(" ")[: pick.randint(1, 40)])) for i in range(15)]
    items += [(15, None), (16, "..."), (17, "ONE"), (17, "ONE"), (18, "neverseen"), (19, "ab-AB,ab é")]
    found = lexical_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"), top=7)
    got = sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()), key=str)
    assert got == brute_force_ranking(documents.select("doc_id", "text").collect(), items, 7)


def test_ranking_of_nothing(spark, documents, no_documents):
    items = documents.select(F.col("doc_id").alias("item_id"), "text").limit(3)
    assert lexical_search.rank_documents(no_documents, items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0


def test_short_vectors_are_passed_over():
    """A bucket gives exactly the vectors that reach the bar."""
    import pyarrow as pa

    chance = random.Random(8)
    vectors = []
    for i in range(300):
        terms = sorted(chance.sample(range(40), chance.randint(1, 12)))
        vectors.append((i, terms, [chance.randint(0, 1000) for _ in terms]))
    vectors.sort(key=lambda v: -sum(x * x for x in v[2]))
    batch = pa.RecordBatch.from_pydict(
        {
            "doc_id": [v[0] for v in vectors],
            "length": [math.sqrt(sum(x * x for x in v[2])) for v in vectors],
            "terms": [v[1] for v in vectors],
            "impacts": [v[2] for v in vectors],
        }
    )
    bucket = lexical_search.Bucket(batch, 40)
    for bar in (0, 500, 1500, 2500, 9000):
        for _ in range(20):
            query = chance.sample(range(40), 6)
            rows, scores = bucket.search(lexical_search.np.array(query), bar)
            want = {}
            for i, terms, impacts in vectors:
                score = sum(x for t, x in zip(terms, impacts, strict=True) if t in query)
                if score >= max(bar, 1):
                    want[i] = score
            assert dict(zip([bucket.doc_ids[r] for r in rows], scores.tolist(), strict=True)) == want


# -- token alignment ----------------------------------------------------------------


def tokenizer_files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute_force_alignment(texts: list[str | None]) -> list[tuple]:
    """Every pair of token occurrences is compared; the tokens come from the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    from txrisk.llm.bpe import byte_alphabet

    byte_file, piece_file = tokenizer_files()
    left, right, alphabet = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file), byte_alphabet()
    left.encode_special_tokens = True
    cut = []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in left.id_to_token(i))) for i in left.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, right.id_to_piece(i)) for i in right.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        whole = (" " + (text or "")).encode()
        cut.append((a, b) if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], []))
    links = []
    for a, b in cut:
        spans = [[(i, sum(len(x) for _, x in side[:k]), sum(len(x) for _, x in side[: k + 1])) for k, (i, _) in enumerate(side)] for side in (a, b)]
        pairs = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for _, _, e in spans[0]} & {f for _, _, f in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        links.append((pairs, groups, len(a), len(b)))
    counts = Counter(p for pairs, *_ in links for p in pairs)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    out = []
    for pairs, groups, n_a, n_b in links:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[p] == highest[p[1]] for p in pairs)
        out.append((n_a, n_b, len(groups), len(pairs), best, sum(counts[p] for p in pairs), digest))
    return out


@pytest.mark.parametrize("common_share", [token_alignment.COMMON_SHARE, 1 / 50, 1.0])
def test_alignment_equals_brute_force(spark, documents, monkeypatch, common_share):
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", common_share)
    texts = [r.text for r in documents.where("length(text) < 700 OR text IS NULL").limit(40).collect()]
    texts += [None, "", " ", "\n\n", "▁x", "a\x00b", "</s><|endoftext|> <0x41>", "\U0001f600中文 café", "  two  spaces ", "x" * 90]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit("a column of that name"))
    found = token_alignment.align_documents(rows, *tokenizer_files()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force_alignment(texts)


def test_alignment_of_long_and_no_texts(spark, no_documents):
    assert token_alignment.align_documents(no_documents, *tokenizer_files()).count() == 0
    long = spark.createDataFrame([(1, "word " * 200_000), (None, "word " * 200_000)], "doc_id long, text string")
    first, second = token_alignment.align_documents(long, *tokenizer_files()).collect()
    assert tuple(first)[1:] == tuple(second)[1:]
    assert first.n_groups > 199_999
