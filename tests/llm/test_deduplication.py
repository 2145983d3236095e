"""Near duplicates and repeated strings, against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from txrisk.llm import minhash_dedup, suffix_dedup
from txrisk.llm.components import connected_components


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or frozenset([tuple(words)] if words else [])


def components(nodes, links):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_are_the_components_of_all_similar_pairs(documents, percent):
    sets = {r.doc_id: shingle_set(r.text) for r in documents.collect() if r.doc_id is not None}
    similar = [
        (a, b)
        for a, x in sets.items()
        for b, y in sets.items()
        if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    expected = components(sets, similar)
    rows = minhash_dedup.near_duplicates(documents, percent).collect()
    assert len(rows) == documents.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_members_outside_the_leaders_component_still_find_each_other(spark):
    """Two families that share half their text: links within the second don't pass through the first one's leader."""
    shared = " ".join(f"s{i}" for i in range(100))
    first = [(i, shared + " " + " ".join(f"a{j}" for j in range(100)) + f" end{i}") for i in range(20)]
    second = [(i, shared + " " + " ".join(f"b{j}" for j in range(100)) + f" end{i}") for i in range(20, 30)]
    rows = minhash_dedup.near_duplicates(spark.createDataFrame(first + second, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 if i < 20 else 20 for i in range(30)}


def test_the_pipeline_drops_near_copies_from_80_percent_on(spark):
    """Sets of 100 shingles with 89 or 88 in common: 80.2% and 78.6% similar."""
    texts = [" ".join([f"{name}{i}" for i in range(104 - new)] + [f"new{i}" for i in range(new)]) for name, new in (("a", 0), ("a", 11), ("b", 0), ("b", 12))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2, 3}


def test_one_document_of_each_group_stays(documents):
    left = minhash_dedup.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    groups = minhash_dedup.near_duplicates(documents).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct().count()
    assert left.where("doc_id IS NOT NULL").count() == groups
    assert left.where("doc_id IS NULL").count() == 0  # its text is that of document 2


def test_texts_without_an_id_of_their_own_are_deduplicated_too(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(100)) for name in "abcd")
    rows = [(None, one), (None, one + " end"), (None, two), (5, two + " end"), (6, two), (7, three), (7, four), (None, None)]
    left = minhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "-")[0]) for r in left) == Counter([(None, "a"), (5, "b"), (7, "c"), (7, "d"), (None, "-")])


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id * 7 % 300 AS a", "(id + 1) % 300 * 7 % 300 AS b").where("a != 0")
    rows = connected_components(chain).collect()
    assert len(rows) == 300 and {r.component for r in rows} == {0}


def cut_by_hand(texts: list[bytes]) -> list[tuple]:
    size = suffix_dedup.THRESHOLD
    seen = Counter(t[p : p + size] for t in texts for p in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - size + 1):
            if seen[t[p : p + size]] > 1:
                gone[p : p + size] = b"\1" * size
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone, strict=False))
        left = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return out


def test_repeated_strings_match_brute_force(documents):
    rows = documents.select("doc_id", "text").collect()
    expected = zip((r.doc_id for r in rows), cut_by_hand([(r.text or "").encode() for r in rows]), strict=True)
    found = suffix_dedup.repeats_report(documents).collect()
    assert Counter(map(tuple, found)) == Counter((i, *cut) for i, cut in expected)


def test_cut_texts_stay_valid_and_keep_their_columns(documents):
    out = suffix_dedup.without_repeats(documents)
    assert out.columns == documents.columns
    assert out.count() == documents.count()
    assert out.where("NOT is_valid_utf8(text)").count() == 0


@pytest.mark.parametrize("operator", [minhash_dedup.near_duplicates, suffix_dedup.repeats_report])
def test_empty_table(operator, no_documents):
    assert operator(no_documents).count() == 0


def test_other_columns_keep_their_values(documents):
    """The table has columns named like the operators' own."""
    for kept in (suffix_dedup.without_repeats(documents), minhash_dedup.drop_near_duplicates(documents)):
        assert kept.columns == documents.columns
        assert {tuple(r) for r in kept.select("node", "quality", "cut").distinct().collect()} == {("a", "b", "c")}
