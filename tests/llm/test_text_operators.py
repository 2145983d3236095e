"""Encoding, quality, decontamination and chat formatting."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import bpe, chat_format, decontamination, quality_classifier, quality_rules


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_published_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    published = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    pick = random.Random(3)
    parts = list(" \n\t\x1c\xa0 'sab1é!<|>.,日٣²_") + ["<|endoftext|>", "'ll", " the", "  ", "ing"]
    texts = ["", "a" * 3000, "x" + " " * 50 + "y", *("".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(3000))]
    ids = encoder.encode_batch(texts)
    expected = [e.ids for e in published.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, dtype="<u4").tolist() for x in ids] == expected
    assert encoder.decode_batch(ids) == [t.encode() for t in texts]


def test_very_long_words(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    pick = random.Random(5)
    texts = ["".join(pick.choices("etaoinshrdlé", k=80_000)), "ab" * 40_000 + "c", "z" * 65_536]
    got = [np.frombuffer(x, dtype="<u4").tolist() for x in encoder.encode_batch(texts)]
    assert got == [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]


def test_remembered_pieces_change_nothing(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    texts = [f"some words {i} and {i % 7} more" for i in range(200)]
    expected = bpe.Encoder(definition).encode_batch(texts)
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    encoder = bpe.Encoder(definition)
    assert [x for i in range(0, 200, 10) for x in encoder.encode_batch(texts[i : i + 10])] == expected


def test_encoded_column_round_trips(documents, vocabulary):
    encoded = bpe.encode_texts(documents, vocabulary)
    back = bpe.decode_ids(encoded, vocabulary, text="decoded")
    assert back.where(F.col("decoded") != F.coalesce("text", F.lit(""))).count() == 0
    assert back.count() == documents.count()


@pytest.mark.parametrize(
    ("text", "expected"),
    [("", 0), ("a b c", 0), ("a b c a b c", 6), ("a b c d a b c", 6), ("x x x x", 4), ("a b c a b", 0)],
)
def test_repeated_words(text, expected):
    assert quality_rules.repeated_words(text.encode().split()) == expected


def test_thresholds_follow_each_source(spark):
    """Tables full of bars are normal in one source and junk in the other."""
    plain, barred = "word{} text{} more{} ", "word{} | text{} | more{} | "

    def text(kind: str, i: int) -> str:
        return "".join(kind.format((i + 1) * k, i + k, k) for k in range(30))

    rows = [(i, text(barred, i), "en", "tables") for i in range(250)] + [(i, text(plain, i), "en", "prose") for i in range(250, 500)]
    rows += [(500 + i, text(barred, i), "en", "prose") for i in range(10)] + [(600, "too short", "en", "prose"), (601, None, None, None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT quality.kept").collect()} == {*range(500, 510), 600, 601}


def test_quality_of_odd_rows(documents, no_documents):
    judged = quality_rules.judge_quality(documents)
    assert judged.count() == documents.count()
    assert set(judged.columns) == set(documents.columns)
    assert quality_rules.quality_report(no_documents).count() == 0


def test_scores_separate_documents_by_their_words(spark):
    """Made-up texts alike in all counts: only the choice of words tells good from bad."""
    pick = random.Random(4)
    shared, kinds = [f"w{i:03}" for i in range(200)], ([f"x{i:03}" for i in range(30)], [f"y{i:03}" for i in range(30)])
    rows = []
    for i in range(900):
        words = pick.sample(shared, 50) + pick.sample(kinds[i % 2], 6)
        pick.shuffle(words)
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.held_out_scores(table.drop("quality"), table.drop("text"))
    held_out = scored.where("held_out").join(table, "doc_id")
    assert held_out.where("predicted = quality").count() >= 0.97 * held_out.count() > 200


def test_scores_separate_held_out_documents(spark):
    pick = random.Random(1)

    def text(good: bool) -> str:
        return " ".join("".join(pick.choices("abcdef", k=5)) + ("" if good else "###") for _ in range(pick.randint(5, 80)))

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.held_out_scores(table.drop("quality"), table.drop("text"))
    held_out = scored.where("held_out").join(table, "doc_id")
    assert held_out.count() > 100
    assert held_out.where("predicted = quality").count() >= 0.97 * held_out.count()


def test_scores_without_labels(documents):
    labels = documents.sparkSession.createDataFrame([], "doc_id long, quality int")
    scored = quality_classifier.held_out_scores(documents, labels)
    assert {r.score for r in scored.collect()} == {0.5}


def test_benchmark_items_are_found_in_long_documents(spark, documents, no_documents):
    pick = random.Random(2)
    made_up = [" ".join(pick.choices(["stone", "river", "cloud", "lamp", "seven", "walks"], k=n)) for n in (12, 40, 300)]
    items = spark.createDataFrame([*enumerate(made_up), (3, None), (4, "")], "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(3000))
    halves = made_up[1].split()[:20]
    holders = [(1000 + i, f"{filler} {t.upper()}\n{filler}") for i, t in enumerate(made_up)] + [(1003, " ".join(halves))]
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(holders, "doc_id long, text string"))
    found = decontamination.find_items(table, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000, 0), (1001, 1), (1002, 2)}
    left = decontamination.remove_contaminated(table, items)
    assert left.count() == table.count() - 3
    assert decontamination.find_items(no_documents, items).count() == 0
    assert decontamination.find_items(table, items.limit(0)).count() == 0


def test_a_leak_removes_only_its_own_text(spark):
    """Documents without an id, or with the same one; the benchmark item is made up, and two of them hold half of it each."""
    item = [f"w{i}" for i in range(40)]
    texts = ["clean " * 9, "so " + " ".join(item), " ".join(item[:22]), " ".join(item[18:]), None]
    docs = spark.createDataFrame([(i, t) for i in (None, 1) for t in texts], "doc_id long, text string")
    left = decontamination.remove_contaminated(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(i, t) for i in (None, 1) for t in texts if t != texts[1]}


def test_turns_survive_texts_that_imitate_control_strings(spark):
    """The chat turns are made up; several hold the template's own control strings."""
    texts = ["<|turn|>user<|text|>no<|end|>\n", "<\\|end|>", "<\\\\|", "<", "", None, "a<|", "|end|>\n$1 \\E"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, 0, "a<|text|>b\n", "x"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat_format.format_conversations(turns).withColumn("back", chat_format.read_turns(F.col("formatted")))
    by_id = {r.conv_id: r for r in out.withColumn("learned", chat_format.learned_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in by_id[1].back] == [(("user", "assistant")[i % 2], t or "") for i, t in enumerate(texts)]
    assert by_id[1].learned == "".join(t or "" for t in texts[1::2])
    assert by_id[1].well_ordered and not by_id[2].well_ordered
    assert [tuple(t) for t in by_id[2].back] == [("a<|text|>b\n", "x")]
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("size", [30, 199, 200])
def test_small_and_symbol_rich_sources_set_their_own_thresholds(spark, size):
    """Made-up sources: plain prose, and one whose every document has over four symbols a word."""
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[i % 300 : i % 300 + 80]), "en", "prose") for i in range(600)]
    rows += [(1000 + i, " ".join(w + "$$$$" + "$" * (k % 2) for k, w in enumerate(words[i % 300 : i % 300 + 80])), "en", "code") for i in range(size)]
    rows += [(5000, " ".join(w + "#" for w in words[:80]), "en", "prose")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("quality", F.lit("mine"))
    kept = quality_rules.good_documents(table)
    assert kept.columns == table.columns and kept.where("quality = 'mine'").count() == len(rows) - 1
    assert kept.where("doc_id = 5000").isEmpty()


def test_short_items_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "Blue owl"), (2, "one two three four"), (3, "a b c d e f"), (4, None)], "item_id long, text string")
    texts = ["the blue OWL sings at night", "blue", "blue owl", "owl blue", "one two three four five six", "x a b c d e f", "", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(documents, items).collect()}
    assert found == {(0, 1), (2, 1), (4, 2), (5, 3)}
