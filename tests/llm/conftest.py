"""Small tables for the text-corpus tests; all texts are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, shared passages, odd texts, repeated ids, and extra columns named like the library's own."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 7))) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    base = [text(pick.randint(30, 160)) for _ in range(12)]
    rows = [(i, base[i % 12]) for i in range(30)]
    for i in range(30, 90):
        edited = base[i % 12].split(" ")
        for _ in range(pick.randint(0, 4)):
            edited[pick.randrange(len(edited))] = pick.choice(words)
        rows.append((i, " ".join(edited)))
    rows += [(i, text(20) + base[i % 5] + text(pick.randint(0, 30))) for i in range(90, 130)]
    rows += [(130, ""), (131, None), (132, " \n\t "), (133, "one"), (134, "one"), (135, "two words"), (136, "ab " * 4000)]
    rows += [(137, "x" * 5000), (138, base[0].upper()), (139, base[1]), (139, base[1]), (None, base[2])]
    table = [(i, t, "en" if (i or 0) % 3 else None, "s1", "a", "b", "c") for i, t in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, node string, quality string, cut string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
