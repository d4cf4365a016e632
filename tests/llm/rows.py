"""Small hand-made document rows for the corpus operators; every text here is made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(1, 6))) for _ in range(n))


def documents(spark, texts, extra=None):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, very long, repeated, accented and control characters."""
    shared = words(1, 60)
    return [
        None, "", " \n\t ", "one", shared, shared, f"{words(2, 30)}\n{shared}\n{words(3, 25)}",
        "x" * 50_000, "na " * 500, f"{shared} tail", words(4, 3000), "café au lait\x1cnow 你好 \U0001f600 á",
        words(2, 30), "\n\n".join([words(5, 8)] * 6), "The THE the",
    ]
