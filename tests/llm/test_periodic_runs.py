"""Runs against a search that tries every start and period."""

from __future__ import annotations

import random

from shoplens.llm.periodic_runs import find_runs
from tests.llm.rows import documents, odd_texts


def by_trying(text: str | None) -> tuple[list[tuple[int, int, int]], bytes]:
    """All runs of a text, and the text without their repeats, by comparing words one by one."""
    words = (text or "").encode().split()
    n, runs = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                whole = words[start : start + length]
                if next(p for p in range(1, length + 1) if whole[p:] == whole[: length - p]) == period:
                    runs.append((start, length, period))
            start = end + 1
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts):
    rows = {r.doc_id: r for r in find_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        runs, collapsed = by_trying(text)
        assert [(r.start, r.length, r.period) for r in rows[i].runs] == runs, text
        assert bytes(rows[i].collapsed) == collapsed
        assert rows[i].n_words == len((text or "").encode().split())


def test_few_letters_give_every_kind_of_run(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("ab"[: pick.randint(1, 2)]) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    for _ in range(200):
        unit = [pick.choice("abc") for _ in range(pick.randint(1, 9))]
        around = [[pick.choice("abc") for _ in range(pick.randint(0, 9))] for _ in range(2)]
        texts.append(" ".join(around[0] + unit * pick.randint(2, 7) + unit[: pick.randint(0, len(unit))] + around[1]))
    check(spark, texts)


def test_odd_texts(spark):
    check(spark, [t for t in odd_texts() if len(t or "") < 20_000])


def test_a_text_of_one_word_is_one_run(spark):
    (row,) = find_runs(documents(spark, ["spam " * 100_000])).collect()
    assert [tuple(r) for r in row.runs] == [(0, 100_000, 1)]
    assert bytes(row.collapsed) == b"spam"


def test_empty_table_and_rows_without_id(spark):
    assert find_runs(documents(spark, [])).count() == 0
    one = documents(spark, ["a " * 8]).selectExpr("cast(null as long) doc_id", "text", "1 runs", "2 collapsed")
    assert [len(r.runs) for r in find_runs(one.union(one)).collect()] == [1, 1]
