"""Repeated passages against a plain reading of the rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.llm.repeated_passages import WINDOW, remove_repeated_passages
from tests.llm.rows import documents, odd_texts, words


def expected(texts):
    seen, out = set(), []
    for text in texts:
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for s in range(len(found) - WINDOW + 1):
            window = tuple(found[s : s + WINDOW])
            if window in seen:
                gone[s : s + WINDOW] = [True] * WINDOW
            seen.add(window)
        out.append((len(found), sum(gone), b" ".join(w for w, g in zip(found, gone, strict=True) if not g).decode()))
    return out


def test_equals_plain_reading(spark):
    texts = odd_texts()
    for i in range(40):  # near copies, quotes that start and end anywhere, and texts of the same few words
        base = words(100 + i % 7, 90).split()
        base[i % 90] = "edited"
        texts.append(" ".join(base[i % 5 : 90 - i % 11]))
        texts.append(" ".join(words(200 + i, 20).split() + base[10:35]))
        texts.append(" ".join(["a b", "b a a", "a"][(i * k) % 3] for k in range(30)))
    docs = documents(spark, texts).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, blocks=6).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)
    kept = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs, layout=True, blocks=3).collect()}
    assert [" ".join(x.decode() for x in kept[i].encode().split()) for i in kept] == [got[i][2] for i in kept]
    assert kept[2] == texts[2]


def test_rows_without_id_clashing_columns_and_no_rows(spark):
    text = words(9, 40)
    docs = documents(spark, [text, text]).withColumn("n_words", F.lit("mine")).withColumn("block", F.lit(7))
    docs = docs.union(docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert {k: r.n_removed for k, r in got.items()} == {0: 0, 1: 40, None: 0}
    assert got[1].block == 7 and got[1].n_words == 40 and got[None].kept_text == text
    assert remove_repeated_passages(docs.where("false")).count() == 0
