"""Personal data by form against the plain patterns, and by context; all data here is made up for the tests."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from shoplens.llm.personal_data import KINDS, find_personal_data, masked, written
from tests.llm.rows import documents, odd_texts, words

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def real(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), i, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if real(k, m[0])
    ]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_forms_equal_plain_patterns(spark):
    texts = odd_texts() + [
        "a@b.c_d@e.f x@y 你a.b@c-d.e.f.@g.h", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 9999999999999999999999.1.1.1",
        "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111-0 7 4111111111111111", "+1 (815) 555-3490. +44 20 79 +12345678901234567",
        "é +1 222 333 4444 5 6  7 \U0001f600 me@x.org+1 222 333 4444", "@" * 3000, "9" * 20000, "a." * 20000 + "@", "+" * 500 + "1",
    ]
    docs = documents(spark, texts).withColumn("base", F.lit("clash")).repartition(3)
    got = {r.doc_id: r.s for r in find_personal_data(docs).select("doc_id", written(F.col("base")).alias("s")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert find_personal_data(docs.where("false")).count() == 0


def test_contexts_lead_to_new_identifiers(spark):
    texts = [f"{words(i, 9)} reach {words(i, 1)}@mail.example {words(i + 50, 5)} part A{i}B77100" for i in range(8)]
    texts += [f"{words(90, 4)} reach user#4471x today", "part Q7710099 stays"]
    docs = documents(spark, texts)
    found = find_personal_data(docs)
    out = docs.join(found, "doc_id").select("doc_id", masked(F.col("text"), F.col("spans")).alias("text"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[8] == f"{words(90, 4)} reach <identifier> today" and got[9] == texts[9]
    assert all("reach <email> " in got[i] and texts[i].split("part ")[1] in got[i] for i in range(8))


def test_ordinary_words_count_against_a_context(spark):
    texts = [f"{words(i, 4)} with {words(i, 1)}{i}@mail.example, or with {'abcdefgh'[i]}ly call +1 815 555 34{i}0" for i in range(8)]
    texts += ["with order#77100 today", "call user#4471x today"]
    docs = documents(spark, texts)
    rows = find_personal_data(docs).where("doc_id >= 8").collect()
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert got == {8: [], 9: ["user#4471x"]}


def test_a_text_of_very_many_numbers_takes_seconds(spark):
    text = " ".join(f"ref{i}é +1 815 555 {i % 9000 + 1000}" for i in range(100_000))
    docs = documents(spark, [text])
    started = time.monotonic()
    found = docs.join(find_personal_data(docs), "doc_id").select("spans", masked(F.col("text"), F.col("spans")).alias("text"))
    (row,) = found.collect()
    assert time.monotonic() - started < 60
    assert len(row.spans) == 100_000 and row.text == " ".join(f"ref{i}é <phone>" for i in range(100_000))


def test_overlapping_spans_are_masked_once(spark):
    spans = "array(named_struct('start', 1, 'kind', 0, 'end', 5), named_struct('start', 3, 'kind', 1, 'end', 4), named_struct('start', 5, 'kind', 2, 'end', 6))"
    rows = spark.sql(f"select '😀bcdefé' text, {spans} spans").union(spark.sql(f"select 'none', slice({spans}, 1, 0)"))
    assert [r.t for r in rows.select(masked(F.col("text"), F.col("spans")).alias("t")).collect()] == ["😀<email><card>é", "none"]
