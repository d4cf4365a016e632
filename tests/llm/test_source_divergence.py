"""Divergence of sources against a plain count; hashes against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm import source_divergence as module
from shoplens.llm.perfect_hash import PerfectHash, term_hashes
from shoplens.llm.source_divergence import source_divergence
from tests.llm.rows import DOCS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(rows, least):
    """All rows of the report from dictionaries of counts."""
    used, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        used[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
        groups.add((lang or "", source or ""))
    report = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in used[lang].items() if n >= least]
        sources = sorted(s for of, s in groups if of == lang)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        q = shares(sum((uses[lang, s] for s in sources), Counter()))
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in sources:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                report += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(report)


def documents(n):
    """Texts of made-up terms; each source prefers some of them."""
    pick, rows = random.Random(9), []
    terms = ["".join(pick.choice("abcdeé你XY") for _ in range(pick.randint(1, 5))) for _ in range(120)]
    for i in range(n):
        lang, source = pick.choice(["en", "de", None, ""]), pick.choice(["a", "b", "ü", None])
        own = terms[ord((source or "-")[0]) % 50 :]
        text = pick.choice([" ", "-", "7", "\n"]).join(pick.choice(own) for _ in range(pick.randint(0, 40)))
        rows.append((i, pick.choice([text, text, text, None]), lang, source, 0))
    return [*rows, (n, "rare words only", "fr", "a", 0), (n + 1, None, "fr", "b", 0), *rows[:5]]


def result(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_same_as_plain_counts(spark):
    rows = documents(400)
    assert result(source_divergence(spark.createDataFrame(rows, DOCS))) == counted(rows, 10)


def test_small_shards_and_rounds_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_TERMS", 7)
    monkeypatch.setattr(module, "ROUND_BYTES", 20_000)
    monkeypatch.setattr(module, "_HELD_CELLS", 50)
    rows = documents(150)
    assert result(source_divergence(spark.createDataFrame(rows, DOCS), least_docs=3)) == counted(rows, 3)


def test_empty_table(spark):
    assert result(source_divergence(spark.createDataFrame([], DOCS))) == []


def test_every_term_has_a_place_of_its_own_and_others_have_none():
    terms = pa.array([f"w{i}" for i in range(5000)] + ["", "é"], pa.large_string())
    found = PerfectHash.of(terms)
    assert sorted(found.places(terms, term_hashes(terms)).tolist()) == list(range(5002))
    others = pa.array([f"v{i}" for i in range(5000)], pa.large_string())
    assert set(found.places(others, term_hashes(others)).tolist()) == {-1}


def test_terms_of_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("shoplens.llm.perfect_hash.term_hashes", lambda terms: np.zeros(len(terms), np.uint64))
    found = PerfectHash.of(pa.array(["a", "b", "c"], pa.large_string()))
    asked = pa.array(["c", "x", "a", "b"], pa.large_string())
    places = found.places(asked, np.zeros(4, np.uint64))
    assert places[1] == -1 and sorted(places.tolist()) == [-1, 0, 1, 2]


def test_spark_hashes_terms_alike(spark):
    terms = ["", "a", "日本語 text that is longer than thirty-two bytes", "é" * 40]
    hashed = [r.h for r in spark.createDataFrame([(t,) for t in terms], "t string").select(F.xxhash64("t").alias("h")).collect()]
    assert term_hashes(pa.array(terms, pa.large_string())).view(np.int64).tolist() == hashed
