"""Piecewise fingerprints: neighbours by id, and likeness that follows the text."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shoplens.llm.piecewise import _alike, compare_neighbours, fingerprint, likeness
from tests.llm.rows import documents, odd_texts, words


def test_every_document_meets_the_next(spark):
    texts = odd_texts() + [words(i, 3 + 40 * i) for i in range(40)]
    docs = documents(spark, texts).withColumn("part", F.lit("clash")).repartition(3)
    got = {r.doc_id: r for r in compare_neighbours(docs).collect()}
    assert len(got) == len(texts)
    for i, r in got.items():
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text.encode()), fingerprint(edited.encode()))
        assert r.near_next == likeness(r.fingerprint, fingerprint(following.encode()))
    long = [r for i, r in got.items() if i >= 20]
    assert min(r.near_edited for r in long) > 0.3 > 0.2 > max(r.near_next for r in long)
    assert compare_neighbours(docs.where("doc_id = 3")).first().near_next == 1.0
    assert compare_neighbours(docs.where("false")).count() == 0


def test_distance_counts_insertions_and_deletions():
    assert _alike("abcdefgh", "abcdefgh") == 1.0
    assert _alike("abcdefgh", "abcdeXgh") == pytest.approx(14 / 16)
    assert _alike("abcdefgh", "hgfedcba") == 0.0
    moved = fingerprint((words(1, 40) + " " + words(2, 900)).encode())
    assert likeness(moved, fingerprint(words(2, 900).encode())) > 0.8


def test_short_texts_are_alike_only_if_equal():
    """Few letters agree by chance, so they say nothing about two different texts."""
    prints = [fingerprint(words(i, 2).encode()) for i in range(400)]
    different = {(a, b) for a in prints for b in prints if a != b}
    assert max(likeness(a, b) for a, b in different) == 0.0
    assert likeness(prints[0], fingerprint(words(0, 2).encode())) == 1.0
