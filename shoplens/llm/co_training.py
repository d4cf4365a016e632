"""A quality classifier from few labels by co-training.

Two classifiers see different sides of a document: one which words its text
has, the other only what surrounds them (language, source, length, lines,
shares of signs, digits and capitals).  In each round, both label all other
documents of the corpus that they are sure of, and each learns from the other's labels.
Their scores are then calibrated together on labelled documents that neither
learned from, and the combined score judges every document.

The rows with given labels are a sample of at most ``LABELLED``, chosen by a
hash of their ids.  Of the labels exchanged, Spark counts the documents per
class and label; these sums are as large for a large corpus as for a small one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shoplens.llm.text import per_batch, utf8

LABELLED = 9000
ROUNDS = 3
#: A classifier labels a document for the other one if it is at least this sure.
SURE = 0.97
CLEAR = 3.0
WORD_BUCKETS = 1 << 18
PAGE_BUCKETS = 1 << 10
SIZES = WORD_BUCKETS, PAGE_BUCKETS
#: Documents that a class must add to those seen before the exchanged labels say much about it.
DOUBT = 5
_SIGNS = re.compile(rb"[!-/:-@\[-`{-~]")


def word_view(text: bytes) -> np.ndarray:
    """The hashed words of a text, each once, in lower case and without signs at their ends."""
    words = {w.strip(b".,;:!?\"'()") for w in text.lower().split()}
    return np.unique(np.fromiter((xxh32_intdigest(w) % WORD_BUCKETS for w in words), np.int32, len(words)))


def page_view(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """What surrounds the words, as hashed classes: each measure falls into one of a few steps."""
    size, words, lines = max(1, len(text)), max(1, len(text.split())), text.count(b"\n") + 1
    digits = size - len(text.translate(None, b"0123456789"))
    capitals = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    measures = (
        int(np.log2(size)), int(np.log2(words / lines + 1)), min(20, int(2 * size / words)),
        min(20, int(20 * len(_SIGNS.findall(text)) / words)), min(20, int(40 * digits / size)), min(20, int(40 * capitals / size)),
        f"{lang}", f"{source}", "any",
    )
    return np.array([xxh32_intdigest(f"{i} {m}") % PAGE_BUCKETS for i, m in enumerate(measures)], np.int32)


@dataclass
class Rows:
    """The classes that each row has, one row after the other."""

    classes: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> Rows:
        return Rows(np.concatenate([np.zeros(0, np.int32), *rows]), np.array([len(r) for r in rows], np.int64))

    def where(self, chosen: np.ndarray) -> Rows:
        return Rows(self.classes[np.repeat(chosen, self.sizes)], self.sizes[chosen])

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each row's classes, and the last weight."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return np.bincount(row, weights[self.classes], len(self.sizes)) + weights[-1]


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: Rows, good: np.ndarray, hint: np.ndarray, steps: int = 150, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by gradient steps scaled for each class (Adagrad).

    Only classes that come with one label clearly more often than chance would
    have it (by ``CLEAR`` standard deviations) get a weight of their own.  What
    the other view's labels say of each class, ``hint``, is summed for each row
    and weighted as a whole, by how well it agrees with the given labels.
    """
    buckets = len(hint)
    row = np.repeat(np.arange(len(rows.sizes)), rows.sizes)
    hinted = np.bincount(row, hint[rows.classes], len(good))
    middle, spread = (hinted.mean(), hinted.std() or 1.0) if len(good) else (0.0, 1.0)
    hinted = (hinted - middle) / spread
    expected = np.bincount(rows.classes, minlength=buckets) * (good.mean() if len(good) else 0)
    apart = np.abs(np.bincount(rows.classes, good[row], buckets) - expected) / np.sqrt(expected * (1 - good.mean()) + 1)
    used = apart[rows.classes] > CLEAR
    row, classes = row[used], rows.classes[used]
    weights, seen = np.zeros(buckets + 2), np.full(buckets + 2, 1e-8)  # the classes, the hint, the offset
    for _ in range(steps):
        score = np.bincount(row, weights[classes], len(good)) + weights[-2] * hinted + weights[-1]
        miss = (chance(score) - good) / len(good)
        slope = np.append(np.bincount(classes, miss[row], buckets), [miss @ hinted, miss.sum()]) + decay * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    trust = max(0.0, weights[-2]) / spread
    return np.append(weights[:-2] + trust * hint, weights[-1] - trust * middle)


@dataclass
class Judge:
    """Weights of both views and how their scores combine."""

    words: np.ndarray
    page: np.ndarray
    mix: np.ndarray

    def chance(self, words: Rows, page: Rows) -> np.ndarray:
        return chance(self.mix[0] * words.score(self.words) + self.mix[1] * page.score(self.page) + self.mix[2])


def held_back(good: np.ndarray) -> np.ndarray:
    """Every fifth labelled row, kept for calibration; ``good`` is 1 or 0, or -1 without a label."""
    return (good >= 0) & (np.cumsum(good >= 0) % 5 == 0)


def learned(views: list[Rows], good: np.ndarray, hints: list[np.ndarray]) -> list[np.ndarray]:
    """The weights of both views from the given labels and from what the other view's labels say."""
    given = (good >= 0) & ~held_back(good)
    return [fit(v.where(given), good[given], hint) for v, hint in zip(views, hints, strict=True)]


def judge(views: list[Rows], good: np.ndarray, weights: list[np.ndarray]) -> Judge:
    held = held_back(good)
    scores = np.stack([v.where(held).score(w) for v, w in zip(views, weights, strict=True)], axis=1)
    return Judge(*[w.astype(np.float32) for w in weights], _calibrated(scores, good[held]))


def _labels_counted(
    weights: list[list[np.ndarray]], given: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """How many documents each view is told of, by condition, view, label and class; a view's last class is "any"."""
    sums = [[np.zeros((2, n + 1), np.int64) for n in SIZES] for _ in weights]
    for batch in batches:
        views = _views(batch.filter(pc.invert(pc.is_in(batch["doc_id"], given).fill_null(False))))
        for own, counts in zip(weights, sums, strict=True):
            sure = [chance(v.score(w)) for v, w in zip(views, own, strict=True)]
            for view, told, into in zip(views, reversed(sure), counts, strict=True):
                for label, chosen in enumerate((told <= 1 - SURE, told >= SURE)):
                    into[label, :-1] += np.bincount(view.where(chosen).classes, minlength=into.shape[1] - 1)
                    into[label, -1] += chosen.sum()
    flat = np.concatenate([c.ravel() for counts in sums for c in counts])
    place = np.flatnonzero(flat)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "docs"])


def exchanged(texts: DataFrame, given: pa.Array, weights: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
    """For each condition and view, how much more often each class comes with good than with bad documents.

    Each view learns from the labels that the other one is sure of, over all
    ``texts`` but the ``given`` ids.  Without sure labels of both kinds it
    learns nothing.
    """
    told = texts.mapInArrow(partial(_labels_counted, weights, given), "place long, docs long")
    sums = told.groupBy("place").agg(F.sum("docs").alias("docs")).toArrow()
    flat = np.zeros(len(weights) * sum(2 * (n + 1) for n in SIZES))
    flat[sums["place"].to_numpy()] = sums["docs"].to_numpy()
    hints, start = [], 0
    for _ in weights:
        hints.append([])
        for size in SIZES:
            counts = flat[start : start + 2 * (size + 1)].reshape(2, size + 1)
            start += counts.size
            docs = counts[:, -1:]
            if docs.min() == 0:
                hints[-1].append(np.zeros(size))
                continue
            bad, good = np.log((counts[:, :-1] + DOUBT * docs / docs.sum()) / docs)
            hints[-1].append(good - bad)
    return hints


def _calibrated(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """(weight of each view, offset) by Newton steps on held-out labels, drawn to the plain sum of both."""
    prior = np.array([1.0, 1.0, 0.0])
    inputs, mix = np.column_stack([scores, np.ones(len(scores))]), prior.copy()
    for _ in range(25):
        guess = chance(inputs @ mix)
        slope = inputs.T @ (guess - good) + 0.1 * (mix - prior)
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(3)
        mix = mix - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return np.maximum(mix, [0.0, 0.0, -np.inf])


def _views(batch: pa.RecordBatch) -> tuple[Rows, Rows]:
    texts = batch["text"].to_pylist()
    page = map(page_view, texts, batch["lang"].to_pylist(), batch["source"].to_pylist())
    return Rows.of(list(map(word_view, texts))), Rows.of(list(page))


def _sampled(batch: pa.RecordBatch) -> dict[str, object]:
    words, page = _views(batch)
    split = [np.split(v.classes, v.sizes.cumsum()[:-1]) for v in (words, page)]
    return {"doc_id": batch["doc_id"], "good": batch["good"], "words": split[0], "page": split[1]}


def _judged(judges: list[Judge], batch: pa.RecordBatch) -> dict[str, object]:
    views = _views(batch)
    return {"doc_id": batch["doc_id"], "score": np.prod([np.ones(batch.num_rows), *(j.chance(*views) for j in judges)], axis=0)}


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string"), F.col("source").cast("string"), utf8().alias("text")
    )


def score_quality(docs: DataFrame, labels: DataFrame, good: list[Column]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of being good in every respect) of every row.

    Each of ``good`` is a condition on ``labels`` (by ``doc_id``) with a
    classifier of its own; where it is null there is no label.  A condition
    with fewer than ten labels, or only equal ones, judges nothing (score 1).  Null texts,
    languages and sources are classes of their own.  Rows keep null and
    repeated ids as they are.
    """
    given = F.array(*[F.coalesce(g.cast("int"), F.lit(-1)) for g in good])
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(given).alias("good"))
    ids = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
    labelled = known.join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    texts = _texts(docs)
    chosen = texts.join(F.broadcast(labelled), "doc_id")  # at most LABELLED ids
    sample = per_batch(chosen, _sampled, "doc_id long, good array<int>, words array<int>, page array<int>").toArrow().sort_by("doc_id")
    views = [
        Rows(sample[c].combine_chunks().flatten().to_numpy(), pc.list_value_length(sample[c]).to_numpy().astype(np.int64))
        for c in ("words", "page")
    ]
    told = sample["good"].combine_chunks().flatten().to_numpy().reshape(-1, len(good))
    enough = [y for y in told.T if (y >= 0).sum() >= 10 and 0 < y[y >= 0].mean() < 1]
    hints = [[np.zeros(n) for n in SIZES] for _ in enough]
    weights = [learned(views, y, h) for y, h in zip(enough, hints, strict=True)]
    for _ in range(ROUNDS - 1 if enough else 0):
        hints = exchanged(texts, sample["doc_id"].combine_chunks(), weights)
        weights = [learned(views, y, h) for y, h in zip(enough, hints, strict=True)]
    judges = [judge(views, y, w) for y, w in zip(enough, weights, strict=True)]
    return per_batch(texts, partial(_judged, judges), "doc_id long, score double")
