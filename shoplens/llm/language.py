"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed pairs and triples of letters.  Document
frequencies come from all texts to learn from.  The centroids of a language are
clusters of a sample of ``SAMPLE`` of its texts, so their number doesn't grow
with the corpus.  A text gets the language of the centroid with the largest
cosine; ``accepted`` is false if that is farther than the language's own texts.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import per_batch

BUCKETS = 4096
SAMPLE = 400
CENTROIDS = 4
_ROWS = 256
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(texts: list[str]) -> np.ndarray:
    """How often each hashed pair and triple of lower-case letters comes in each text; all else counts as one space."""
    lines = [" " + t.lower() + " " for t in texts]
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    doc = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    letter = _letters()[codes]
    used = np.r_[True, letter[1:] | letter[:-1] | (doc[1:] != doc[:-1])]
    codes, doc = np.where(letter, codes, np.uint32(32))[used], doc[used]
    counts = np.zeros(len(lines) * BUCKETS)
    mixed = codes * np.uint32(0x9E3779B1)
    for n in (2, 3):
        mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[n - 1 :]
        hashed = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        inside = doc[: len(hashed)] == doc[n - 1 :]
        counts += np.bincount(doc[: len(hashed)][inside] * BUCKETS + hashed[inside], minlength=len(counts))
    return counts.reshape(len(lines), BUCKETS)


def vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (0 for a text without any pair)."""
    found = np.log1p(grams(texts)) * weights
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _frequencies(batch: pa.RecordBatch) -> dict[str, object]:
    texts = batch["text"].to_pylist()
    n = sum((grams(texts[i : i + _ROWS]) > 0).sum(axis=0) for i in range(0, len(texts), _ROWS))
    return {"gram": np.arange(BUCKETS + 1), "n": np.append(n, len(texts))}


def _clusters(weights: np.ndarray, rows: pa.Table) -> pa.Table:
    """Spherical k-means of one language's texts, begun at texts far from each other."""
    points = vectors(rows["text"].to_pylist(), weights)
    centres = points[:1]
    while len(centres) < min(CENTROIDS, len(points)):
        centres = np.concatenate([centres, points[[np.argmin((points @ centres.T).max(axis=1))]]])
    for _ in range(10):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    least = float(np.quantile((points @ centres.T).max(axis=1), 0.01)) * 0.8
    return pa.table(
        {"lang": [rows["lang"][0].as_py()] * len(centres), "centre": list(centres.astype(np.float64)), "least": [least] * len(centres)},
        schema=pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float64())), ("least", pa.float64())]),
    )


def _nearest(weights: np.ndarray, langs: list[str], centres: np.ndarray, least: np.ndarray, batch: pa.RecordBatch) -> dict[str, object]:
    texts = batch["text"].to_pylist()
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for i in range(0, len(texts) if langs else 0, _ROWS):
        near = vectors(texts[i : i + _ROWS], weights) @ centres.T
        best[i : i + _ROWS], score[i : i + _ROWS] = near.argmax(axis=1), near.max(axis=1)
    known = [bool(langs) and any(map(str.isalpha, t)) for t in texts]
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": [langs[b] if k else UNKNOWN for b, k in zip(best.tolist(), known, strict=True)],
        "score": np.where(known, np.clip(score, 0, 1), 0.0),
        "accepted": [k and s >= least[b] for b, s, k in zip(best.tolist(), score.tolist(), known, strict=True)],
    }


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` of every row.

    The model learns from rows where ``learn_from`` holds and ``lang`` and
    ``text`` are given.  Texts that are null or have no letter are ``und`` with
    score 0, as are all if there is nothing to learn from.  Rows keep null and
    repeated ids as they are.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    labelled = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    counted = per_batch(labelled.select("text"), _frequencies, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    n = np.zeros(BUCKETS + 1)
    for gram, count in counted.collect():  # one row a bucket
        n[gram] = count
    weights = np.log((1 + n[-1]) / (1 + n[:-1])) + 1

    # First the best of each of many parts of a language, then of those: no task gets a whole language.
    chosen = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("order")).withColumn("part", F.pmod("order", F.lit(64)))
    for group in (("lang", "part"), ("lang",)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= SAMPLE)
    sample = labelled.join(chosen.select("doc_id"), "doc_id", "left_semi").select("lang", "text")
    schema = "lang string, centre array<double>, least double"
    found = sample.groupBy("lang").applyInArrow(lambda rows: _clusters(weights, rows), schema).orderBy("lang").collect()
    centres = np.array([r.centre for r in found], np.float32).reshape(-1, BUCKETS)
    work = partial(_nearest, weights, [r.lang for r in found], centres, np.array([r.least for r in found]))
    return per_batch(texts, work, "doc_id long, lang_pred string, score double, accepted boolean")
