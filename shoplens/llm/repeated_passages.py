"""Removing passages that already occurred earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  A word goes if a
window covers it whose words also start earlier: in a document with a smaller
id, or earlier in the same document.

How it works, without ever holding more than one block of documents in a task:

1. Each window names one phrase of ``PHRASE`` words by content alone (the one
   with the smallest hash), so equal windows name equal phrases.  Phrases are
   counted over the corpus with map-side sums.  A phrase named once cannot lie
   in a repeated window; these single phrases go to the block of documents
   they come from.
2. Each block compiles an Aho-Corasick automaton of its other phrases, the
   confirmed recurring ones, and streams its documents through it.  Only the
   windows around an occurrence can be repeats.
3. For each such window, the smallest document id that has it is its owner.
   Owners go back to their blocks, where the windows that a document does not
   own, or has had before, are cut.

Every exchange is keyed by a hash with map-side aggregation or by the block,
so a passage that a third of all documents share adds one row per task.
"""

from __future__ import annotations

import re
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from shoplens.llm.text import per_batch, utf8, word_codes

WINDOW = 20
PHRASE = 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SINGLE, _OWNED = 0, 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[i : i + n]
    return _mixed(total)


def _slid(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best value among each ``width`` neighbours, by the first of them."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = best(values[:-step], values[step:]) if len(values) > step else values[:0]
        span += step
    return values


class _Texts:
    """The words of several documents in a row, with what is computed from them."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.doc, codes, known = word_codes(texts)
        self.words = known.take(pa.array(codes))
        self.hashes = np.fromiter(map(xxh64_intdigest, known.to_pylist()), np.uint64, len(known))[codes]
        self.sizes = np.bincount(self.doc, minlength=len(texts))
        n = max(0, len(self.hashes) - WINDOW + 1)
        #: Whether the window that starts here lies in one document.
        self.whole = self.doc[:n] == self.doc[WINDOW - 1 :] if n else np.zeros(0, bool)
        self.phrases = _runs(self.hashes, PHRASE)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each document's words that are kept, joined by one space."""
        ends = np.r_[0, np.bincount(self.doc[kept], minlength=len(self.sizes)).cumsum()]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.words.filter(pa.array(kept))), pa.scalar(" ", pa.large_string()))

    def named(self) -> np.ndarray:
        """The places of the phrases that windows name."""
        width = WINDOW - PHRASE + 1
        if not self.whole.any():
            return np.zeros(0, np.int64)
        least = np.where(self.whole, _slid(self.phrases, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        return np.flatnonzero(_slid(np.concatenate([edge, least, edge]), width, np.maximum) == self.phrases)

    def suspects(self, single: np.ndarray) -> np.ndarray:
        """The windows around any occurrence of a recurring phrase; ``single`` are those that don't recur."""
        places = self.named()
        places = places[~np.isin(self.phrases[places], single)]
        if not len(places):
            return places
        # Four hexadecimal digits a word: a small alphabet keeps the automaton's nodes small, and
        # windows that only chance brings here are told apart later.
        line = (self.hashes >> np.uint64(48)).astype(">u2").tobytes().hex()
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for p in places[np.unique(self.phrases[places], return_index=True)[1]].tolist():
            automaton.add_word(line[4 * p : 4 * (p + PHRASE)])
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(line)), np.int64) + 1
        found = np.zeros(len(self.hashes) + 1, np.int64)
        found[ends[ends % 4 == 0] // 4 - PHRASE + 1] = 1
        before = found.cumsum()  # occurrences that start before a place
        n = len(self.whole)
        return np.flatnonzero(self.whole & (before[WINDOW - PHRASE + 1 :][:n] > before[:n]))


def _count_phrases(batch: pa.RecordBatch) -> dict[str, object]:
    texts = _Texts(batch["text"])
    places = texts.named()
    phrase, first, n = np.unique(texts.phrases[places], return_index=True, return_counts=True)
    return {
        "phrase": phrase.view(np.int64),
        "block": batch["block"].to_numpy()[texts.doc[places[first]]],
        "n": n,
    }


def _values(notes: pa.Table, kind: int) -> np.ndarray:
    return notes["value"].to_numpy()[notes["kind"].to_numpy() == kind].view(np.uint64)


def _owned_by(window: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """One number for a window and its owner."""
    return _mixed(window + _mixed(doc_id.view(np.uint64) * _BASE))


def _suspect_windows(docs: pa.Table, notes: pa.Table) -> pa.Table:
    texts = _Texts(docs["text"])
    at = texts.suspects(_values(notes, _SINGLE))
    window = _runs(texts.hashes, WINDOW)[at]
    return pa.table({"window": window.view(np.int64), "doc_id": docs["doc_id"].to_numpy()[texts.doc[at]]})


def _kept_layout(text: bytes, gone: np.ndarray) -> bytes:
    """The text without the words marked, each with the white space before it."""
    out, end = [], 0
    for (a, b), cut in zip((m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)), gone.tolist(), strict=True):
        if not cut:
            out.append(text[end:b])
        end = b
    return b"".join([*out, text[end:]]).lstrip()


def _without_repeats(layout: bool, docs: pa.Table, notes: pa.Table) -> pa.Table:
    texts = _Texts(docs["text"])
    at = texts.suspects(_values(notes, _SINGLE))
    gone = np.zeros(len(texts.hashes), bool)
    if len(at):
        window, doc = _runs(texts.hashes, WINDOW)[at], texts.doc[at]
        order = np.lexsort((at, window, doc))
        again = np.zeros(len(at), bool)
        again[order[1:]] = (window[order[1:]] == window[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
        owned = np.isin(_owned_by(window, docs["doc_id"].to_numpy()[doc]), _values(notes, _OWNED))
        cut = at[again | ~owned]
        change = np.zeros(len(gone) + 1, np.int64)
        np.add.at(change, cut, 1)
        np.add.at(change, cut + WINDOW, -1)
        gone = change[:-1].cumsum() > 0
    removed = np.bincount(texts.doc[gone], minlength=len(texts.sizes))
    if layout:
        cuts = np.split(gone, texts.sizes.cumsum()[:-1])
        raw = docs["text"].to_pylist()
        kept = pa.array([_kept_layout(t, c) if n else t for t, c, n in zip(raw, cuts, removed.tolist(), strict=True)], pa.binary())
    else:
        kept = texts.joined(~gone)
    return pa.table({"row": docs["row"], "n_words": texts.sizes, "n_removed": removed, "kept_text": kept.cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, layout: bool = False, blocks: int | None = None) -> DataFrame:
    """Each row's columns but ``text``, with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the words left joined by one space, or with ``layout`` the
    text's own white space.  ``blocks`` is the number of groups that documents
    are handled in, four to a shuffle partition if not given; each must fit one
    task.

    A null text has no words.  Rows without a ``doc_id`` lose nothing and take
    nothing from others.  Rows that share a ``doc_id`` count as one document
    seen twice: neither takes words from the other.  Columns of the input that
    are named like a result give way to it.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "kept_text")]
    row_type = StructType([StructField(c, docs.schema[c].dataType) for c in names])
    whole = F.struct(*[F.col(f"`{c}`") for c in names]).cast(row_type)
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks)).cast("int")
    named = docs.where("doc_id is not null")
    texts = named.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"), whole.alias("row"))

    phrases = per_batch(
        named.select(block.alias("block"), utf8().alias("text")),
        _count_phrases,
        "phrase long, block int, n long",
    )
    single = phrases.groupBy("phrase").agg(F.sum("n").alias("n"), F.min("block").alias("block")).where("n = 1")
    single = single.select("block", F.lit(_SINGLE).alias("kind"), F.col("phrase").alias("value"))

    grouped = texts.groupBy("block")
    windows = grouped.cogroup(single.groupBy("block")).applyInArrow(_suspect_windows, "window long, doc_id long")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    owned = per_batch(
        owners.select("window", "doc_id", block.alias("block")),
        lambda b: {
            "block": b["block"],
            "kind": np.full(b.num_rows, _OWNED, np.int32),
            "value": _owned_by(b["window"].to_numpy().view(np.uint64), b["doc_id"].to_numpy()).view(np.int64),
        },
        "block int, kind int, value long",
    )
    result = StructType([StructField("row", row_type)])
    result = result.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    cleaned = grouped.cogroup(single.union(owned).groupBy("block")).applyInArrow(partial(_without_repeats, layout), result)
    unnamed = docs.where("doc_id is null").select(
        whole.alias("row"),
        F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"([^\x20\x09-\x0D]+)"))).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"),
        F.coalesce("text", F.lit("")).alias("kept_text"),
    )
    return cleaned.union(unnamed).select("row.*", "n_words", "n_removed", "kept_text")
