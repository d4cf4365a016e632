"""Passages that repeat a short stretch of words over and over, in every text.

A run is a stretch of words that repeats its first ``period`` words at least
four times and is at least ``LEAST`` words long, as far as it goes both ways.
Runs come from logs, menus, boilerplate and text generators stuck in a loop.

They are found through a dictionary of basic factors: all stretches of 1, 2, 4,
8, ... words get a number each, equal stretches of one text the same.  Where a
stretch and its next occurrence fit into twice its length, their distance
proposes a period.  Inside a run every stretch of the least such length that is
no shorter than the period comes again exactly one period later, so places in a
row with the same distance are one run, and its ends are known without looking
at words again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import per_batch, utf8, word_codes

#: Fewest words of a run, and how often it must hold its period.
LEAST, REPEATS = 6, 4
RUN = "struct<start: long, length: long, period: long>"


def _equal_stretches(names: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, place, place of the next occurrence) of the stretches of 1, 2, 4, ... words that come again.

    ``names`` are equal for equal words of one text, and ``ends`` says where
    the text of each word ends.  A stretch that occurs once can't be part of a
    longer one that occurs twice, so it is left out from then on.
    """
    places, length = np.arange(len(names)), 1
    while len(places):
        order = np.argsort(names[places], kind="stable")
        ordered = places[order]
        again = names[ordered[1:]] == names[ordered[:-1]]
        yield length, ordered[:-1][again], ordered[1:][again]
        shared = np.r_[again, False] | np.r_[False, again]
        kept = np.full(len(names), -1)
        kept[ordered[shared]] = np.cumsum(np.r_[True, ~again])[shared]
        places = np.flatnonzero(kept >= 0)
        places = places[places + 2 * length <= ends[places]]
        places = places[kept[places + length] >= 0]
        pairs = kept[places] * (len(names) + 1) + kept[places + length]
        names = kept
        names[places] = pairs
        length *= 2


def _runs(names: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all runs by start, then period."""
    found = [np.zeros((0, 3), np.int64)]
    for length, places, following in _equal_stretches(names, ends):
        period = following - places
        near = (period <= length) & (2 * period > length)  # a shorter period was found with shorter stretches
        places, period = places[near], period[near]
        order = np.argsort(places)
        places, period = places[order], period[order]
        first = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(period) != 0)][: len(places)])
        last = np.r_[first[1:], len(places)][: len(first)] - 1
        size = places[last] - places[first] + period[first] + length
        long = size >= np.maximum(LEAST, REPEATS * period[first])
        found.append(np.stack([places[first], size, period[first]], axis=1)[long])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batch_runs(batch: pa.RecordBatch) -> dict[str, object]:
    texts = batch["text"]
    doc, codes, known = word_codes(texts)
    sizes = np.bincount(doc, minlength=len(texts))
    stops = sizes.cumsum()
    runs = _runs(doc * (len(known) + 1) + codes, stops[doc])
    of = doc[runs[:, 0]]
    in_text = runs - np.stack([(stops - sizes)[of], 0 * of, 0 * of], axis=1)

    lists, collapsed = [[] for _ in texts], [b" ".join(t.split()) for t in texts.to_pylist()]
    for row, (start, length, period) in zip(of.tolist(), in_text.tolist(), strict=True):
        lists[row].append({"start": start, "length": length, "period": period})
    for row in np.unique(of).tolist():
        keep = np.ones(sizes[row], bool)
        for run in lists[row]:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = collapsed[row].split(b" ")
        collapsed[row] = b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])
    return {"doc_id": batch["doc_id"], "n_words": sizes, "runs": lists, "collapsed": collapsed}


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed`` of every row.

    Runs are sorted by start, then period, and may overlap.  ``collapsed`` is
    the text, as UTF-8 with one space between words, without the words that
    a run holds after its first period.  A null text counts as empty: it has no
    words and no runs.  Rows are independent, so repeated rows and rows without
    a ``doc_id`` are returned like any other, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    schema = f"doc_id long, n_words long, runs array<{RUN}>, collapsed binary"
    return per_batch(texts, _batch_runs, schema, rows=1024)
