"""SimHash near-duplicates, found by the pigeonring principle.

Each text gets a 64-bit fingerprint of its word shingles.  Fingerprints link
when they differ in at most ``max_bits`` bits, and a component is everything
reachable over links.

A fingerprint is a ring of ``SEGMENTS`` segments.  If two differ in at most
``max_bits`` bits, then from some segment on, the differences summed over the
next 1, 2, 3, ... segments never exceed their share of ``max_bits``.  The
segments whose budget is zero must be equal, and of those whose budget is one,
at most one may differ; these make the key that candidates meet under.  Pairs
that meet must pass the budgets of the longer chains before all bits are
compared.

Only distinct fingerprints take part, so exact copies cost nothing.  Under one
key, links are followed from member to member, which gives a spanning tree of
the linked ones and never all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.components import components
from shoplens.llm.text import per_batch, saved, utf8

SEGMENTS = 8
_WIDTH = 64 // SEGMENTS
#: Groups up to this size are compared side by side, larger ones one by one; both by the same budgets.
_SMALL = 16
_SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """A bit is set if it is in over half the hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], "<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _SET_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int, batch: pa.RecordBatch) -> dict[str, object]:
    found = [fingerprint(t, shingle_words) for t in batch["text"].to_pylist()]
    return {"doc_id": batch["doc_id"], "bits": np.array(found, np.uint64).view(np.int64)}


def _budgets(max_bits: int) -> list[int]:
    return [max_bits * n // SEGMENTS for n in range(1, SEGMENTS + 1)]


def _keys(max_bits: int) -> Column:
    """The keys of ``bits``: by starting segment and the segment that may differ."""
    budgets = _budgets(max_bits)
    equal, loose = budgets.count(0), budgets.count(1)
    if not equal:
        raise ValueError(f"max_bits must be below {SEGMENTS}")
    keys = []
    for start in range(SEGMENTS):
        for free in range(equal, equal + max(loose, 1)):
            used = [(start + i) % SEGMENTS for i in range(equal + loose) if i != free or not loose]
            mask = sum(((1 << _WIDTH) - 1) << (_WIDTH * s) for s in used)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(start * SEGMENTS + free).alias("chain"), F.col("bits").bitwiseAND(F.lit(signed)).alias("key")))
    return F.array(*keys)


def _linked(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Whether each pair keeps the budgets of every chain from ``start`` on; the last one counts all bits."""
    differ = a ^ b
    turn = np.asarray(start, np.uint64) * np.uint64(_WIDTH)
    differ = (differ >> turn) | (differ << ((np.uint64(64) - turn) % np.uint64(64)))
    good = np.ones(differ.shape, bool)
    for n, budget in enumerate(_budgets(max_bits), 1):
        good &= np.bitwise_count(differ & np.uint64((1 << (_WIDTH * n)) - 1)) <= budget
    return good


def _tree(bits: np.ndarray, start: int, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """(members, root) of each group under one key that links within the chain budgets from ``start`` on hold together."""
    left = np.arange(len(bits))
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        members = []
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, 4_000_000 // len(left))
            for i in range(0, len(front), step):
                some = np.flatnonzero(~near)
                near[some] = _linked(bits[front[i : i + step], None], bits[left[some]], start, max_bits).any(0)
            front, left = left[near], left[~near]
            members.append(front)
        yield np.concatenate([*members, left[:0]]), root


def _links(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each key; rows come sorted by chain and key."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        chain, key, bits, node = rows
        bits, found = bits.view(np.uint64), []
        first = np.flatnonzero(np.r_[True, (chain[1:] != chain[:-1]) | (key[1:] != key[:-1])])
        size = np.diff(np.r_[first, len(key)])
        group = np.repeat(np.where(size <= _SMALL, np.arange(len(size)), -1 - np.arange(len(size))), size)
        for apart in range(1, min(_SMALL, int(size.max()))):
            i = np.flatnonzero((group[apart:] == group[:-apart]) & (group[apart:] >= 0))
            i = i[_linked(bits[i], bits[i + apart], chain[i] // SEGMENTS, max_bits)]
            found.append((node[i], node[i + apart]))
        for a, n in zip(first[size > _SMALL].tolist(), size[size > _SMALL].tolist(), strict=True):
            for members, root in _tree(bits[a : a + n], int(chain[a]) // SEGMENTS, max_bits):
                found.append((np.full(len(members), node[a + root]), node[a + members]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (node[:0], node[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.array([batch[c].to_numpy() for c in ("chain", "key", "bits", "node")], np.int64)
        held = np.concatenate([held, rows], axis=1)
        if held.shape[1]:
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1]))
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield links(held[:, :whole])
                held = held[:, whole:]
    if held.shape[1]:
        yield links(held)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links.

    A null or blank text has fingerprint zero and links like any other.  Rows
    without a ``doc_id`` are left out, as they can't be named.  Rows that share
    one are returned as often as they come.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    prints = saved(per_batch(texts, partial(_fingerprints, shingle_words), "doc_id long, bits long"))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    keyed = nodes.select(F.explode(_keys(max_bits)).alias("k"), "bits", "node").select("k.chain", "k.key", "bits", "node")
    links = (
        keyed.repartition("chain", "key")
        .sortWithinPartitions("chain", "key", "bits")
        .mapInArrow(partial(_links, max_bits), "a long, b long")
    )
    joined = components(links)
    of_print = nodes.join(joined, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
