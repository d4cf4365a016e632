"""Context-triggered piecewise hashes: fingerprints that stay alike when part of a text changes.

A hash rolls over the last ``SPAN`` bytes.  Where it hits a value that depends
on the block size, a piece ends, so boundaries move with the text around them.
Each piece gives one character of the signature.  A fingerprint holds the
signatures for the block size that suits the length and for twice that size,
so texts of up to twice the length still compare.  Signatures of short texts
have too few letters to tell texts apart, so a hash of the whole text follows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shoplens.llm.text import saved

SPAN = 7
PIECES = 64
#: Signatures must share this many characters in a row before their distance counts.
SHARED = 5
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_LEAST_BLOCK = 4
_ROW = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def fingerprint(data: bytes) -> str:
    """``block size:signature:signature at twice the size:hash``; equal bytes give equal fingerprints."""
    size = _LEAST_BLOCK
    while size * PIECES < len(data):
        size *= 2
    rolled = np.frombuffer(data, np.uint8).astype(np.uint32)
    total = rolled.copy()
    for back in range(1, min(SPAN, len(data))):
        total[back:] += rolled[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    total = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    total ^= total >> np.uint32(13)
    ends = np.flatnonzero((total & np.uint32(size - 1)) == 0) + 1
    wide = ends[(total[ends - 1] & np.uint32(2 * size - 1)) == 0]
    return f"{size}:{_signature(data, ends)}:{_signature(data, wide)}:{xxh32_intdigest(data):08x}"


def _signature(data: bytes, ends: np.ndarray) -> str:
    """One letter a piece; the last piece takes all that follows the most boundaries that a signature holds."""
    stops = [e for e in ends[: 2 * PIECES - 1].tolist() if e < len(data)] + [len(data)] * bool(data)
    return "".join([_LETTERS[xxh32_intdigest(data[a:b]) & 63] for a, b in zip([0, *stops], stops, strict=False)])


def _alike(a: str, b: str) -> float:
    """1 less the share of letters to insert or delete; 0 without a common stretch of ``SHARED`` letters."""
    if not any(a[i : i + SHARED] in b for i in range(len(a) - SHARED + 1)):
        return 0.0
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    # Bit i of ``row`` is 0 where the longest common subsequence grows at letter i of ``a``.
    row = full = (1 << len(a)) - 1
    for letter in b:
        match = row & where.get(letter, 0)
        row = (row + match | row - match) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """From 0 to 1, by the edit distance of signatures for the same block size; 0 if the sizes are too far apart."""
    if one == other:
        return 1.0
    size, narrow, wide, _ = one.split(":")
    other_size, other_narrow, other_wide, _ = other.split(":")
    if size == other_size:
        return max(_alike(narrow, other_narrow), _alike(wide, other_wide))
    if int(size) == 2 * int(other_size):
        return _alike(narrow, other_wide)
    if 2 * int(size) == int(other_size):
        return _alike(wide, other_narrow)
    return 0.0


def _compared(doc_id: int, text: str, own: str, following: str, next_own: str) -> tuple:
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[:half]).encode()
    changed = fingerprint(edited)
    sha = hashlib.sha256(edited).hexdigest()
    return doc_id, len(text), sha, own, changed, likeness(own, changed), likeness(own, next_own)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_NAMES = [c.split()[0] for c in _ROW.split(",")]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document but the task's last; its first and last document as rows with a text."""
    part, before = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            own = fingerprint(text.encode())
            if before is None:
                rows.append((doc_id, *[None] * 6, part, False, text))
            else:
                rows.append((*_compared(*before, text, own), None, None, None))
            before = doc_id, text, own
        if rows:
            yield _batch(rows, [*_NAMES, "part", "last", "text"], [*_KINDS, pa.int32(), pa.bool_(), pa.string()])
    if before:
        row = (before[0], *[None] * 6, part, True, before[1])
        yield _batch([row], [*_NAMES, "part", "last", "text"], [*_KINDS, pa.int32(), pa.bool_(), pa.string()])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = [
                _compared(r["doc_id"], r["text"], fingerprint(r["text"].encode()), r["following"], fingerprint(r["following"].encode()))
                for r in batch.to_pylist()
            ]
            yield _batch(rows, _NAMES, _KINDS)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """How well fingerprints hold up: each document against an edited self and against the next one by id.

    The edited text has the last half of the characters replaced by the first
    ones of the next document (after the last comes the first).  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness to the edited text (``near_edited``) and the next one (``near_next``).

    A null text counts as empty; two empty texts are alike.  Rows without a
    ``doc_id`` have no place in the order and are left out.  Rows that share
    one follow each other by text.

    Documents are sorted into ranges of ids.  Only the first and last document
    of each range meet those of other ranges, after a checkpoint.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = saved(ordered.mapInArrow(_neighbours, _ROW + ", part int, last boolean, text string"))
    first = rows.where("not last").select(
        "part", F.lead("part").over(Window.orderBy("part")).alias("next_part"), F.min("part").over(Window.partitionBy()).alias("start")
    )
    ends = rows.where("last").select("part", "doc_id", "text")
    ends = ends.join(first.select("part", F.coalesce("next_part", "start").alias("following_part")), "part")
    starts = rows.where("not last").select(F.col("part").alias("following_part"), F.col("text").alias("following"))
    edges = ends.join(starts, "following_part").select("doc_id", "text", "following").mapInArrow(_across, _ROW)
    return rows.where("part is null").select(_NAMES).union(edges)
