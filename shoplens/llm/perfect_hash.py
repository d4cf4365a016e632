"""A minimal perfect hash of a set of terms that keeps the terms and checks them.

``n`` terms get the places 0 to ``n - 1`` without gaps.  A level is a row of
cells; terms that have a cell of it to themselves are placed there, the others
try the next level, where about half as many are left each time.  A term's place
is the number of taken cells before its own.  A term of another set may hit a
taken cell too, so the term stored for that place has the last word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SEED = 42
_LEVELS = 40


def term_hashes(terms: pa.Array) -> np.ndarray:
    """XXH64 of each term's UTF-8 bytes; Spark's ``xxhash64`` gives the same, as a signed number."""
    return np.array([xxh64_intdigest(t, SEED) for t in terms.cast(pa.large_binary()).to_pylist()], np.uint64)


def _cells(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A cell of a level for each hash, as if drawn anew for every level."""
    mixed = hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``levels`` hold the taken cells as packed bits; ``terms`` are in the order of their places."""

    levels: list[tuple[int, np.ndarray]]
    terms: pa.Array

    @classmethod
    def of(cls, terms: pa.Array) -> PerfectHash:
        """Built from distinct terms."""
        hashes, left = term_hashes(terms), np.arange(len(terms))
        levels, order = [], []
        while len(left) and len(levels) < _LEVELS:
            size = 2 * len(left)
            cells = _cells(hashes[left], len(levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            placed = left[alone[cells]]
            order.append(placed[np.argsort(cells[alone[cells]])])
            levels.append((size, np.packbits(alone)))
            left = left[~alone[cells]]
        # Terms of equal hashes never part; they come last and are looked up as they are.
        return cls(levels, terms.take(pa.array(np.concatenate([*order, left]).astype(np.int64))))

    def places(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The place of each term, or -1 if it isn't one of the set."""
        found, left, before = np.full(len(terms), -1), np.arange(len(terms)), 0
        for level, (size, packed) in enumerate(self.levels):
            taken = np.unpackbits(packed, count=size)
            cells = _cells(hashes[left], level, size)
            hit = taken[cells] == 1
            found[left[hit]] = before + np.cumsum(taken, dtype=np.int64)[cells[hit]] - 1
            before += int(taken.sum())
            left = left[~hit]
        if before < len(self.terms) and len(left):
            place = pc.index_in(terms.take(pa.array(left)), self.terms[before:]).fill_null(-1 - before)
            found[left] = place.to_numpy() + before
        some = np.flatnonzero(found >= 0)
        same = pc.equal(self.terms.take(pa.array(found[some])), terms.take(pa.array(some))).to_numpy(zero_copy_only=False)
        found[some[~same]] = -1
        return found
