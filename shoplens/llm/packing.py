"""Packing texts into fixed-length training sequences as vectors, not only by length.

A sequence has room for a number of tokens, of segments and of tokens that
bear loss.  The next piece for a sequence is the one with the largest dot
product of its needs and the room left (both as shares of the limits) among
those that fit.  Once none fits, a piece is cut to fill the tokens left.

Every task packs its own documents while it reads them, holding ``POOL``
pieces at a time, so nothing is shuffled.  The tokens left over at a task's
end become sequences whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import utf8
from shoplens.llm.word_tokens import WordTokens

POOL = 1024
_COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "loss_tokens": pa.int64(), "ids": pa.binary(),
}


class Packer:
    """Places pieces ``(doc_id, start, ids, doc_tokens, prompt)`` and keeps the rows placed in ``rows``."""

    def __init__(self, tokens: int, segments: int, loss: int, first_id: int = 0):
        self.limits = np.array([tokens, segments, loss], np.float64)
        self.sequence = first_id
        self.needs = np.zeros((0, 3))
        self.pieces: list[tuple] = []
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    @staticmethod
    def need(piece: tuple) -> tuple[int, int, int]:
        _, start, ids, _, prompt = piece
        return len(ids), 1, max(0, start + len(ids) - max(start, prompt))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            doc_id, start, ids, doc_tokens, _ = piece
            self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, offset, self.need(piece)[2], ids.tobytes()))
            offset += len(ids)
        self.sequence += bool(pieces)

    def add(self, pieces: list[tuple]) -> None:
        self.pieces += pieces
        self.needs = np.concatenate([self.needs, np.array([self.need(p) for p in pieces], np.float64).reshape(-1, 3)])

    def fill(self) -> bool:
        """Fill one sequence from the pool and close it; False if the pool runs out first."""
        room = self.limits - np.sum([self.need(p) for p in self.open], axis=0) if self.open else self.limits.copy()
        free = np.ones(len(self.pieces), bool)
        shares = self.needs / self.limits**2
        taken = []
        while room[0] > 0 and room[1] > 0:
            fits = free & (self.needs <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, shares @ room, -1.0)))
                free[best] = False
                room -= self.needs[best]
                taken.append(self.pieces[best])
                continue
            # None fits whole: cut one to what is left of tokens and loss.
            rest = np.flatnonzero(free)
            if not len(rest):
                break
            best = int(rest[np.argmax(shares[rest] @ room)])
            doc_id, start, ids, doc_tokens, prompt = self.pieces[best]
            size = int(min(room[0], max(0, prompt - start) + room[2]))
            if size <= 0:
                break
            taken.append((doc_id, start, ids[:size], doc_tokens, prompt))
            self.pieces[best] = (doc_id, start + size, ids[size:], doc_tokens, prompt)
            self.needs[best] = self.need(self.pieces[best])
            room -= self.need(taken[-1])
        self.open += taken
        self.pieces = [p for p, f in zip(self.pieces, free.tolist(), strict=True) if f]
        self.needs = self.needs[free]
        if not self.pieces and room[0] > 0 and room[1] > 0 and room[2] > 0:
            return False
        self.close(self.open)
        self.open = []
        return True

    def finish(self) -> None:
        while self.fill():
            pass
        left, self.open = self.open, []
        total = sum(len(p[2]) for p in left)
        for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
            own = []
            while size:
                doc_id, start, ids, doc_tokens, prompt = left.pop(0)
                own.append((doc_id, start, ids[:size], doc_tokens, prompt))
                if len(ids) > size:
                    left.insert(0, (doc_id, start + size, ids[size:], doc_tokens, prompt))
                size -= len(own[-1][2])
            self.close(own)


def _pack(
    vocabulary: WordTokens, end_id: int, tokens: int, segments: int, loss: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = Packer(tokens, segments, loss, TaskContext.get().partitionId() << 33)

    def placed() -> pa.RecordBatch:
        columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * len(_COLUMNS)
        arrays = [pa.array(c, kind) for c, kind in zip(columns, _COLUMNS.values(), strict=True)]
        packer.rows = []
        return pa.RecordBatch.from_arrays(arrays, names=list(_COLUMNS))

    for batch in batches:
        for some in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
            ids, sizes = vocabulary.texts(some["text"])
            ends = sizes.cumsum()
            for doc_id, prompt, end, size in zip(
                some["doc_id"].to_pylist(), some["prompt"].to_pylist(), ends.tolist(), sizes.tolist(), strict=True
            ):
                own = np.append(ids[end - size : end], end_id).astype("<u4")
                packer.add([(doc_id, at, own[at : at + tokens], len(own), prompt) for at in range(0, len(own), tokens)])
                while len(packer.pieces) >= POOL:
                    packer.fill()
            yield placed()
    packer.finish()
    yield placed()


def pack(
    docs: DataFrame,
    vocabulary: WordTokens,
    end_id: int = 2,
    tokens: int = 4096,
    segments: int = 1024,
    loss: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """One row per piece of a document placed in a sequence.

    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (all ids of the document, ``end_id`` included),
    ``sequence_id``, ``offset`` (ids before it there), ``loss_tokens`` and
    ``ids`` (little-endian 32-bit).  ``prompt`` names a column with the number
    of leading ids that bear no loss; without it all bear loss.

    A null or empty text is its ``end_id`` alone.  Rows with a null or repeated
    ``doc_id`` are packed as they come.
    """
    no_loss = F.coalesce(F.col(prompt).cast("long"), F.lit(0)) if prompt else F.lit(0).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"), no_loss.alias("prompt"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long, ids binary"
    return texts.mapInArrow(partial(_pack, vocabulary, end_id, tokens, segments, loss or tokens), schema)
