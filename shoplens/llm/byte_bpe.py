"""Byte-level BPE over a whole corpus, encoding every distinct word once.

1. Texts are cut before every space that a visible character follows; no
   token spans such a place, so the pieces encode independently.  A task
   handles its rows in blocks.  Each block deals its distinct words into
   buckets by hash and sends each bucket as one compressed, sorted list.
2. All blocks' lists of a bucket meet, and each distinct word is encoded once.
3. The ids go back to the blocks, where they meet the documents as lists of
   places and are put together in order.

A word adds one entry per block however often it occurs, so common words can't
fill a task, and the documents cross the network as compressed places instead
of text.

The documents are read twice and must come in the same order both times, as
they do from files, a checkpoint or a written table.  A block's key holds a
hash of its words, so the job stops rather than mix up words if they don't.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.text import gathered, per_batch, utf8

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A NUL, or a space that another white space or the end follows: such texts are cut one by one.
_UNEVEN = r"\x00| (?:$|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])"
#: Stands between words in a list: half a surrogate pair, which no valid text has.
_BETWEEN = "\ud800"
_STRETCH = 200_000


class Ranks:
    """A vocabulary: token bytes by rank, read from a rank file.  It travels to tasks as the file's bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.lines = zlib.compress(file.read())

    def __getstate__(self) -> dict[str, bytes]:
        return {"lines": self.lines}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        pairs = (line.split() for line in zlib.decompress(self.lines).splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in pairs}

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(all tokens' bytes in a row, where each id's begin, how many it has)."""
        sizes = np.zeros(max(self.ids.values()) + 1, np.int64)
        for token, rank in self.ids.items():
            sizes[rank] = len(token)
        starts = sizes.cumsum() - sizes
        joined = b"".join(sorted(self.ids, key=self.ids.__getitem__))
        return np.frombuffer(joined, np.uint8), starts, sizes

    @cached_property
    def encode(self):
        coding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ids, special_tokens={})
        return coding.encode_ordinary


def cut(text: str) -> list[str]:
    """The text in pieces, cut before each space that a visible character follows."""
    return [p for p in re.split(r"(?= \S)", text) if p]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(number of words by text, place of each word among the distinct ones, distinct words).

    A word is written without the space before it, or else as it is, after a NUL.
    """
    odd = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
    plain = pc.binary_join_element_wise("\0", pc.if_else(pa.array(odd), "", texts), "")
    found = pc.split_pattern(plain, " ")
    words, sizes = found.flatten(), pc.list_value_length(found).to_numpy().astype(np.int64)
    if odd.any():
        own = [["\0" + p for p in cut(t)] for t in texts.filter(pa.array(odd)).to_pylist()]
        starts = sizes.cumsum() - sizes
        sizes[odd] = [len(x) for x in own]
        starts[odd] = len(words) + np.r_[0, sizes[odd].cumsum()[:-1]]
        words = pa.concat_arrays([words, pa.array([p for x in own for p in x], words.type)])
        words = words.take(pa.array(gathered(np.arange(len(words)), starts, sizes)))
    coded = words.dictionary_encode()
    return sizes, coded.indices.to_numpy(), coded.dictionary


class _Block:
    """Some documents as places in the list of their distinct words, which is sorted by bucket and word."""

    def __init__(self, number: int, buckets: int, docs: pa.RecordBatch):
        self.doc_ids = docs["doc_id"]
        self.sizes, codes, words = _words(docs["text"].cast(pa.string()))
        bucket = np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words)) % np.uint64(buckets)
        order = pc.sort_indices(pa.table({"b": bucket, "w": words}), [("b", "ascending"), ("w", "ascending")]).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.places, self.words, self.bucket = place[codes], words.take(pa.array(order)), bucket[order]
        name = f"{TaskContext.get().partitionId()} {number} {len(codes)}"
        self.key = xxh64_intdigest(name + "".join(self.words.to_pylist())) >> 1


def _blocks(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[_Block]:
    number = 0
    for batch in batches:
        start = 0
        ends = pc.binary_length(batch["text"]).to_numpy().cumsum()
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)))
            yield _Block(number, buckets, batch.slice(start, stop - start))
            start, number = stop, number + 1


def _squeezed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _expanded(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _planes(values: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; bytes of one weight stand together, as the high ones hardly vary."""
    return _squeezed(np.ascontiguousarray(values.astype(np.int32).view(np.uint8).reshape(-1, 4).T).tobytes())


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_expanded(planes), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _distinct(size: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, size, buckets):
        bucket, first = np.unique(block.bucket, return_index=True)
        lists = np.split(np.array(block.words.to_pylist(), object), first[1:])
        listed = [_squeezed(_BETWEEN.join(x).encode(errors="surrogatepass")) for x in lists]
        columns = [pa.array([block.key] * len(bucket), pa.int64()), pa.array(bucket.astype(np.int32)), pa.array(listed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "words"])


def _placed(size: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, size, buckets):
        columns = [
            pa.array([block.key], pa.int64()),
            pa.array([block.doc_ids.to_pylist()], pa.list_(pa.int64())),
            pa.array([_planes(block.sizes)], pa.binary()),
            pa.array([_planes(block.places)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "sizes", "places"])


def _encoded(ranks: Ranks, bucket: pa.Table) -> pa.Table:
    """The ids of each block's words of one bucket, encoding each distinct word once."""
    lists = [_expanded(x).decode(errors="surrogatepass").split(_BETWEEN) for x in bucket["words"].to_pylist()]
    ids = {w: ranks.encode(w[1:] if w[:1] == "\0" else " " + w) for w in set().union(*lists)}
    own = [[ids[w] for w in x] for x in lists]
    columns = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "counts": pa.array([_planes(np.array([len(i) for i in x])) for x in own], pa.binary()),
        "ids": pa.array([_planes(np.fromiter(chain.from_iterable(x), np.int32)) for x in own], pa.binary()),
    }
    return pa.table(columns)


def _together(documents: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of every document of a block, from its places and the ids of the block's words."""
    none = np.zeros(0, np.int32)
    rows = sorted(words.to_pylist(), key=lambda r: r["bucket"])
    known = np.concatenate([none, *(_numbers(r["ids"]) for r in rows)])
    count = np.concatenate([none, *(_numbers(r["counts"]) for r in rows)]).astype(np.int64)
    start = count.cumsum() - count
    out = [pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})]
    for row in documents.to_pylist():
        places, sizes = _numbers(row["places"]), _numbers(row["sizes"]).astype(np.int64)
        if len(places) and places.max() >= len(count):
            raise RuntimeError("the documents came in another order when read again; write them to a table first")
        # A stretch at a time: the places of all ids take several times the memory of the ids.
        stretches = [places[i : i + _STRETCH] for i in range(0, len(places), _STRETCH)]
        ids = np.concatenate([none, *(gathered(known, start[p], count[p]) for p in stretches)])
        offsets = np.r_[0, count[places].cumsum()][np.r_[0, sizes.cumsum()]].astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
        out.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": lists}))
    return pa.concat_tables(out)


def encode(docs: DataFrame, ranks: Ranks, block_bytes: int = 8_000_000, buckets: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole text.

    ``buckets`` is the number of groups that the corpus's distinct words are
    dealt into, four to a shuffle partition if not given; each must fit a task.

    A null text has no ids, as has an empty one.  Rows keep null and repeated
    ids as they are; other columns are left out.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"))
    words = texts.mapInArrow(partial(_distinct, block_bytes, buckets), "block long, bucket int, words binary")
    ids = words.groupBy("bucket").applyInArrow(lambda rows: _encoded(ranks, rows), "block long, bucket int, counts binary, ids binary")
    documents = texts.mapInArrow(
        partial(_placed, block_bytes, buckets), "block long, doc_ids array<long>, sizes binary, places binary"
    )
    return documents.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(_together, "doc_id long, ids array<int>")


def _bytes_of(ranks: Ranks, batch: pa.RecordBatch) -> dict[str, object]:
    joined, starts, sizes = ranks.table
    known = (x.values.to_numpy() if x.is_valid else None for x in batch["ids"])
    decoded = [None if ids is None else gathered(joined, starts[ids], sizes[ids]).tobytes() for ids in known]
    return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for; null ids give null."""
    return per_batch(encoded.select("doc_id", "ids"), partial(_bytes_of, ranks), "doc_id long, ids array<int>, decoded binary")
