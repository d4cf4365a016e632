"""Words of a text and their hashes, as the corpus operators use them inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

#: A word is a run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(name: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text.

    ``bytes.split()`` and ``bytes.lower()`` then work on ASCII white space and
    A-Z alone, which is what a word and its lower case mean here.
    """
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


_BLANKS = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_LOWER = _BLANKS.lower()


def word_codes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(document of each word, place of each word among the distinct ones, distinct words) of UTF-8 texts in a row."""
    return codes_after(texts, _LOWER if lower else _BLANKS)


def codes_after(texts: pa.Array | pa.ChunkedArray, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The same for whatever lies between spaces once ``table`` has replaced each byte."""
    found = pc.split_pattern(pa.array([t.translate(table) for t in texts.to_pylist()], pa.large_binary()).cast(pa.large_string()), " ")
    coded = found.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy())
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes]  # between two blanks lies an empty word
    return doc[real], codes[real], coded.dictionary


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    ends = sizes.cumsum()
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())]


def per_batch(
    frame: DataFrame, work: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str, rows: int | None = None
) -> DataFrame:
    """Apply ``work`` to each Arrow batch, in pieces of at most ``rows`` rows; it returns the columns of ``schema`` by name.

    Smaller pieces need less memory in ``work``, where a row's result doesn't depend on other rows.
    """
    arrow = _arrow_schema(frame, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows or batch.num_rows or 1):
                if (columns := work(batch.slice(start, rows))) is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow
                    )

    return frame.mapInArrow(run, schema)


def _arrow_schema(frame: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def saved(frame: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
