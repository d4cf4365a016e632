"""Near-duplicate embeddings of the same label, by cosine.

Random hyperplanes give every vector a sign per plane; vectors at a small angle
agree on most signs.  Vectors meet in a table if they agree on all its
``bits``, and ``tables`` tables make up for the signs that differ.  Those that meet are compared by
exact cosine and the links found become connected components.  A component's
members are then all compared with each other, so that no link inside it is
missed, whatever tables it met in.

Equal vectors are one node, so exact copies cost nothing.  The vectors of a hot
bucket or component are dealt into blocks, and every pair of blocks is a group
of its own for Spark to place; no task holds more than two blocks, and linked
pairs are counted but never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.text import per_batch, saved

#: Of pairs at cosine 0.93, 99 % meet in one of these tables; at 0.97 all but one in ten thousand.
BITS, TABLES = 10, 16
#: Most vectors of a block.
BLOCK = 4096
_SEED = 20_11


def _sign_keys(bits: int, tables: int, batch: pa.RecordBatch) -> dict[str, object]:
    """For each vector a number per table, made of its sides of that table's hyperplanes."""
    sizes = pc.list_value_length(batch["vector"]).to_numpy()
    keys = np.zeros((batch.num_rows, tables), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        planes = np.random.default_rng(_SEED).standard_normal((size, tables * bits))
        signs = _unit(batch["vector"].take(pa.array(rows)), size) @ planes > 0
        keys[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
    return {"node": batch["node"], "keys": list(keys)}


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_blocks(rows: DataFrame, group: list[str], block: int) -> DataFrame:
    """``rows`` once for every pair of blocks of its group that it is in: ``bucket`` names the pair.

    ``side`` is 0 or 1 for the two blocks of a pair, and 2 if a block meets itself.

    Groups of one row are left out, as they have nothing to compare.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select(*group, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = rows.join(sizes, group).withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    bucket = F.concat_ws(":", *group, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(bucket.alias("bucket"), F.expr("case when own = other then 2 else cast(own > other as int) end").alias("side"), "node")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each bucket; they come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        names = batch["bucket"]
        cuts = np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1 if len(names) else []
        for start, stop in zip([0, *cuts], [*cuts, len(names)], strict=True):
            part = batch.slice(start, stop - start)
            if held and part.num_rows and held[0]["bucket"][0] != part["bucket"][0]:
                yield pa.Table.from_batches(held)
                held = []
            if part.num_rows:
                held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _tree(least: float, vectors: np.ndarray, group: pa.Table) -> dict[str, np.ndarray]:
    """Links that join everything in the group which links join, and no more of them than that takes."""
    node, left, found = group["node"].to_numpy(), np.arange(len(vectors)), []
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for some in np.array_split(front, -(-len(front) // 512)):
                rest = np.flatnonzero(~near)
                near[rest] = (vectors[left[rest]] @ vectors[some].T >= least).any(axis=1)
            front, left = left[near], left[~near]
            found.append(np.stack([np.full(len(front), node[root]), node[front]]))
    links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return {"a": links[0], "b": links[1]}


def _counts(least: float, vectors: np.ndarray, group: pa.Table) -> dict[str, np.ndarray]:
    """How many vectors each one links to in the other block, or in its own and with itself where a block meets itself."""
    side, copies = group["side"].to_numpy(), group["copies"].to_numpy()
    counts = np.zeros(len(vectors), np.int64)
    for here, there in ((0, 1), (1, 0), (2, 2)):
        others = np.flatnonzero(side == there)
        for some in np.array_split(np.flatnonzero(side == here), -(-len(vectors) // 512)):
            counts[some] = (vectors[some] @ vectors[others].T >= least) @ copies[others]
    return {"node": group["node"].to_numpy(), "n": counts}


def _compared(rows: DataFrame, nodes: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` applied to the vectors of every bucket."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            vectors = group["vector"].combine_chunks()
            columns = work(_unit(vectors, len(vectors[0])), group)
            yield pa.RecordBatch.from_arrays([pa.array(columns[n], pa.int64()) for n in names], names)

    full = rows.join(nodes.select("node", "copies", "vector"), "node").select("bucket", "side", "node", "copies", "vector")
    return full.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def similar_vectors(vectors: DataFrame, least: float = 0.93, bits: int = BITS, tables: int = TABLES, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id reachable) of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Rows link if their
    labels are equal and not null and their cosine is at least ``least``.  A
    vector that is null, empty or zero, or has a null or non-finite component,
    links with nothing, and neither do vectors of different sizes.  Rows
    without a ``vec_id`` are left out, as they can't be named; rows that share
    one are returned as often as they come.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), "label")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & fine)
    nodes = saved(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("node"), "*"
    ))

    keys = per_batch(nodes.select("node", "vector"), partial(_sign_keys, bits, tables), "node long, keys array<long>")
    met = nodes.select("node", F.col("label").cast("string").alias("label"), F.size("vector").alias("size")).join(keys, "node")
    met = met.select("node", "label", "size", F.posexplode("keys").alias("table", "key"))
    links = _compared(_in_blocks(met, ["label", "size", "table", "key"], block), nodes, partial(_tree, least), "a long, b long")
    joined = saved(components(links))

    members = joined.select("node", "component")
    counts = _compared(_in_blocks(members, ["component"], block), nodes, partial(_counts, least), "node long, n long")
    counts = counts.groupBy("node").agg(F.sum("n").alias("n"))
    members = members.join(nodes.select("node", "first"), "node")
    members = members.join(members.groupBy("component").agg(F.min("first").alias("component_id")), "component").join(counts, "node")
    found = nodes.join(members.select("node", "n", "component_id"), "node", "left").select(
        "label", "vector", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    linked = usable.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("label").isNotNull() & fine, F.lit(False)))
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
