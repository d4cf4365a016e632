"""How the vocabulary of each source differs from that of its language and of other sources.

Two passes over the texts.  The first finds the terms that enough documents of
a language use.  They are dealt into shards, and each shard gets a minimal
perfect hash, which numbers its terms without gaps.  The second pass sends the
hashes to all tasks, looks every term up and counts it in a plain array per
group of language and source.  If all hashes together are larger than
``ROUND_BYTES``, the second pass runs once for every part of them that is not.

Shares are whole numbers in billionths, smoothed by two occurrences per term, and all arithmetic is
exact, so results don't depend on how Spark deals the work.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.perfect_hash import PerfectHash, term_hashes
from shoplens.llm.text import codes_after, per_batch, saved, utf8

#: ASCII letters in lower case and everything beyond ASCII make up terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Terms of a shard, about.
SHARD_TERMS = 8192
#: Most bytes of hashes, terms included, sent to all tasks at once, but for one shard that is larger alone.
ROUND_BYTES = 64 << 20
#: Cells of counts that a task holds before it passes them on.
_HELD_CELLS = 8_000_000
#: Documents whose terms the first pass looks at together.
_ROWS = 1024


def _used_terms(batch: pa.RecordBatch) -> dict[str, object]:
    """In how many documents of each language a term occurs."""
    doc, codes, known = codes_after(batch["text"], _TERM_BYTES)
    langs = batch["lang"].dictionary_encode()
    n = len(known) + 1
    once = np.unique(doc * n + codes)
    pairs, counts = np.unique(langs.indices.to_numpy()[once // n] * n + once % n, return_counts=True)
    return {"lang": langs.dictionary.take(pa.array(pairs // n)), "term": known.take(pa.array(pairs % n)), "docs": counts}


def _shard_hashes(shards: DataFrame) -> DataFrame:
    """One row per language and shard with its ``terms`` by place and its ``hash``."""

    def build(table: pa.Table) -> pa.Table:
        found = PerfectHash.of(table["term"].combine_chunks().cast(pa.large_string()))
        ends = {"terms": pa.array([found.terms.to_pylist()], pa.list_(pa.string())), "hash": [pickle.dumps(found)]}
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], **ends})

    return shards.groupBy("lang", "shard").applyInArrow(build, "lang string, shard int, terms array<string>, hash binary")


class _Counter:
    """Counts the terms of some shards by language and source; it is sent to tasks with the hashes in a broadcast."""

    def __init__(self, hashes, shards: int):
        self.hashes, self.shards = hashes, shards

    def places(self, lang: str, terms: pa.Array, hashed: np.ndarray, shard: np.ndarray, first: dict) -> np.ndarray:
        """A number for each term among those of its language in this round, or -1."""
        found = np.full(len(terms), -1)
        for own in np.unique(shard).tolist():
            if (lang, own) in first:
                some = np.flatnonzero(shard == own)
                place = self.hashes.value[lang, own].places(terms.take(pa.array(some)), hashed[some])
                found[some] = np.where(place >= 0, place + first[lang, own], -1)
        return found

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = {}, {}
        for (lang, shard), own in self.hashes.value.items():
            first[lang, shard] = size.get(lang, 0)
            size[lang] = first[lang, shard] + len(own.terms)
        counts: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            doc, codes, known = codes_after(batch["text"], _TERM_BYTES)
            hashed = term_hashes(known)
            shard = hashed.view(np.int64) % self.shards
            groups = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True))
            numbers = {group: i for i, group in enumerate(dict.fromkeys(groups))}
            group_of = np.array([numbers[g] for g in groups], np.int64)[doc]
            order = np.argsort(group_of, kind="stable")
            stops = np.bincount(group_of, minlength=len(numbers)).cumsum().tolist()
            places = {lang: self.places(lang, known, hashed, shard, first) for lang in {g[0] for g in numbers} & set(size)}
            for group, start, stop in zip(numbers, [0, *stops], stops, strict=False):
                if group[0] in places:
                    own = places[group[0]][codes[order[start:stop]]]
                    if group not in counts:
                        counts[group] = np.zeros(size[group[0]], np.int64)
                    counts[group] += np.bincount(own[own >= 0], minlength=size[group[0]])
            if sum(map(len, counts.values())) > _HELD_CELLS:
                yield from self.rows(counts, first)
                counts = {}
        yield from self.rows(counts, first)

    def rows(self, counts: dict[tuple[str, str], np.ndarray], first: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            shards = sorted((start, shard) for (of, shard), start in first.items() if of == lang)
            starts, names = (np.array(x, np.int64) for x in zip(*shards, strict=True))
            used = np.flatnonzero(own)
            at = np.searchsorted(starts, used, "right") - 1
            columns = [pa.array([x] * len(used), pa.string()) for x in (lang, source)]
            columns += [pa.array(names[at], pa.int32()), pa.array(used - starts[at], pa.int32()), pa.array(own[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "shard", "place", "n"])


def _rounds(hashes: DataFrame) -> Iterator[dict[tuple[str, int], PerfectHash]]:
    """All hashes in parts of at most ``ROUND_BYTES``; only names and sizes of shards are known to the driver at once."""
    keys, size = [], 0
    for row in [*hashes.select("lang", "shard", F.length("hash").alias("bytes")).orderBy("lang", "shard").collect(), None]:
        if keys and (row is None or size + row.bytes > ROUND_BYTES):
            first, last = (F.struct(F.lit(lang).alias("lang"), F.lit(shard).alias("shard")) for lang, shard in (keys[0], keys[-1]))
            part = hashes.where(F.struct("lang", "shard").between(first, last)).select("lang", "shard", "hash").collect()
            yield {(r.lang, r.shard): pickle.loads(r.hash) for r in part}
            keys, size = [], 0
        if row is not None:
            keys.append((row.lang, row.shard))
            size += row.bytes


def _differences(key: tuple, shares: pa.Table, groups: pa.Table) -> pa.Table:
    """For every two sources of a language, how much the shares of one shard's terms differ."""
    lang, terms = groups["lang"][0].as_py(), groups["terms"][0].as_py()
    sources = groups["source"].combine_chunks()
    grid = np.repeat(groups["unseen"].to_numpy()[:, None], terms, axis=1)
    grid[pc.index_in(shares["source"].combine_chunks(), sources).to_numpy(), shares["place"].to_numpy()] = shares["p"].to_numpy()
    rows = [((own - grid) ** 2 // (own + grid)).sum(axis=1) for own in grid]
    n = len(sources)
    each = pa.array(np.repeat(np.arange(n), n)), pa.array(np.tile(np.arange(n), n))
    names = {"lang": pa.array([lang] * n * n, pa.string()), "source": sources.take(each[0]), "item": sources.take(each[1])}
    return pa.table({**names, "value": np.concatenate(rows)})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    A language's terms are those in at least ``least_docs`` of its documents.
    A source's share of a term is ``p = 1 + floor(10**9 * (count + 2) / (N + 2 V))``
    with ``N`` occurrences of all ``V`` terms; ``(p - q)**2 / (p + q)``, rounded
    down, tells two shares apart.  In part ``pair``, ``item`` is each other
    source of the language and ``value`` the sum over all terms (0 without
    terms).  In part ``term``, ``item`` is a term that the source uses more than
    its language as a whole, and the ``top`` ones are kept.  Ranks go from
    high values to low ones, then by item.  A null text, language or source
    counts as empty; repeated rows count as often as they come.
    """
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select(utf8().alias("text"), *blank)
    used = per_batch(texts.select("text", "lang"), _used_terms, "lang string, term string, docs long", rows=_ROWS)
    kept = saved(used.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term"))
    shards = -(-kept.count() // SHARD_TERMS) or 1
    hashes = saved(_shard_hashes(kept.withColumn("shard", F.expr(f"cast(pmod(xxhash64(term), {shards}) as int)"))))

    spark = docs.sparkSession
    schema = "lang string, source string, shard int, place int, n long"
    counts = spark.createDataFrame([], schema)
    for part in _rounds(hashes):
        found = texts.mapInArrow(_Counter(spark.sparkContext.broadcast(part), shards), schema)
        counts = counts.union(found.groupBy("lang", "source", "shard", "place").agg(F.sum("n").alias("n")))
    counts = saved(counts)

    def share(n: str, of: str) -> str:
        return f"1 + (cast(1000000000 as decimal(38, 0)) * ({n} + 2)) div ({of} + 2 * v)"

    sizes = hashes.select("lang", "shard", F.size("terms").alias("terms"))
    langs = texts.select("lang").distinct().join(sizes.groupBy("lang").agg(F.sum("terms").alias("v")), "lang", "left")
    groups = texts.select("lang", "source").distinct().join(langs, "lang")
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = saved(groups.fillna(0, ["v", "total"]))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", F.expr(share("n", "total")))

    unseen = groups.where("v > 0").withColumn("unseen", F.expr(share("0", "total"))).join(sizes, "lang")
    by_shard = shares.select("lang", "shard", "source", "place", "p").groupBy("lang", "shard").cogroup(
        unseen.select("lang", "shard", "source", "unseen", "terms").groupBy("lang", "shard")
    )
    sums = by_shard.applyInArrow(_differences, "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    whole = counts.groupBy("lang", "shard", "place").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("v").alias("v")), "lang"
    )
    whole = whole.select("lang", "shard", "place", F.expr(share("n", "total")).alias("q"))
    names = hashes.select("lang", "shard", F.posexplode("terms").alias("place", "item"))
    more = shares.join(whole, ["lang", "shard", "place"]).where("p > q").join(names, ["lang", "shard", "place"])
    more = more.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    terms = more.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part(pairs, "pair").union(part(terms, "term"))
