"""SimHash components against all pairs, and links against all bits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.components import components
from shoplens.llm.simhash import SEGMENTS, _tree, near_duplicates
from tests.llm.rows import documents, odd_texts, words


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_equal_all_pairs(spark):
    texts = odd_texts()
    for i in range(60):
        base = words(i % 6, 150).split()
        base[i * 7 % 150] = f"edit{i % 9}"
        texts.append(" ".join(base))
    bits = [plain_fingerprint(t) for t in texts]
    expected = plain_components(range(len(texts)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    docs = documents(spark, texts).withColumn("bits", F.lit("clash")).repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{bits[i]:016x}", expected[i]) for i in range(len(texts))}
    assert len(set(expected.values())) < len(set(bits))
    assert near_duplicates(docs.where("false")).count() == 0


def test_large_groups_of_fingerprints_keep_every_link():
    pick = np.random.default_rng(3)
    bits = np.unique(np.uint64(1) << pick.integers(0, 64, (400, 5), np.uint64).astype(np.uint64))
    bits = np.unique(np.bitwise_or.reduce(pick.choice(bits, (300, 4)), axis=1))
    joined = np.arange(len(bits))
    for _ in range(12):  # each link keeps its budgets from some segment on, so the trees of all starts hold them together
        for start in range(SEGMENTS):
            for members, r in _tree(bits, start, 3):
                own = np.r_[r, members]
                joined[own] = joined[own].min()
    groups = {frozenset(np.flatnonzero(joined == r).tolist()) for r in set(joined.tolist())}
    root = list(range(len(bits)))
    for _ in range(12):
        for a in range(len(bits)):
            for b in np.flatnonzero(np.bitwise_count(bits[a] ^ bits) <= 3).tolist():
                root[a] = root[b] = min(root[a], root[b])
    plain = {frozenset(i for i in range(len(bits)) if root[i] == r) for r in set(root)}
    assert groups == plain and len(plain) < len(bits)


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 6), (5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
