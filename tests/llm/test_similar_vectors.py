"""Links and components of vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from shoplens.llm.similar_vectors import similar_vectors

ROWS = "vec_id long, embedding array<float>, label int, component_id string"


def all_pairs(rows, least):
    """(links, smallest reachable id) of each row, by comparing every pair."""
    n = len(rows)
    linked = np.zeros((n, n), bool)
    for i, (_, a, label, _) in enumerate(rows):
        for j, (_, b, other, _) in enumerate(rows):
            if i != j and label is not None and label == other and a and b and len(a) == len(b) and None not in a + b:
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any():
                    linked[i, j] = x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least
    smallest = np.array([r[0] for r in rows])
    for _ in range(n):
        smallest = np.array([min([smallest[i], *smallest[linked[i]]]) for i in range(n)])
    return sorted(zip([r[0] for r in rows], linked.sum(axis=1).tolist(), smallest.tolist(), strict=True))


def vectors():
    """Clusters of near copies, exact and scaled copies, lone vectors and unusable ones."""
    pick = np.random.default_rng(3)
    rows = []
    for cluster in range(12):
        centre = pick.standard_normal(16)
        for _ in range(1 + 5 * (cluster % 4)):
            rows.append((len(rows) + 5, (centre + 0.12 * pick.standard_normal(16)).tolist(), cluster % 3, "x"))
    for copied in rows[:6]:
        rows += [(len(rows) + 5, copied[1], copied[2], "x"), (len(rows) + 6, [2 * x for x in copied[1]], copied[2], None)]
    one = rows[8][1]
    odd = [None, [], [0.0] * 16, [float("nan"), *one[1:]], [float("inf"), *one[1:]], [None, *one[1:]], one[:8]]
    rows += [(len(rows) + 5 + i, v, rows[8][2], "x") for i, v in enumerate(odd)]
    return [*rows, (900, one, None, "x"), (901, one, None, "x"), (1, one, 77, "x")]


def result(frame):
    return sorted((r.vec_id, r.n_links, r.component_id) for r in frame.collect())


def test_same_as_all_pairs(spark):
    rows = vectors()
    expected = all_pairs(rows, 0.93)
    assert result(similar_vectors(spark.createDataFrame(rows, ROWS))) == expected
    assert max(e[1] for e in expected) > 10


def test_blocks_change_nothing(spark):
    rows = vectors()
    assert result(similar_vectors(spark.createDataFrame(rows, ROWS), block=3)) == all_pairs(rows, 0.93)


def test_one_table_of_many_bits_still_counts_every_link_of_a_component(spark):
    """Members that never met in a table are compared once they are in one component."""
    centre = np.random.default_rng(1).standard_normal(16)
    near = [(centre + 0.05 * np.random.default_rng(i).standard_normal(16)).tolist() for i in range(60)]
    rows = [(i, v, 1, None) for i, v in enumerate(near)]
    found = result(similar_vectors(spark.createDataFrame(rows, ROWS), bits=6, tables=4))
    whole = [r for r in found if r[2] == 0]
    assert len(whole) > 50
    assert all(n == len(whole) - 1 for _, n, _ in whole)


def test_empty_and_unnamed_rows(spark):
    assert result(similar_vectors(spark.createDataFrame([], ROWS))) == []
    rows = [(None, [1.0, 2.0], 1, None), (3, [1.0, 2.0], 1, None), (3, [1.0, 2.0], 1, None)]
    assert result(similar_vectors(spark.createDataFrame(rows, ROWS))) == [(3, 1, 3), (3, 1, 3)]
