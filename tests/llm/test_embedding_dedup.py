"""Linked vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from meteolake.llm.embedding_dedup import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, size string, cell string, copies string"


def by_hand(rows, limit):
    ids = [r[0] for r in rows]
    good = [n for n, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = np.zeros((len(rows), len(rows)), bool)
    for a in good:
        for b in good:
            if a != b and len(rows[a][1]) == len(rows[b][1]):
                x, y = (np.array(rows[n][1], np.float32).astype(float) for n in (a, b))
                near[a, b] = x @ y / np.sqrt((x @ x) * (y @ y)) >= limit
    label = list(ids)
    for _ in rows:
        label = [min([label[a], *(label[b] for b in np.flatnonzero(near[a]))]) for a in range(len(rows))]
    return sorted((i, int(n), c) for i, n, c in zip(ids, near.sum(axis=1), label))


def check(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, "n", "s", "c", "k") for r in rows], SCHEMA)
    found = similar_vectors(vectors, 0.95, **options).collect()
    assert sorted(map(tuple, found)) == by_hand(rows, 0.95)


def clustered(n, rng):
    centres = rng.normal(size=(12, 16))
    return (centres[rng.integers(0, 12, n)] + rng.normal(size=(n, 16)) * rng.choice([0.02, 0.2, 0.35], (n, 1))).tolist()


def test_links_match_all_pairs_in_many_fragments(spark):
    rows = list(enumerate(clustered(500, np.random.default_rng(1))))
    rows += [(1000 + n, rows[3][1]) for n in range(20)]
    check(spark, rows, fragment_rows=40)


def test_odd_vectors_link_with_nothing(spark):
    good = clustered(3, np.random.default_rng(2))
    rows = [(1, good[0]), (2, good[0]), (3, [x * 1e-3 for x in good[0]]), (4, None), (5, []), (6, [0.0] * 16),
            (7, [None, *good[0][1:]]), (8, [float("nan"), *good[0][1:]]), (9, [float("inf"), *good[0][1:]]),
            (10, [1.0, 0.0]), (11, [2.0, 0.0]), (12, [0.0] * 16), (13, None), (14, [-x for x in good[0]])]
    check(spark, rows)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
