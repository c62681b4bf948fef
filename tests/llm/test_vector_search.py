"""Best inner products against a comparison of all pairs."""

from __future__ import annotations

import math
import os

import numpy as np

from meteolake.llm.vector_search import best_of_segments, build_index, search_index, top_inner_products, usable_vectors

QUERIES = "vec_id % 5 = 0"


def by_brute_force(rows, every: int, k: int) -> list[tuple]:
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for query in (i for i in vectors if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items()
                        if i != query and len(v) == len(vectors[query]))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 75)]  # more copies than places
    rows += [(75, None), (76, []), (80, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (85, [float("nan")] * 6), (90, [0.0] * 6),
             (95, [float("inf")] + [1.0] * 5), (100, [1.0, -2.0]), (101, [-1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = sorted(tuple(r) for r in top_inner_products(df, QUERIES, k=4).collect())
    assert got == by_brute_force(rows, 5, 4)
    assert top_inner_products(df.limit(0), QUERIES).collect() == []
    assert sorted(tuple(r) for r in top_inner_products(df.union(df), QUERIES, k=4).collect()) == got


def test_many_shards_and_blocks_give_the_same(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = usable_vectors(df, 1024, "vec_id", "embedding")
    found = search_index(build_index(usable, shard_rows=40), usable.where(QUERIES), k=10, query_rows=20)
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, 5, 10)


def test_search_stops_early_and_stays_exact():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(3000, 32)) * 100).astype(np.int64)
    vectors[:40] = vectors[40] + rng.integers(-1, 2, size=(40, 32))
    impacts = np.frexp(np.abs(vectors).astype(float))[1]
    segments = [np.where(impacts == i, vectors, 0) for i in np.unique(impacts)[::-1]]

    class Unread(np.ndarray):
        """A segment that a search must not add to its scores."""

        @property
        def T(self):
            raise AssertionError("segment was read")

    segments[-1] = segments[-1].view(Unread)
    segments[-2] = segments[-2].view(Unread)
    at, ids, scores = best_of_segments(segments, np.arange(3000), vectors[:20], np.arange(20), 5)
    for query in range(20):
        exact = vectors @ vectors[query]
        exact[query] = -10**15
        order = np.lexsort((np.arange(3000), -exact))[:5]
        assert ids[at == query].tolist() == order.tolist()
        assert scores[at == query].tolist() == exact[order].tolist()


def test_embeddings_table(spark, sf_tiny):
    df = spark.read.parquet(os.path.join(sf_tiny, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = sorted(tuple(r) for r in top_inner_products(df, "vec_id % 100 = 0").collect())
    assert got == by_brute_force(rows, 100, 10)
