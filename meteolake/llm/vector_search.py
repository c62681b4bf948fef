"""Exact search for the vectors with the highest integer inner product.

Vectors become lists of postings (row, component, value), filed in segments by quantised impact: the number of binary
digits of the absolute value.  A search adds the segments to the scores of all vectors at once, highest impact first.
What the segments still to come can add to a score is bounded by the length of the query times the length of what is
left of the vector.  The search stops when these bounds prove that only a few vectors can be among the best, and
computes the scores of those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.sources.store import stored

_QUERY_CHUNK = 128
_POSSIBLE_PER_BEST = 8
_INDEX_COLUMNS = "n_dims int, shard long, impact int, ids array<long>, dims array<int>, amounts array<long>"


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component is NULL or not finite."""
    numbers = vector.cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


def usable_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and values of the vectors that take part; of rows that repeat an id, the greatest vector counts."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole_components(F.col(vector_col), scale).alias("values"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("values") > 0))
    return rows.groupBy("vec_id").agg(F.max("values").alias("values"))


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """File the components of vec_id and values in shards of about ``shard_rows`` vectors, one row per segment."""
    n_shards = -(-vectors.count() // shard_rows) or 1
    sharded = vectors.select(F.size("values").alias("n_dims"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).alias("shard"), "vec_id", "values")

    def file(shard: pa.Table) -> pa.Table:
        n_dims = shard["n_dims"][0].as_py()
        values = shard["values"].combine_chunks().flatten().to_numpy().reshape(-1, n_dims)
        ids = shard["vec_id"].to_numpy()
        impacts = np.frexp(np.abs(values).astype(np.float64))[1]
        segments = []
        for impact in np.unique(impacts)[::-1].tolist():
            rows, dims = np.nonzero(impacts == impact)
            segments.append({"n_dims": n_dims, "shard": shard["shard"][0].as_py(), "impact": impact,
                             "ids": ids[rows], "dims": dims, "amounts": values[rows, dims]})
        return pa.Table.from_pylist(segments, pa.schema([
            ("n_dims", pa.int32()), ("shard", pa.int64()), ("impact", pa.int32()), ("ids", pa.list_(pa.int64())),
            ("dims", pa.list_(pa.int32())), ("amounts", pa.list_(pa.int64()))]))

    return sharded.groupBy("n_dims", "shard").applyInArrow(file, _INDEX_COLUMNS)


def best_of_segments(segments: list[np.ndarray], ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of every query: position of the query, id and score.

    ``segments`` are matrices of the vectors with only the values of one impact, highest impact first; they add up to
    the vectors.  A query is not compared with the vector that has its id.
    """
    vectors = sum(segments)
    squares = np.array([np.square(s, dtype=np.float64).sum(axis=1) for s in segments])
    left = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])  # length of what each segment and those after it hold
    lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
    own = query_ids[:, None] == ids
    scores = np.zeros((len(queries), len(ids)))
    possible = ~own
    for n, segment in enumerate(segments[:-1]):
        scores += queries.astype(np.float64) @ segment.T.astype(np.float64)
        slack = lengths[:, None] * (left[n + 1] + 1e-9 * left[0])  # the second part covers rounding
        if len(ids) > k + 1:
            sure = np.where(own, -np.inf, scores - slack)
            kth = np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k]
            possible = ~own & (scores + slack >= kth[:, None])
        if possible.sum() <= _POSSIBLE_PER_BEST * k * len(queries):
            break
    found = []
    for position, query in enumerate(queries):
        rows = np.flatnonzero(possible[position])
        exact = vectors[rows] @ query
        best = np.lexsort((ids[rows], -exact))[:k]
        found.append((np.full(len(best), position), ids[rows][best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors of an index with the highest inner product for every query: query_id, rank, vec_id, score.

    ``queries`` has vec_id and values.  Queries are searched in blocks of about ``query_rows`` against one shard at a
    time; each gives up to ``k`` candidates a shard.  Equal scores are ranked by the smaller vec_id.
    """
    n_blocks = -(-queries.count() // query_rows) or 1
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    asked = queries.select(F.size("values").alias("asked_dims"), every(n_shards).alias("asked_shard"),
                           block.alias("asked_block"), "vec_id", "values")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by([("impact", "descending")])
            ids = np.unique(np.concatenate([s.values.to_numpy() for s in shard["ids"]]))
            segments = []
            for at, dims, amounts in zip(shard["ids"], shard["dims"], shard["amounts"]):
                segment = np.zeros((len(ids), shard["n_dims"][0].as_py()), dtype=np.int64)
                segment[np.searchsorted(ids, at.values.to_numpy()), dims.values.to_numpy()] = amounts.values.to_numpy()
                segments.append(segment)
            values = block["values"].combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
            query_ids = block["vec_id"].to_numpy()
            for start in range(0, len(values), _QUERY_CHUNK):
                some = query_ids[start:start + _QUERY_CHUNK]
                at, found, scores = best_of_segments(segments, ids, values[start:start + _QUERY_CHUNK], some, k)
                parts.append(pa.table({"query_id": some[at], "vec_id": found, "score": scores}))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.concat_tables([schema.empty_table(), *parts])

    candidates = (index.withColumn("block", every(n_blocks)).groupBy("n_dims", "shard", "block")
                  .cogroup(asked.groupBy("asked_dims", "asked_shard", "asked_block"))
                  .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def top_inner_products(vectors: DataFrame, is_query: Column | str, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For every vector that ``is_query`` picks by ``vec_id``, the ``k`` other vectors with the highest inner product.

    Every component x counts as floor(scale * x).  Returns query_id, rank (from 1), vec_id and score; fewer than ``k``
    rows where there are fewer other vectors.  Ties go to the smaller vec_id.

    Vectors that are NULL, empty, or hold a NULL or non-finite component take no part, nor do rows without an id.  Of
    rows that repeat an id the greatest vector counts.  Only vectors with equally many components are compared.
    Scores must fit in a long.  An empty table gives an empty result; other columns are ignored.
    """
    usable = stored(usable_vectors(vectors, scale, id_col, vector_col), "whole-vectors")
    index = stored(build_index(usable), "impact-index")
    return search_index(index, usable.where(is_query), k)
