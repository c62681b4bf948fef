"""Near-duplicate vectors by dual traversal of cover trees.

Vectors are dealt into fragments of bounded size around reference vectors, so that close vectors tend to share one.
Every fragment gets a cover tree: nested sets of nodes whose radii halve from level to level, each vector lying
within the radius of its node.  Two fragments, and then two trees level by level, are compared only where their
nodes are near enough, given how far their vectors really spread, for a pair to reach the threshold.  What is left
is compared vector by vector in double precision, so no pair is lost and none is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.components import connected_components
from meteolake.sources.store import stored

LEVEL_RADII = (0.5, 0.25, 0.125)  # fragments around reference vectors take the place of coarser levels
_SLACK = 1e-6  # rounding never prunes a pair
_SINGLE_SLACK = 1e-5  # the same for cosines in single precision
_MAX_CELLS = 1024


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cover_nodes(x: np.ndarray, radius: float, block: int = 256) -> np.ndarray:
    """For each unit vector the position of its node: one no farther than ``radius``; nodes are farther apart."""
    least = 1 - radius * radius / 2
    node_of = np.full(len(x), -1)
    nodes: list[int] = []
    for start in range(0, len(x), block):
        part = x[start:start + block]
        if nodes:
            near = part @ x[nodes].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(part)), best] >= least
            node_of[start:start + block][covered] = np.array(nodes)[best[covered]]
        within = part @ part.T >= least
        for i in np.flatnonzero(node_of[start:start + block] < 0):
            if node_of[start + i] < 0:
                nodes.append(start + i)
                free = within[i] & (node_of[start:start + block] < 0)
                free[i] = True
                node_of[start:start + block][free] = start + i
    return node_of


def cover_paths(x: np.ndarray) -> np.ndarray:
    """For each unit vector the positions of its nodes, one column for each level from the coarsest on."""
    members, node_of, path = np.arange(len(x)), np.arange(len(x)), []
    for radius in reversed(LEVEL_RADII):  # finest first; coarser nodes are chosen among the finer ones
        owner = members[cover_nodes(x[members], radius)]
        node_of = owner[np.searchsorted(members, node_of)]
        members = np.unique(owner)
        path.insert(0, node_of)
    return np.column_stack(path)


class CoverTree:
    """Nested nodes over unit vectors.

    ``nodes[k]`` are positions of vectors.  The children of node ``n`` are ``below[k][first[k][n]:][:size[k][n]]``,
    which index into ``nodes[k + 1]``; the last level of nodes is the vectors themselves.
    """

    def __init__(self, x: np.ndarray, paths: np.ndarray):
        self.x = x
        self.nodes, self.below, self.first, self.size, self.spread = [np.arange(len(x))], [], [], [], []
        for level in reversed(range(len(LEVEL_RADII))):
            nodes, parent = np.unique(paths[self.nodes[0], level], return_inverse=True)
            size = np.bincount(parent)
            # How far the vectors below a node really spread.
            node_of = np.searchsorted(nodes, paths[:, level])
            far = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", x, x[nodes[node_of]])))
            spread = np.zeros(len(nodes))
            np.maximum.at(spread, node_of, far)
            self.nodes.insert(0, nodes)
            self.below.insert(0, np.argsort(parent, kind="stable"))
            self.first.insert(0, np.cumsum(size) - size)
            self.size.insert(0, size)
            self.spread.insert(0, spread)


def near_roots(a: CoverTree, b: CoverTree, limit: float, block: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes that are near enough, given their spread, for vectors below them to be within ``limit``."""
    # Nodes of like spread share a block, so one bound on the cosine discards nearly all pairs of the block.
    order_a, order_b = np.argsort(a.spread[0]), np.argsort(b.spread[0])
    left, right = (t.x[t.nodes[0][o]].astype(np.float32) for t, o in ((a, order_a), (b, order_b)))
    for i in range(0, len(left), block):
        for j in range(0, len(right), 4 * block):
            rows, columns = order_a[i:i + block], order_b[j:j + 4 * block]
            cosine = (left[i:i + block] @ right[j:j + 4 * block].T).ravel()
            reach = min(2.0, limit + a.spread[0][rows[-1]] + b.spread[0][columns[-1]])
            found = np.flatnonzero(cosine >= 1 - reach ** 2 / 2 - _SINGLE_SLACK)
            p, q = rows[found // len(columns)], columns[found % len(columns)]
            own_reach = np.minimum(2.0, limit + a.spread[0][p] + b.spread[0][q])
            near = cosine[found] >= 1 - own_reach ** 2 / 2 - _SINGLE_SLACK
            yield p[near], q[near]


def child_pairs(a: CoverTree, b: CoverTree, level: int, i: np.ndarray, j: np.ndarray,
                most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs of a child of ``i`` with a child of ``j`` and their cosines, about ``most`` at a time."""
    n_left, n_right = a.size[level][i], b.size[level][j]
    counts = n_left * n_right
    x, y = a.x[a.nodes[level + 1]], b.x[b.nodes[level + 1]]
    for pair in np.flatnonzero(counts > most // 16):  # large nodes: one matrix product for each part
        left = a.below[level][a.first[level][i[pair]]:][:n_left[pair]]
        right = b.below[level][b.first[level][j[pair]]:][:n_right[pair]]
        step = max(1, most // len(right))
        for start in range(0, len(left), step):
            part = left[start:start + step]
            yield np.repeat(part, len(right)), np.tile(right, len(part)), (x[part] @ y[right].T).ravel()
    small = np.flatnonzero(counts <= most // 16)
    parts = np.cumsum(counts[small]) // most
    for pairs in np.split(small, np.flatnonzero(np.diff(parts)) + 1):
        pair = np.repeat(pairs, counts[pairs])
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(counts[pairs]) - counts[pairs], counts[pairs])
        left = a.below[level][a.first[level][i[pair]] + nth // n_right[pair]]
        right = b.below[level][b.first[level][j[pair]] + nth % n_right[pair]]
        yield left, right, np.einsum("ij,ij->i", x[left], y[right])


def close_pairs(a: CoverTree, b: CoverTree, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs of vectors whose cosine is at least ``min_cosine``."""
    limit = np.sqrt(2 - 2 * min_cosine) + _SLACK

    def descend(level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left, right, cosine in child_pairs(a, b, level, i, j):
            if level + 1 == len(LEVEL_RADII):
                close = cosine >= min_cosine
                yield left[close], right[close]
            else:
                reach = np.minimum(2, limit + a.spread[level + 1][left] + b.spread[level + 1][right])
                near = cosine >= 1 - reach ** 2 / 2 - _SLACK
                yield from descend(level + 1, left[near], right[near])

    for roots in near_roots(a, b, limit):
        yield from descend(0, *roots)


def _paths(rows: pa.Table) -> np.ndarray:
    """The stored tree of a fragment, whose rows may come in any order, as positions of nodes."""
    place = rows["place"].to_numpy()
    position = np.empty(len(place), np.int64)
    position[place] = np.arange(len(place))
    return position[rows["path"].combine_chunks().flatten().to_numpy().reshape(len(place), -1)]


def _fragment_links(first: pa.Table, second: pa.Table, min_cosine: float, same: bool) -> pa.Table:
    """For each linked vector: node, links (rows it is linked with) and root, a node that it is connected to."""
    ids = np.concatenate([first["node"].to_numpy(), second["node"].to_numpy()])
    copies = [t["copies"].to_numpy() for t in (first, second)]
    a, b = (CoverTree(_matrix(t["embedding"]), _paths(t)) for t in (first, second))
    shift = 0 if same else len(a.x)
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in close_pairs(a, b, min_cosine):
        if same:
            i, j = i[i != j], j[i != j]
        links += np.bincount(i, weights=copies[1][j], minlength=len(ids)).astype(np.int64)
        if not same:
            links += np.bincount(j + shift, weights=copies[0][i], minlength=len(ids)).astype(np.int64)
        label = _merge_labels(label, i, j + shift)
    linked = np.flatnonzero(links)
    return pa.table({"node": ids[linked], "links": links[linked], "root": ids[label[linked]]})


def _merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give all that the pairs (i, j) connect the same label; each round follows one pair for every i."""
    label = label.copy()
    while len(apart := np.flatnonzero(label[i] != label[j])):
        one = apart[np.unique(i[apart], return_index=True)[1]]
        for p, q in zip(i[one].tolist(), j[one].tolist()):
            while label[p] != p:
                p = label[p]
            while label[q] != q:
                q = label[q]
            label[max(p, q)] = min(p, q)
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", fragment_rows: int = 6000) -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other rows that it is linked with) and component_id (the smallest
    vec_id that can be reached over links, its own included).

    Vectors that are NULL, empty or zero, or that hold a NULL or a value that is not finite, link with nothing, nor do
    rows with a NULL id.  Vectors of different lengths do not link.  Equal vectors are compared once and counted as
    often as they occur.  Rows that share an id count as one node.  Other columns are ignored.
    """
    kind = vectors.schema[vector_col].dataType.simpleString()
    if kind != "array<float>":  # single precision stays as it is until it is compared, at half the size
        kind = "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(kind).alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda v: v != 0))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    nodes = stored(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-nodes")

    cells = _reference_vectors(nodes, fragment_rows)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy()
            cell = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                if size in cells:
                    own = np.flatnonzero(sizes == size)
                    cell[own] = (_matrix(column.take(pa.array(own))) @ cells[size].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes.astype(np.int64)), pa.array(cell)],
                                             ["embedding", "node", "copies", "size", "cell"])

    placed = stored(nodes.mapInArrow(nearest, f"embedding {kind}, node long, copies long, size long, cell long"),
                    "vector-cells")
    parts = placed.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / fragment_rows).alias("parts"))
    dealt = stored(placed.join(F.broadcast(parts), ["size", "cell"]).select(
        "embedding", "node", "copies", F.concat_ws("-", "size", "cell", F.pmod(F.xxhash64("node"), "parts")).alias(
            "fragment")), "vector-fragments")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        first, second = (rows.filter(pc.equal(rows["fragment"], k.as_py())) for k in key)
        return _fragment_links(first, second, min_cosine, key[0] == key[1])

    def plant(rows: pa.Table) -> pa.Table:
        paths = cover_paths(_matrix(rows["embedding"]))
        return rows.append_column("place", pa.array(np.arange(len(paths)))).append_column(
            "path", pa.array(list(paths), pa.list_(pa.int64())))

    planted = stored(dealt.groupBy("fragment").applyInArrow(
        plant, f"embedding {kind}, node long, copies long, fragment string, place long, path array<long>"),
        "vector-trees")
    partners = _near_fragments(dealt, min_cosine)
    found = stored(planted.join(partners, "fragment").groupBy("one", "other").applyInArrow(
        compare, "node long, links long, root long"), "vector-links")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("node", "root"))
    known = stored(nodes.select("embedding", "node", "copies").join(totals, "node", "left").join(parts, "node", "left")
                   .select(F.col("embedding").alias("same"), "node", "copies", "links", "component"), "vector-groups")
    return rows.join(known, rows["embedding"] == known["same"], "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id"))


def _reference_vectors(nodes: DataFrame, fragment_rows: int) -> dict[int, np.ndarray]:
    """For each vector length some vectors far from each other, about one per fragment and never over 1,024."""
    counts = {r["size"]: r["n"] for r in nodes.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    chosen = {}
    for size, n in counts.items():
        wanted = min(_MAX_CELLS, -(-n // fragment_rows))
        if wanted > 1:
            chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < min(1.0, 4 * wanted / n) * (1 << 30)
            sample = nodes.where((F.size("embedding") == size) & chance).select("embedding").toArrow()
            if len(sample):
                x = _matrix(sample["embedding"])
                picked, nearest = [0], x @ x[0]
                while len(picked) < min(wanted, len(x)):
                    picked.append(int(nearest.argmin()))
                    nearest = np.maximum(nearest, x @ x[picked[-1]])
                chosen[size] = x[picked]
    return chosen


def _near_fragments(dealt: DataFrame, min_cosine: float) -> DataFrame:
    """fragment, one, other: for each pair of fragments that may hold a link, a row for either fragment.

    Only the centre and the spread of each fragment, one row for thousands of vectors, take part.
    """
    def outline(key: tuple, rows: pa.Table) -> pa.Table:
        x = _matrix(rows["embedding"])
        centre = x.mean(axis=0)
        spread = float(np.linalg.norm(x - centre, axis=1).max())
        return pa.table({"fragment": [key[0].as_py()], "centre": [centre.tolist()], "spread": [spread]})

    outlines = stored(dealt.select("fragment", "embedding").groupBy("fragment").applyInArrow(
        outline, "fragment string, centre array<double>, spread double"), "fragment-outlines")
    table = outlines.toArrow().to_pydict()
    limit = float(np.sqrt(2 - 2 * min_cosine)) + _SLACK

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"fragment": [], "one": [], "other": []}
            for own in batch.to_pylist():
                for name, centre, spread in zip(table["fragment"], table["centre"], table["spread"]):
                    if name < own["fragment"] or len(centre) != len(own["centre"]):
                        continue
                    if np.linalg.norm(np.subtract(centre, own["centre"])) <= limit + spread + own["spread"]:
                        for member in {name, own["fragment"]}:
                            out["fragment"].append(member)
                            out["one"].append(own["fragment"])
                            out["other"].append(name)
            yield pa.RecordBatch.from_pydict(out, pa.schema([(c, pa.string()) for c in out]))

    return stored(outlines.mapInArrow(partners, "fragment string, one string, other string"), "fragment-pairs")
