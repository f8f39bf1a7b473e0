"""Approximate nearest neighbours with one small-world graph per shard.

``build_index`` spreads the vectors evenly over shards and builds one
hierarchical navigable small-world graph in each.  The index is a plain
table: one row per graph node with its vector and its neighbour lists, laid
out flat (``width`` slots for every layer, -1 where a slot is free).
``search`` loads each shard once, walks its graph for the queries in blocks and
merges the shards' results.

Vectors that are null, of another length than the most common one, zero, or
that hold null or non-finite components take no part, neither as queries nor
as candidates.  Rows with equal vectors share a node; a node keeps the ids
that can appear in an answer of ``max_k`` rows, which are the smallest ones.
Repeated query rows ask once; of several vectors under one id the smallest asks.
An empty table gives an empty index and no answers.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takedown.session import staged

INDEX_SCHEMA = "shard int, node int, ids array<long>, vector array<double>, links array<int>"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


class Graph(NamedTuple):
    """One shard: ``links[layer, node]`` lists the node's neighbours."""

    vectors: np.ndarray
    links: np.ndarray


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared, as doubles."""
    v = F.col("vector")
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (size[0].n if size else 0))


def _distances(vectors: np.ndarray, points: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances from each point to the nodes in its row of ``at``."""
    diff = vectors[at] - points[:, None, :]
    return np.einsum("qnd,qnd->qn", diff, diff)


def walk(vectors: np.ndarray, links: np.ndarray, points: np.ndarray, start: np.ndarray, ef: int, step: int = 4):
    """Best-first search of one layer for all points at once.

    Returns the ``ef`` nearest nodes found per point and their squared
    distances, nearest first; free places hold -1 and infinity.
    """
    n, rows = len(points), np.arange(len(points))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # -1, a free slot, counts as seen
    ids = np.full((n, ef), -1)
    dist = np.full((n, ef), np.inf, vectors.dtype)
    ids[:, : start.shape[1]] = start
    dist[:, : start.shape[1]] = np.where(start < 0, np.inf, _distances(vectors, points, start))
    seen[rows, start] = True
    done = ids < 0
    active = np.arange(n)
    while len(active):
        open_dist = np.where(done[active], np.inf, dist[active])
        pick = np.argsort(open_dist, axis=1, kind="stable")[:, :step]
        at = active[:, None]
        fresh = np.isfinite(np.take_along_axis(open_dist, pick, 1))
        done[at, pick] = True
        near = np.where(fresh[:, :, None], links[ids[at, pick]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        found = np.where(near < 0, np.inf, _distances(vectors, points[active], near))
        all_ids = np.concatenate([ids[active], near], 1)
        all_dist = np.concatenate([dist[active], found], 1).astype(vectors.dtype)
        all_done = np.concatenate([done[active], near < 0], 1)
        order = np.argsort(all_dist, axis=1, kind="stable")[:, :ef]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        dist[active] = np.take_along_axis(all_dist, order, 1)
        done[active] = np.take_along_axis(all_done, order, 1) | ~np.isfinite(dist[active])
        active = active[~done[active].all(1)]
    return ids, dist


def _select(vectors: np.ndarray, near: np.ndarray, dist: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` neighbours per row in different directions.

    A candidate is taken if it is nearer to the point than to every
    neighbour taken before; free places are then filled with the nearest
    candidates left out, so that close groups stay connected.
    """
    n, m = near.shape
    taken = np.zeros((n, m), bool)
    found = vectors[near]
    norm = np.einsum("nmd,nmd->nm", found, found)
    between = norm[:, :, None] + norm[:, None, :] - 2 * found @ found.transpose(0, 2, 1)
    for j in range(m):
        blocked = (taken[:, :j] & (between[:, j, :j] < dist[:, j : j + 1])).any(1)
        taken[:, j] = ~blocked & (near[:, j] >= 0) & np.isfinite(dist[:, j]) & (taken[:, :j].sum(1) < width)
    rank = np.where(near < 0, 2 * m, np.where(taken, 0, m)) + np.arange(m)
    order = np.argsort(rank, axis=1)[:, :width]
    out = np.take_along_axis(near, order, 1)
    return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, width: int, ef: int, seed: int = 0) -> Graph:
    """Insert the vectors in batches that grow with the graph.

    Each batch searches the graph as it stands and is also compared within
    itself, so members of one batch can become neighbours.
    """
    vectors = np.ascontiguousarray(vectors, np.float32)
    n = len(vectors)
    level = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(width)).astype(int), 3)
    level[0] = level.max()  # node 0 is the entry to every layer
    links = np.full((level.max() + 1, n, width), -1, np.int32)
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + max(32, min(done, 1024))))
        start = np.zeros((len(batch), 1), int)
        for layer in range(len(links) - 1, -1, -1):
            start, dist = walk(vectors, links[layer], vectors[batch], start, ef if layer == 0 else 8)
            here = np.flatnonzero(level[batch] >= layer)
            if len(here):
                _insert(vectors, links[layer], batch[here], start[here], dist[here], width)
        done = batch[-1] + 1
    return Graph(vectors, links)


def _insert(vectors, links, nodes, near, dist, width) -> None:
    """Link the new nodes to those found, and those found back to them."""
    m = min(len(nodes) - 1, 2 * width)
    if m > 0:
        norm = np.einsum("nd,nd->n", vectors[nodes], vectors[nodes])
        own = norm[:, None] + norm - 2 * vectors[nodes] @ vectors[nodes].T
        np.fill_diagonal(own, np.inf)
        pick = np.argpartition(own, m - 1, axis=1)[:, :m]
        near = np.concatenate([near, nodes[pick]], 1)
        dist = np.concatenate([dist, np.maximum(np.take_along_axis(own, pick, 1), 0)], 1)
    order = np.argsort(dist, axis=1, kind="stable")[:, : 2 * width]
    links[nodes] = _select(vectors, np.take_along_axis(near, order, 1), np.take_along_axis(dist, order, 1), width)
    back, new = links[nodes].ravel(), np.repeat(nodes, width)
    back, new = back[back >= 0], new[links[nodes].ravel() >= 0]
    order = np.argsort(back, kind="stable")
    back, new = back[order], new[order]
    targets, first, count = np.unique(back, return_index=True, return_counts=True)
    added = np.full((len(targets), count.max(initial=0)), -1)
    place = np.arange(len(back)) - np.repeat(first, count)
    added[np.repeat(np.arange(len(targets)), count), place] = new
    both = np.sort(np.concatenate([links[targets], added], 1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    for part in np.array_split(np.arange(len(targets)), -(-len(targets) // 512)):
        dist = np.where(both[part] < 0, np.inf, _distances(vectors, vectors[targets[part]], both[part]))
        order = np.argsort(dist, axis=1, kind="stable")[:, : 2 * width]
        near, dist = np.take_along_axis(both[part], order, 1), np.take_along_axis(dist, order, 1)
        links[targets[part]] = _select(vectors, near, dist, width)


def build_index(
    df: DataFrame, id_col: str, vector_col: str, max_k: int = 10, shard_rows: int = 4096, width: int = 16, ef: int = 64
) -> DataFrame:
    """One graph per shard of about ``shard_rows`` vectors, written as a table."""
    rows = usable_vectors(df, id_col, vector_col)
    shards = max(1, -(-rows.count() // shard_rows))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max_k + 1)
    rows = rows.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "id", "vector")

    def build(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")
        vectors, node = np.unique(np.stack(pdf["vector"].to_numpy()), axis=0, return_inverse=True)
        mixed = np.random.default_rng(1).permutation(len(vectors))  # the insertion order
        ids = pdf.groupby(np.argsort(mixed)[node.ravel()])["id"].agg(list)
        graph = build_graph(vectors[mixed], width, ef)
        flat = graph.links.transpose(1, 0, 2).reshape(len(vectors), -1)
        return pd.DataFrame({
            "shard": key[0], "node": np.arange(len(vectors)), "ids": ids.to_numpy(),
            "vector": list(vectors[mixed]), "links": list(flat),
        })

    return staged(rows.groupBy("shard").applyInPandas(build, INDEX_SCHEMA), "vector-index")


def search(
    index: DataFrame, queries: DataFrame, id_col: str, vector_col: str,
    k: int = 10, width: int = 16, ef: int = 128, block_rows: int = 1024,
) -> DataFrame:
    """The ``k`` nearest indexed rows of each query, without the query's own.

    Returns ``query_id, rank, vec_id, score``: the Euclidean distance in
    double precision, nearest first, ties to the smaller id.  ``k`` may not
    exceed the ``max_k`` and ``width`` must be that of the index.

    The index moves once.  A task holds one shard's graph at a time and reads
    the queries past it, ``block_rows`` at once.
    """
    queries = usable_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, index.agg(F.coalesce(F.max("shard"), F.lit(-1)).alias("m")).first().m + 1)
    nodes = index.select("shard", F.lit(False).alias("asks"), F.col("node").cast("long").alias("id"), "vector", "ids", "links")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "vector")
    rows = nodes.unionByName(asked, allowMissingColumns=True).repartitionById(shards, F.col("shard"))

    def load(nodes: pd.DataFrame) -> tuple:
        links = np.stack(nodes["links"].to_numpy()).reshape(len(nodes), -1, width).transpose(1, 0, 2)
        return np.stack(nodes["vector"].to_numpy()), links, nodes["ids"].to_numpy()

    def find(asked: pd.DataFrame, vectors: np.ndarray, links: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        points, low = np.stack(asked["vector"].to_numpy()), vectors.astype(np.float32)
        near = np.zeros((len(points), 1), int)
        for layer in range(len(links) - 1, -1, -1):
            near, _ = walk(low, links[layer], points.astype(np.float32), near, ef if layer == 0 else 8)
        exact, out = np.where(near < 0, np.inf, np.sqrt(_distances(vectors, points, near))), []
        for own, found, dist in zip(asked["id"].to_numpy(), near, exact):
            pairs = sorted((d, i) for d, at in zip(dist, found) if at >= 0 for i in ids[at] if i != own)[:k]
            out += [(own, i, d) for d, i in pairs]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, nodes, graph = None, [], None
        for batch in batches:
            for (at, asks), part in batch.groupby(["shard", "asks"]):
                if at != shard:
                    shard, nodes, graph = at, [], None
                if not asks:
                    nodes.append(part)
                elif graph or nodes:
                    graph = graph or load(pd.concat(nodes))
                    nodes = []
                    for i in range(0, len(part), block_rows):
                        yield find(part[i : i + block_rows], *graph)

    found = rows.sortWithinPartitions("shard", "asks", "id").mapInPandas(look, FOUND_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
