"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

``fingerprints`` reads whole texts.  ``near_duplicates`` links documents
whose fingerprints differ in at most ``max_bits`` bits and returns each
document's component.  The distinct fingerprints are dealt to shards by a
vantage-point tree: a node sends fingerprints within its radius one way and
the others the other way, and those inside that lie within ``max_bits`` of
the boundary both ways, so that every close pair meets in some shard.  Inside
a shard the same rule continues down to small leaves, which are compared in
full.  Shards report one link per member to its group's representative, never
all pairs, and the groups are then joined across shards.

A null or blank text has the fingerprint zero and is linked like any other.
Rows with one id count as one document; rows without an id are left out.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.llm.components import connected_components
from takedown.llm.shingles import shingle_hashes
from takedown.session import staged


def simhash(texts: list[bytes], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, as signed integers."""
    text, hashes = shingle_hashes(texts, shingle)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
    tally = [np.bincount(text * 256 + octets[:, i], minlength=256 * len(texts)).reshape(-1, 256) @ bits for i in range(8)]
    majority = 2 * np.concatenate(tally, 1) > np.bincount(text, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0]


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int, chunk_bytes: int = 4_000_000) -> DataFrame:
    """``(id, fp)`` of every row that has an id; texts are read whole and
    hashed in groups of about ``chunk_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, group, size = [], [], 0
            for text in batch.column(1).cast(pa.large_binary()):
                group.append(text.as_py() or b"")
                size += len(group[-1])
                if size >= chunk_bytes:
                    found.append(simhash(group, shingle))
                    group, size = [], 0
            found.append(simhash(group, shingle) if group else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.where("id is not null").mapInArrow(run, "id long, fp long")


class Branch(NamedTuple):
    """A tree node: fingerprints within ``radius`` of ``point`` go ``near``."""

    point: np.uint64
    radius: int
    near: "Branch | int"
    far: "Branch | int"


def _bits(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def _vantage(points: np.ndarray, reach: int) -> tuple[np.uint64, int, float]:
    """The point and radius, of a few tried, that send the fewest members
    into the larger branch; the last value is that branch's share."""
    best = None
    for point in points[:: max(1, len(points) // 8)][:8]:
        dist = _bits(points, point)
        for radius in np.unique(np.percentile(dist, [35, 45, 50, 55, 65]).astype(int)):
            near, far = (dist <= radius).mean(), (dist > radius - reach).mean()
            cost = (max(near, far), near + far)
            if best is None or cost < best[0]:
                best = cost, point, int(radius)
    return best[1], best[2], best[0][0]


def partition_tree(sample: np.ndarray, leaf: int, reach: int) -> tuple["Branch | int", int]:
    """A tree over a sample of fingerprints, with leaves numbered from 0."""
    count = 0

    def grow(points: np.ndarray) -> "Branch | int":
        nonlocal count
        if len(points) > leaf:
            point, radius, share = _vantage(points, reach)
            if share < 0.85:
                dist = _bits(points, point)
                return Branch(point, radius, grow(points[dist <= radius]), grow(points[dist > radius - reach]))
        count += 1
        return count - 1

    return grow(sample), count


def shards_of(tree: "Branch | int", points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, shard)`` for every shard a fingerprint belongs to."""
    rows, shards, todo = [], [], [(tree, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, Branch):
            dist = _bits(points[at], node.point)
            todo += [(node.near, at[dist <= node.radius]), (node.far, at[dist > node.radius - reach])]
        elif len(at):
            rows.append(at)
            shards.append(np.full(len(at), node))
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(shards or [np.zeros(0, int)])


def close_links(points: np.ndarray, reach: int, leaf: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between distinct fingerprints that connect exactly the groups
    that all pairs within ``reach`` bits would connect."""
    todo = [points]
    while todo:
        part = todo.pop()
        if len(part) < 2:
            continue
        if len(part) <= leaf:
            a, b = np.nonzero(np.triu(_bits(part[:, None], part) <= reach, 1))
            yield part[a], part[b]
            continue
        point, radius, share = _vantage(part, reach)
        dist = _bits(part, point)
        if share < 0.85:
            todo += [part[dist <= radius], part[dist > radius - reach]]
            continue
        # A crowd that no radius divides: all within reach of the point join it, and so does
        # whoever is close to one of them; by the triangle inequality that is within 2 * reach.
        ball, shell = part[dist <= reach], part[(dist > reach) & (dist <= 2 * reach)]
        yield ball, np.full_like(ball, point)
        for rows in np.array_split(shell, -(-len(shell) // 256)) if len(shell) else []:
            joins = np.zeros(len(rows), bool)
            for some in np.array_split(ball, -(-len(ball) // 4096)):
                joins |= (_bits(rows[:, None], some) <= reach).any(1)
            yield rows[joins], np.full(int(joins.sum()), point)
        todo.append(part[dist > reach])


def near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, max_bits: int = 2,
    shard_rows: int = 16384, sample_rows: int = 32768,
) -> DataFrame:
    """``(id, fp, component)``: the component is the smallest id reachable.

    The partition tree is fitted on at most ``sample_rows`` fingerprints; it
    only balances the shards and does not change the result.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    points = staged(prints.groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    total = points.count()
    sample = [r.fp for r in points.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).collect()]
    leaf = max(1, len(sample) * shard_rows // max(1, total))
    tree, _ = partition_tree(np.array(sample, np.int64).view(np.uint64), leaf, max_bits)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            fps = pdf["fp"].to_numpy()
            rows, shards = shards_of(tree, fps.view(np.uint64), max_bits)
            yield pd.DataFrame({"shard": shards, "fp": fps[rows]})

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        fps = np.sort(pdf["fp"].to_numpy()).view(np.uint64)
        root = np.arange(len(fps))  # the representative of each fingerprint's group in this shard

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for a, b in close_links(fps, max_bits):
            for i, j in zip(_positions(fps, a), _positions(fps, b)):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
        top = np.array([find(i) for i in np.flatnonzero(root != np.arange(len(fps)))], int)
        at = np.flatnonzero(root != np.arange(len(fps)))
        return pd.DataFrame({"u": fps[at].view(np.int64), "v": fps[top].view(np.int64)})

    dealt = points.select("fp").mapInPandas(deal, "shard long, fp long")
    roots = connected_components(dealt.groupBy("shard").applyInPandas(link, "u long, v long"))
    points = points.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    points = points.withColumn("root", F.coalesce("root", "fp"))
    smallest = points.groupBy("root").agg(F.min("id").alias("component"))
    return prints.join(points.select("fp", "root").join(smallest, "root").drop("root"), "fp").select("id", "fp", "component")


def _positions(fps: np.ndarray, some: np.ndarray) -> list[int]:
    """Where ``some`` lie in the fingerprints, which are in signed order."""
    return np.searchsorted(fps.view(np.int64), some.view(np.int64)).tolist()


def keep_one(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    """The documents without those that repeat another one with a smaller id."""
    groups = near_duplicates(docs, id_col, text_col, **options)
    kept = groups.where("id = component").select(F.col("id").alias("_kept")).distinct()
    rows = docs.join(kept, docs[id_col].cast("long") == kept["_kept"], "left_semi")
    return rows.dropDuplicates([id_col])
