"""Connected components, and comparing all members of groups in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabmetrics.functions.sizing import bounded_broadcast

MAX_PASSES = 60
LINKS_AT_ONCE = 1 << 18


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they can reach.

    ``links`` has two columns of node ids in any order and direction; self-links, repeated links
    and links with a null end are ignored. Returns ``node, component``, one row per node that has a
    link to another node; no rows for an empty graph.

    Alternates two steps that hand each node's larger, then smaller neighbours to its smallest
    neighbour. The number of links never grows, each step is a grouped minimum with a join, and a
    graph settles after a number of rounds that grows with the logarithm of its size.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = _state(edges)
    for _ in range(MAX_PASSES):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hub = _with_smallest(larger)
        smaller = hub.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(hub.select("u", F.col("m").alias("v")))
        edges = smaller.where("u > v").distinct().checkpoint()
        state = _state(edges)
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {MAX_PASSES} rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(edges: DataFrame) -> Row:
    """Equal for equal sets of links."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def shortened_links(links: DataFrame) -> DataFrame:
    """Fewer and shorter links that connect the same nodes as ``links``, two columns of longs without nulls.

    Each task replaces links that it holds by one from each node to the smallest node they lead to. Long
    chains then settle in few rounds of :func:`connected_components`, each of which costs several shuffles.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], 1))
            rows += len(batch)
            if rows >= LINKS_AT_ONCE:
                yield _stars(np.concatenate(held))
                held, rows = [], 0
        if held:
            yield _stars(np.concatenate(held))

    return links.mapInArrow(shorten, "u long, v long")


def _stars(links: np.ndarray) -> pa.RecordBatch:
    nodes, ends = np.unique(links, return_inverse=True)
    parts = Parts(len(nodes))
    for a, b in np.unique(ends.reshape(-1, 2), axis=0).tolist():
        parts.union(a, b)
    smallest = np.fromiter(map(parts.find, range(len(nodes))), np.int64, len(nodes))
    far = np.flatnonzero(smallest != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[smallest[far]])], ["u", "v"])


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add to each link the smallest node ``m`` among ``u`` and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return edges.join(smallest, "u")


def group_tiles(members: DataFrame, group: list[str], id_column: str, weight: Column, limit: float) -> DataFrame:
    """Give each member the tiles in which it meets every other member of its group.

    A group whose weights sum to more than ``limit`` is cut into blocks by the hash of the id, and
    each pair of blocks makes one tile of about twice ``limit`` at most, so no task ever holds a
    whole large group. Adds ``tile`` (a struct of the group and two block numbers) and ``block``;
    The group's columns must not be null. Two members meet in exactly one tile if their blocks differ, and in the tile of their own
    block (``tile.low = tile.high``) if they don't.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    # few groups are large, so that members need not be moved to learn their group's size
    large = sizes.where("blocks > 1").checkpoint()
    split = members.join(bounded_broadcast(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("block", F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tile = F.struct(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return split.withColumn("other", other).withColumn("tile", tile).drop("blocks", "other")


class Parts:
    """Disjoint sets of the numbers below ``n``."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def union(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b
