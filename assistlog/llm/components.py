"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assistlog.llm.working import saved

LINK = "a long, b long"


def _local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of one partition by a link from each id to the smallest it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    ids = [x for x in parent if root(x) != x]
    for i in range(0, len(ids), 50_000):
        part = ids[i : i + 50_000]
        yield pa.record_batch({"a": pa.array(part, pa.int64()), "b": pa.array([root(x) for x in part], pa.int64())})


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of an id is linked to the smallest id around it instead."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of an id, and the id itself, is linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for each id in ``links`` (two long columns), component being the smallest
    id that its links reach.

    Links are first contracted within partitions, then by alternating star steps across them, in a
    number of rounds that grows with the logarithm of the longest chain.  Ids without a link, and
    links with a null end, are left out.
    """
    a, b = links.columns
    links = links.dropna().select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    links = saved(links.mapInArrow(_local_stars, LINK), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        links = saved(_small_star(_large_star(links)).mapInArrow(_local_stars, LINK), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct()
    )
