"""Interleaves the documents of several sources at target weights by Pfair scheduling.

Each source gives its documents in blocks.  Its exact weight sets when a block is released and by when it must have come; of
the released blocks, the one with the earliest deadline is next.  So at every point, each source that still has documents
is less than one block from its target.  The whole schedule is computed before the documents are numbered.  It stays small because blocks
grow with the collection.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assistlog.llm.working import small

BLOCK_ROWS = 64
MOST_BLOCKS = 200_000
PART_ROWS = 10_000


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float] | None = None) -> dict[str | None, list[int]]:
    """The slot of each block of each source: earliest deadline first among released blocks.

    Weights are taken as they are, without rounding; by default they are the numbers of blocks.  Slots stay free where a source has run out.
    """
    names = list(blocks)
    exact = [Fraction((weights or blocks)[s]) for s in names]
    scale = lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    waiting = [(0, k, 0) for k in range(len(names)) if blocks[names[k]]]
    ready: list[tuple[int, int, int]] = []
    slots: dict[str | None, list[int]] = {s: [] for s in names}
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // parts[k]), k, j))
        _, k, j = heapq.heappop(ready)
        slots[names[k]].append(slot)
        if j + 1 < blocks[names[k]]:
            heapq.heappush(waiting, ((j + 1) * total // parts[k], k, j + 1))
        slot += 1
    return slots


def mix_order(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = BLOCK_ROWS, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """``docs`` with ``mix_block`` (the document's block in its source) and ``mix_position``, by which to sort them; columns of these names are replaced.

    ``weights`` gives positive target weights; sources that it lacks, and all of them by default, weigh the square root of their count, so that
    a large source doesn't drown the others.  A null source is a source of its own.  Positions are distinct and
    leave gaps where a source has run out.  Blocks have ``block_rows`` documents, or more where that would make over ``MOST_BLOCKS``.
    No document is dropped or repeated.  The driver holds the sources' names and counts and the blocks' slots.
    """
    spark = docs.sparkSession
    counts = {r[0]: r[1] for r in docs.groupBy(source_col).count().collect()}
    total = sum(counts.values())
    block_rows = max(block_rows, -(-total // MOST_BLOCKS))
    slots = schedule({s: -(-n // block_rows) for s, n in counts.items()}, {s: (weights or {}).get(s, n**0.5) for s, n in counts.items()}) if counts else {}
    plan = spark.createDataFrame([(s, k, found) for k, (s, found) in enumerate(slots.items())], "name string, code int, slots array<long>")
    codes, plan = F.broadcast(plan.select("name", "code")), plan.select("code", F.posexplode("slots").alias("mix_block", "slot"))
    parts = max(1, -(-total // PART_ROWS))

    kept = [c for c in docs.columns if c not in ("mix_block", "mix_position")]
    hashed = F.xxhash64(F.lit("mix"), id_col)
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), hashed.alias("hash"))
    rows = rows.join(codes, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod("hash", F.lit(parts)))
    before = F.sum("count").over(W.partitionBy("code").orderBy("part")) - F.col("count")
    starts = rows.groupBy("code", "part").count().select("code", "part", before.alias("before"))

    within = F.row_number().over(W.partitionBy("code", "part").orderBy("hash", "id")) - 1
    rows = rows.withColumn("within", within).join(small(starts), ["code", "part"]).withColumn("number", F.col("before") + F.col("within"))
    rows = rows.withColumn("mix_block", F.floor(F.col("number") / block_rows).cast("int")).join(F.broadcast(plan), ["code", "mix_block"])
    return rows.select("row.*", "mix_block", (F.col("slot") * block_rows + F.col("number") % block_rows).alias("mix_position"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix_order(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source"))
