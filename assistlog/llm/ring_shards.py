"""Shards of equal size by a consistent-hash ring with bounded loads.

Documents and the virtual nodes of every shard are hashed to places on a ring.  A document belongs to the
next virtual node clockwise; when that shard is full, it goes on to the next one that has room.
The shards' room adds up to the number of documents, so their counts differ by at most one.

Only the number of documents at each of the ring's places is gathered: ``PLACES`` rows, whatever the input.
The walk over the ring turns them into spans of ranks at a place and the shard and first slot of each span.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PLACES = 1 << 14
NODES = 64


def _nodes(shards: int) -> list[tuple[int, int]]:
    """Place and shard of every virtual node, clockwise."""
    named = ((s, hashlib.sha256(f"{s}/{n}".encode()).digest()) for s in range(shards) for n in range(NODES))
    return [(int.from_bytes(h[:4], "big") % PLACES, s) for h, s in sorted((h, s) for s, h in named)]


def spans(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(place, first rank, end rank, shard, first slot)`` of every run of documents that stays together."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    nodes = sorted(n for n in _nodes(shards) if room[n[1]])
    out, at = [], 0
    for place in sorted(counts):
        rank = 0
        while at < len(nodes) and nodes[at][0] < place:
            at += 1
        step = at
        while rank < counts[place]:
            shard = nodes[step % len(nodes)][1]
            taken = min(room[shard] - filled[shard], counts[place] - rank)
            out.append((place, rank, rank + taken, shard, filled[shard]))
            rank += taken
            filled[shard] += taken
            if filled[shard] == room[shard]:
                left = step % len(nodes)
                step = sum(s != shard for _, s in nodes[:left])
                nodes = [n for n in nodes if n[1] != shard]
                at = next((k for k, n in enumerate(nodes) if n[0] >= place), len(nodes))
            else:
                step += 1
    return out


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size`` (UTF-8 bytes of the text and 16 more), ``text_crc32``, ``law``
    ('rows': counts differ by at most one), ``shard``, ``slot`` (from 0 without gaps in the shard) and
    ``grown_shard``, null, because under this law a further shard takes documents from every other.

    Null texts count as empty.  Rows with a null or repeated id are placed like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.xxhash64(F.lit("ring"), F.col(id_col))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        order.alias("hash"),
        F.pmod(order, F.lit(PLACES)).cast("int").alias("place"),
    )
    counts = {r["place"]: r["count"] for r in rows.groupBy("place").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        spans(counts, shards), "place int, first_rank long, end_rank long, shard int, first_slot long"
    )
    rank = F.row_number().over(W.partitionBy("place").orderBy("hash", "id", "text_crc32", "size")) - 1
    placed = rows.withColumn("rank", rank).join(F.broadcast(plan), "place").where("rank >= first_rank and rank < end_rank")
    slot = F.col("first_slot") + F.col("rank") - F.col("first_rank")
    law, none = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", law, "shard", slot.alias("slot"), none)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal count."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
