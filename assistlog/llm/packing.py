"""Packs documents into training sequences of fixed length by first-fit decreasing.

Documents are encoded where they are read and cut at every full sequence.  What remains is packed in randomised
groups of bounded size, each on its own: the longest piece goes first, into the first
sequence with room for it.  A tournament tree over the room of all sequences finds that one in
logarithmic time.  Only ids, lengths and checksums are shuffled, never tokens.

Where the order of the documents matters, as after mixing sources, a group takes consecutive documents, and sequences are
numbered along that order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assistlog.llm.tokens import encoder, read_definition
from assistlog.llm.working import saved, small, small_batches

GROUP_PIECES = 8192
STRETCH_ROWS = 1024
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(definition: str, end_id: int, room: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        for batch in batches:
            rows = []
            for id_, text, file, row in zip(batch["id"].to_pylist(), batch["text"], batch["file"].to_pylist(), batch["row"].to_pylist()):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start : start + room]
                    rows.append((id_, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), row, file))
            *numbers, files = zip(*rows) if rows else [[]] * 7
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "row", "file"]
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in numbers), pa.array(files, pa.string())], names)

    return run


def first_fit(lengths: Iterable[int], room: int) -> tuple[list[int], list[int]]:
    """The sequence of each length, in the order given, and its offset there.

    ``tree`` holds the room of every sequence in its leaves and the greatest room below in every other node.
    """
    lengths = list(lengths)
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    sequences, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            node += tree[node] < length
        sequences.append(node - leaves)
        offsets.append(room - tree[node])
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return sequences, offsets


def _pack(room: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        sequences, offsets = first_fit(group["length"].to_pylist(), room)
        longest = np.unique(sequences, return_index=True)[1]
        number = np.argsort(np.argsort(group["place"].to_numpy()[longest], kind="stable")).tolist()
        first = group["part"][0].as_py() << 32
        group = group.append_column("sequence_id", pa.array([first + number[s] for s in sequences], pa.int64()))
        return group.append_column("offset", pa.array(offsets, pa.int64())).drop_columns(["part", "place"])

    return run


def _along_files(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``place``, which rises along the files and their rows, and ``part``, a group of consecutive documents."""
    stretch = F.floor(F.col("row") / STRETCH_ROWS).alias("stretch")
    before = F.sum("count").over(W.orderBy(F.length("file"), "file", "stretch")) - F.col("count")
    stretches = pieces.groupBy("file", stretch).count().select("file", "stretch", before.alias("before"))
    rows = pieces.withColumn("stretch", stretch).join(small(stretches), ["file", "stretch"])
    place = F.col("before") * STRETCH_ROWS + F.col("row") % STRETCH_ROWS
    return rows.withColumn("place", place).withColumn("part", F.floor(F.col("before") / GROUP_PIECES))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, room: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", in_order: bool = False
) -> DataFrame:
    """One row per piece of a document: ``id_col``, ``start``, ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Every document ends in ``end_id``, so null and empty texts give one piece of length 1.  Each token lies in exactly
    one piece; a sequence is padded after its last piece.  Rows with a null or repeated id are packed as documents of their own.

    With ``in_order``, ``docs`` must come straight from files, and sequences follow the order of the files' names and rows.
    """
    small_batches(docs.sparkSession)
    file, row = (F.col("_metadata.file_name"), F.col("_metadata.row_index")) if in_order else (F.lit(""), F.lit(0).cast("long"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), file.alias("file"), row.alias("row"))
    pieces = saved(texts.mapInArrow(_pieces(read_definition(tokenizer_file), end_id, room), f"{PIECES}, row long, file string"), "pieces")
    if in_order:
        pieces = _along_files(pieces)
    else:
        groups = max(1, -(-pieces.count() // GROUP_PIECES))
        part = F.pmod(F.xxhash64("id", "start"), F.lit(groups)).cast("long")
        pieces = pieces.withColumn("place", F.lit(0).cast("long")).withColumn("part", part)
    packed = pieces.select("id", "start", "length", "ids_crc32", "doc_tokens", "place", "part").groupBy("part").applyInArrow(_pack(room), f"{PIECES}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the byte-level vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
