"""Removes passages that occur more than once in a collection, within a document or across documents.

A window of words is repeated when the same words start anywhere else.  Windows are found by a compressed
full-text index for each shard of the collection.  Every window has an anchor, the run of words in it with
the lowest hash, so equal windows have equal anchors and meet in one shard.  Neighbouring windows with the same anchor travel as one passage.
Passages whose anchor occurs once go no further; equal passages are indexed once, with their number of copies.
Of an anchor with very many different passages, as in a common footer, each window is counted by its hash instead, so that no task holds all its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assistlog.llm.passage_index import PassageIndex
from assistlog.llm.words import BASE, mix, text_slices, word_hashes
from assistlog.llm.working import only_ids, saved, small, small_batches

ANCHOR_WORDS = 12
MOST_WORDS = ANCHOR_WORDS + 61  # a passage's windows fit in the bits of a long
SHARD_WORDS = 100_000
MOST_PASSAGES = 2_000
PASSAGES = "key long, digest long, place long"
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

Batches = Iterable[pa.RecordBatch]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]))


class RunHashes:
    """Hashes of any run of words, from one running sum."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
        self.back = _powers(INVERSE, len(words) + 1)

    def __call__(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts] + np.asarray(lengths).astype(np.uint64))


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the lowest of the ``width`` hashes from each place on, the first of equal ones."""
    place, span = np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        a, b = place[:-step], place[step:]
        place = np.where(hashes[b] < hashes[a], b, a)
        span += step
    return place


def passages(rows: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor, digest, first word and number of windows of each run of windows that share an anchor."""
    anchor = min(ANCHOR_WORDS, length)
    if len(words) < length:
        return (np.zeros(0, np.int64),) * 5
    run = RunHashes(words)
    grams = run(np.arange(len(words) - anchor + 1), anchor)
    places = _anchors(grams, length - anchor + 1)
    starts = np.flatnonzero(rows[: len(places)] == rows[length - 1 :])
    places = places[starts]
    first = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1))
    count = np.diff(first, append=len(starts))
    begin = starts[first]
    return rows[begin], grams[places[first]].view(np.int64), run(begin, count + length - 1).view(np.int64), begin, count


def _first_words(rows: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(rows, np.arange(n + 1))


def _cut(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The passages of every text; ``place`` holds the first word and, in its last six bits, the number of windows."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, words = word_hashes(part["text"])
            row, key, digest, begin, count = passages(rows, words, length)
            place = (begin - _first_words(rows, part.num_rows)[row]) << 6 | count
            ids = {name: part[name].take(pa.array(row)) for name in ("doc", "content")}
            yield pa.record_batch(ids | {"key": key, "digest": digest, "place": place})

    return run


def _indexed(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The words of the wanted passages.  Those of a crowded anchor give the hash of each window, without words."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows, words = word_hashes(part["text"])
            runs, out = RunHashes(words), {name: [] for name in ("shard", "key", "digest", "window", "copies", "words")}
            for start, wanted in zip(_first_words(rows, part.num_rows), part["wanted"].to_pylist()):
                for w in wanted:
                    at, count = start + (w["place"] >> 6), w["place"] & 63
                    if w["crowded"]:
                        held = [(x, k, None) for k, x in enumerate(runs(np.arange(at, at + count), length).view(np.int64).tolist())]
                    else:
                        held = [(w["key"], 0, words[at : at + count + length - 1].view(np.int64))]
                    for shard, k, run_words in held:
                        for name, value in zip(out, (shard, w["key"], w["digest"], k, w["copies"], run_words)):
                            out[name].append(value)
            yield pa.record_batch({k: pa.array(v, pa.list_(pa.int64()) if k == "words" else pa.int64()) for k, v in out.items()})

    return run


def _search(length: int) -> Callable[[pa.Table], pa.Table]:
    """Indexes the passages of a shard and looks up all their windows; the bits of ``found`` tell which are repeated."""

    def run(shard: pa.Table) -> pa.Table:
        held = shard["words"].combine_chunks()
        sizes = np.diff(held.offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        index = PassageIndex(held.flatten().to_numpy(), starts, shard["copies"].to_numpy(), length)
        counts = sizes - length + 1
        passage = np.repeat(np.arange(len(sizes)), counts)
        window = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        repeated = index.repeated(starts[passage] + window, length)
        bits = repeated.astype(np.int64) << window
        return shard.select(["key", "digest"]).append_column("found", pa.array(np.add.reduceat(bits, np.cumsum(counts) - counts)))

    return run


def _covered(found: list[dict], n_words: int, length: int) -> np.ndarray:
    """Which words lie in a repeated window."""
    change = np.zeros(n_words + 1, np.int64)
    places, bits = (np.array([x[name] for x in found], np.int64) for name in ("place", "found"))
    for k in range(int(bits.max()).bit_length()):
        starts = (places >> 6)[(bits >> k) & 1 == 1] + k
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, total, removed = [], [], []
            for text, found in zip(part["text"], part["repeats"].to_pylist()):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(words))
                if found:
                    gone = _covered(found, len(words), length)
                    texts.append(b" ".join(w for w, g in zip(words, gone) if not g).decode())
                    removed.append(int(gone.sum()))
                else:
                    texts.append(text.as_py())
                    removed.append(0)
            yield pa.record_batch([part["row"], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["row", "kept", "n_words", "n_removed"])

    return run


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``doc``, ``content`` and a list ``repeats`` for each text with repeated windows.

    ``texts`` has ``doc`` (an id), ``content`` (a hash of the text) and ``text``.
    """
    cuts = saved(texts.mapInArrow(_cut(length), f"doc long, content long, {PASSAGES}"), "passages")
    shared = cuts.groupBy("key").count().where("count > 1").select("key")
    cuts = saved(cuts.join(shared, "key"), "shared-passages")

    one = F.min(F.struct("doc", "content", "place")).alias("one")
    distinct = cuts.groupBy("key", "digest").agg(F.count("*").alias("copies"), one)
    crowded = distinct.groupBy("key").count().where(F.col("count") > MOST_PASSAGES).select("key", F.lit(True).alias("crowded"))
    distinct = distinct.join(crowded, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    wanted = F.collect_list(F.struct(F.col("one.place").alias("place"), "key", "digest", "copies", "crowded")).alias("wanted")
    wanted = saved(distinct.groupBy("one.doc", "one.content").agg(wanted), "indexed-passages")
    held = only_ids(texts, wanted.select("doc").distinct(), "doc").dropDuplicates(["doc", "content"]).join(wanted, ["doc", "content"])
    indexed = saved(held.mapInArrow(_indexed(length), "shard long, key long, digest long, window long, copies long, words array<long>"), "words")

    windows = indexed.where("words is null")
    common = windows.groupBy("shard").agg(F.sum("copies").alias("n")).where("n > 1").select("shard")
    counted = windows.join(small(common), "shard").select("key", "digest", F.expr("shiftleft(1L, cast(window as int))").alias("found"))

    indexed = indexed.where("words is not null")
    n_words = indexed.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = F.pmod(F.xxhash64("shard"), F.lit(1 + n_words // SHARD_WORDS))
    found = indexed.withColumn("shard", shards).groupBy("shard").applyInArrow(_search(length), "key long, digest long, found long")
    found = found.where("found <> 0").union(counted).groupBy("key", "digest").agg(F.bit_or("found").alias("found"))
    return cuts.join(found, ["key", "digest"]).groupBy("doc", "content").agg(F.collect_set(F.struct("place", "found")).alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words that lie in a repeated window of ``length`` words, at most 73.

    Windows are judged on the text as given, so all occurrences of a passage go.  Words are runs of characters other than ASCII white
    space.  A text that loses words keeps the others joined by one space; any other text, null included, stays as it is.  Columns
    ``n_words`` and ``n_removed`` are added, or replaced.  Rows with a null or repeated id count like any other.
    """
    small_batches(docs.sparkSession)
    if not 1 <= length <= MOST_WORDS:
        raise ValueError(f"length must be 1 to {MOST_WORDS}, not {length}")
    keys = [F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"), F.xxhash64(text_col).alias("content")]
    texts = docs.select(*keys, F.col(text_col).alias("text"))
    repeats = repeated_windows(texts, length)
    kept = [c for c in docs.columns if c != text_col]
    rows = docs.select(*keys, F.col(text_col).alias("text"), F.struct(*kept).alias("row")).join(repeats, ["doc", "content"], "left")
    rows = rows.select("row", "text", "repeats")
    schema = T.StructType([rows.schema["row"], *(T.StructField(n, t()) for n, t in (("kept", T.StringType), ("n_words", T.LongType), ("n_removed", T.LongType)))])
    out = [F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return rows.mapInArrow(_remove(length), schema).select(*out, "n_words", "n_removed")


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")
    return F.sha2(F.trim(spaced), 256)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeats(docs, 35)
    return kept.select("doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("kept_sha256"))
