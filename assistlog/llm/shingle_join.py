"""Near-duplicate documents by the Jaccard likeness of their word shingles.

Two documents link when their shingle sets overlap by at least a given share.  The join is exact.
It uses adaptive multi-match prefixes: with shingles in one global order, rarest first, two linked
documents share at least ``m`` of the first ``d + m`` shingles of each, ``d`` being the number of
shingles a partner may lack.  Every document picks the ``m`` whose prefix is cheapest to join and
verify, given how often its shingles occur.  A document with more than ``d`` shingles that occur
nowhere else has no partner and costs nothing further.

Counting every shingle would shuffle the whole text, so the order counts only those with a hash below
a fixed limit; the others follow, by hash.  Documents with equal sets are joined once.  Large groups of near copies
don't yield all their pairs.  Where many documents share their prefixes' shingles, all their shingles are counted, and each is first
compared with a few pivots, documents without rare shingles, which connects most of a group.  Two of the others can share a rare
shingle only if its short list names both; without that each lacks all of the other's, which rules out most remaining pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from assistlog.llm.components import connected_components
from assistlog.llm.words import shingles, text_slices, word_hashes
from assistlog.llm.working import only_ids, saved, small_batches

MOST_MATCHES = 8
VERIFY_COST = 50
PIVOTS = 2
CROWD = 1_000
RARE = 10
HASHES = 1 << 63

Batches = Iterable[pa.RecordBatch]


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    rows, hashes = shingles(*word_hashes(texts, lower=True), words)
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(ends, ends[1:])]


def _lacking(size, percent: int):
    """How many of ``size`` shingles a linked document may lack."""
    return size - -(-percent * size // 100)


def _first_shingles(words: int, percent: int, limit: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = _sets(part["text"], words)
            low = [
                s[: max(int(np.searchsorted(s, np.uint64(limit))), _lacking(len(s), percent) + MOST_MATCHES)] for s in sets
            ]
            yield pa.record_batch(
                {
                    "id": part["id"],
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "low": pa.array([x.view(np.int64) for x in low], pa.list_(pa.int64())),
                }
            )

    return run


def _list_edges(lists: pa.Array) -> np.ndarray:
    """Where each list begins among the values of all, the end included; null lists are empty."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])


def _prefixes(percent: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Chooses each document's number of matches and gives the shingles of its prefix that may match."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, counted = (batch[name].to_numpy() for name in ("id", "size", "counted"))
            (seen, shingle), shared_at = (x.to_numpy() for x in batch["shared"].flatten().flatten()), _list_edges(batch["shared"])
            rest, rest_at = batch["rest"].flatten().to_numpy(), _list_edges(batch["rest"])
            taken, needed, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)]
            for row, size in enumerate(sizes):
                shared, others = slice(*shared_at[row : row + 2]), rest[slice(*rest_at[row : row + 2])]
                rarest = np.lexsort((shingle[shared], seen[shared]))
                lacking, unique = _lacking(size, percent), counted[row] - len(rarest)
                if unique > lacking:
                    continue
                costs = np.cumsum(np.concatenate([seen[shared][rarest], np.ones(len(others), np.int64)]))
                most = min(MOST_MATCHES, size - lacking, len(costs) + unique - lacking)
                _, needed[row] = min((costs[lacking + m - unique - 1] * (1 + VERIFY_COST / m), m) for m in range(1, most + 1))
                taken[row] = lacking + needed[row] - unique
                found.append(np.concatenate([shingle[shared][rarest], others])[: taken[row]])
            columns = {name: np.repeat(x, taken) for name, x in (("id", ids), ("size", sizes), ("matches", needed))}
            yield pa.record_batch(columns | {"shingle": np.concatenate(found)})

    return run


def _linked(words: int, percent: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(text_slices(batches, "text_a"), "text_b"):
            kept = []
            for a, b in zip(_sets(part["text_a"], words), _sets(part["text_b"], words)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are alike enough."""
    pairs = saved(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = saved(only_ids(texts, ids, "id"), "paired-texts")
    left, right = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(_linked(words, percent), "a long, b long")


def _all_shingles(words: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = _sets(part["text"], words)
            ids = part["id"].take(pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets])))
            yield pa.record_batch({"id": ids, "shingle": pa.array(np.concatenate(sets).view(np.int64))})

    return run


def _rare_shingles(prefixes: DataFrame, texts: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """The rare shingles of the documents in crowded lists, counted over their whole sets, and how many each document has."""
    lists = prefixes.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    crowded = prefixes.join(lists, "shingle").groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") > CROWD).select("id")
    crowded = saved(crowded, "crowded")
    held = only_ids(texts, crowded, "id").mapInArrow(_all_shingles(words), "id long, shingle long").distinct()
    held = saved(held, "crowded-shingles")
    rare = saved(held.join(held.groupBy("shingle").count().where(F.col("count") <= RARE), "shingle"), "rare")
    counts = crowded.join(rare.groupBy("id").agg(F.count("*").alias("rare")), "id", "left").select("id", F.coalesce("rare", F.lit(0)).alias("rare"))
    return rare, saved(counts, "rare-counts")


def _stars(crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document of crowded lists with the pivots that it shares the most shingles with.

    The pivot of a shingle is, of the documents of about one size, that with the fewest rare shingles.
    """
    sized = crowded.withColumn("class", F.floor(F.log("size") / F.log(F.lit(100 / percent))))
    pivot = F.min(F.struct("rare", F.xxhash64("id"), "id")).alias("pivot")
    lists = sized.groupBy("shingle", "class").agg(F.count("*").alias("n"), pivot).where("n > 1")
    votes = sized.join(lists, ["shingle", "class"]).where("id <> pivot.id").groupBy("id", F.col("pivot.id").alias("other")).count()
    rank = F.row_number().over(W.partitionBy("id").orderBy(F.desc("count"), "other"))
    near = votes.withColumn("rank", rank).where(f"rank <= {PIVOTS}")
    return near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _across(prefixes: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share enough of their prefixes and may be alike enough.

    In each shingle's list, documents outside its largest group are paired with all others.  Two documents of crowded lists can
    only share their rare shingles where a rare one's short list names both; any other pair lacks all of them.
    """
    groups = prefixes.groupBy("shingle", "component").count()
    lists = groups.groupBy("shingle").agg(F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("top")).where("groups > 1")
    known = saved(prefixes.join(lists.select("shingle", F.col("top.component").alias("top")), "shingle"), "open")

    def sides(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        return tuple(rows.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab")

    alike = f"{100 + percent} * (least(most_a, most_b) + shared) >= {percent} * (size_a + size_b)"
    a, b = sides(known, "id", "size", "matches", "component", "most", "top")
    pairs = a.where("component_a <> top_a").join(b, "shingle").where(
        f"component_a <> component_b and (component_b = top_b or id_a < id_b) and (most_a is null or most_b is null or {alike.replace('shared', '0')})"
        f" and 100 * size_a >= {percent} * size_b and 100 * size_b >= {percent} * size_a"
    )
    ids = (F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    shared = pairs.groupBy(*ids).agg(F.count("*").alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("needed"))

    documents = known.select("id", "size", "component", "most").distinct()
    a, b = sides(rare.where("count > 1").join(documents, "id"), "id", "size", "component", "most")
    both = a.join(b, "shingle").where("id_a < id_b and component_a <> component_b")
    both = both.groupBy("id_a", "id_b", "size_a", "size_b", "most_a", "most_b").agg(F.count("*").alias("shared")).where(alike)
    return shared.where("shared >= needed").select("a", "b").union(both.select("id_a", "id_b")).distinct()


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of their id, itself where it has no link."""
    return rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that it
    reaches by links, itself included.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A text with fewer than ``words``
    words has its whole sequence as one shingle.  Null and empty texts have no shingles and link with
    nothing, not even each other.  Rows with a null id keep a null component.  Rows that share an
    id count as one document, linked to whatever any of them is linked to.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    limit = HASHES * (100 - percent) * 3 // 200
    sets = texts.mapInArrow(_first_shingles(words, percent, limit), "id long, size long, digest binary, low array<long>")
    sets = saved(sets, "shingles")

    distinct = sets.where("size > 0 and id is not null").groupBy("digest").agg(F.min(F.struct("id", "size", "low")).alias("x")).select("x.*")
    listed = distinct.select("id", F.explode("low").alias("shingle")).where(F.col("shingle") < limit)
    seen = listed.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    shared = listed.join(seen, "shingle").groupBy("id").agg(F.collect_list(F.struct("seen", "shingle")).alias("shared"))
    rest = F.filter("low", lambda x: x >= limit)
    known = distinct.select("id", "size", (F.size("low") - F.size(rest)).cast("long").alias("counted"), rest.alias("rest")).join(shared, "id", "left")
    prefixes = saved(known.mapInArrow(_prefixes(percent), "id long, size long, matches long, shingle long"), "prefixes")

    rare, counts = _rare_shingles(prefixes, texts, words)
    prefixes = prefixes.join(counts, "id", "left").withColumn("most", F.col("size") - F.col("rare"))
    links = saved(_verified(_stars(prefixes.where("rare is not null"), percent), texts, words, percent), "near")
    groups = connected_components(links)
    links = links.union(_verified(_across(_grouped(prefixes, groups), rare, percent), texts, words, percent))

    equal = sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"))
    equal = _grouped(equal, connected_components(links)).select("digest", "component")
    own = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return (
        sets.select("id", "size", "digest")
        .join(equal, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), own).alias("component_id"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 90 percent or more."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
