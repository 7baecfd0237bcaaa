"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; a vector passes those it is closest to.  Directions are products of two random
codes, one for each half of the dimensions, so the best of millions are decoded from two short sorted lists.  Vectors of one
label that share a filter are candidates, and their cosine decides.

Large groups of copies don't yield all their pairs.  Two vectors within half the allowed angle of a third are linked by the
triangle inequality, so each filter's vectors are first compared with one pivot.  Those close enough form its ball, in which all are
linked; only vectors of different balls are then compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.llm.components import connected_components
from assistlog.llm.working import saved

FILTERS = 32
CODE_WORDS = 4096
CODE_ROWS = 100_000
MOST_CODE_WORDS = 1 << 16
BATCH_ROWS = 512

Batches = Iterable[pa.RecordBatch]


def code(words: int, dimensions: int, part: int) -> np.ndarray:
    """Random unit vectors, the same in every task."""
    drawn = np.random.default_rng([words, dimensions, part]).normal(size=(words, dimensions))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def code_size(rows: int, filters: int) -> tuple[int, int]:
    """Words of each code, and filters for each vector, of a table with so many rows.

    A finer code keeps groups small on large tables.  Close vectors share each of its filters less often, so every vector
    passes more of them: twice as many with 16 times the words keep recall level.
    """
    words = CODE_WORDS
    while words < MOST_CODE_WORDS and words * words * CODE_ROWS < rows * CODE_WORDS**2:
        words *= 2
    return words, math.ceil(filters * (words / CODE_WORDS) ** 0.25)


def best_filters(vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray], filters: int) -> np.ndarray:
    """The numbers of the ``filters`` directions closest to each vector.

    The sum of the i-th best word of one code and the j-th best of the other is beaten by (i + 1) * (j + 1) - 1 others,
    so only few combinations can be among the best.
    """
    half = len(codes[0][0])
    places, scores = [], []
    for part, words in zip((vectors[:, :half], vectors[:, half:]), codes):
        score = part @ words.T
        top = np.argpartition(-score, min(filters, len(words) - 1), axis=1)[:, :filters]
        order = np.argsort(-np.take_along_axis(score, top, 1), axis=1)
        places.append(np.take_along_axis(top, order, 1))
        scores.append(np.take_along_axis(score, places[-1], 1))
    i, j = np.array([(i, j) for i in range(filters) for j in range(filters // (i + 1))]).T
    best = np.argpartition(-(scores[0][:, i] + scores[1][:, j]), filters - 1, axis=1)[:, :filters]
    first, second = np.take_along_axis(places[0], i[best], 1), np.take_along_axis(places[1], j[best], 1)
    return first * len(codes[1]) + second


def _decode(words: int, filters: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                sizes = np.diff(part["vector"].offsets.to_numpy())
                for size in np.unique(sizes):
                    rows = part.filter(pa.array(sizes == size))
                    vectors = rows["vector"].flatten().to_numpy().reshape(-1, size).astype(float)
                    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    half = (size + 1) // 2
                    if size not in codes:
                        codes[size] = code(words, half, 0), code(words, max(size - half, 1), 1)
                    if size == 1:
                        vectors = np.pad(vectors, ((0, 0), (0, 1)))
                    found = best_filters(vectors, codes[size], filters)
                    ids = {name: rows[name].take(pa.array(np.repeat(np.arange(len(found)), filters))) for name in ("id", "label")}
                    yield pa.record_batch(ids | {"filter": pa.array(found.ravel())})

    return run


def _cosines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The cosine of both vectors in double precision; null if their dimensions differ."""
    for batch in batches:
        a, b = (batch[name] for name in ("vector_a", "vector_b"))
        sizes = np.diff(a.offsets.to_numpy())
        same = sizes == np.diff(b.offsets.to_numpy())
        cosines = np.full(batch.num_rows, np.nan)
        for size in np.unique(sizes[same]):
            rows = same & (sizes == size)
            x, y = (v.filter(pa.array(rows)).flatten().to_numpy().reshape(-1, size).astype(float) for v in (a, b))
            x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
            cosines[rows] = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
        yield batch.select(["a", "b", "label"]).append_column("cosine", pa.array(cosines, from_pandas=True))


def _compared(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``, ``label``) with their ``cosine``."""
    left, right = (vectors.select(F.col("id").alias(x), "label", F.col("vector").alias(f"vector_{x}")) for x in "ab")
    both = pairs.join(right, ["b", "label"]).join(left, ["a", "label"])
    return both.select("a", "b", "label", "vector_a", "vector_b").mapInArrow(_cosines, "a long, b long, label string, cosine double")


def _balls(shared: DataFrame, vectors: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """The comparisons with pivots, and the ball of each vector that is close enough to one."""
    pairs = shared.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b"), "label").distinct()
    stars = saved(_compared(pairs, vectors), "pivots")
    half = float(np.cos(np.arccos(least) / 2)) + 1e-9
    near = stars.groupBy("a", "b", "label").agg(F.count("*").alias("n"), F.max("cosine").alias("cosine")).where((F.col("n") == 1) & (F.col("cosine") >= half))
    ball = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("pivot"), "label")).alias("ball")
    return stars, saved(near.groupBy(F.col("a").alias("id")).agg(ball).select("id", "ball.pivot", "ball.label"), "balls")


def _across(shared: DataFrame, balls: DataFrame) -> DataFrame:
    """Pairs of vectors that share a filter but no ball.

    In each filter, the vectors outside its largest ball are paired with all others.
    """
    ball = F.coalesce("ball", F.struct(F.col("id").alias("pivot"), "label"))
    rows = shared.join(balls.select("id", F.struct("pivot", "label").alias("ball")), "id", "left").select("key", "id", "label", ball.alias("ball"))
    groups = rows.groupBy("key", "ball").count().groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("count", "ball")).alias("top"))
    rows = rows.join(groups.where("n > 1").select("key", F.col("top.ball").alias("top")), "key")
    a = rows.where("ball <> top").select("key", "label", F.col("id").alias("a"), F.col("ball").alias("ball_a"))
    b = rows.select("key", "label", "top", F.col("id").alias("b"), F.col("ball").alias("ball_b"))
    pairs = a.join(b, ["key", "label"]).where("a <> b and ball_a <> ball_b and (ball_b = top or a < b)")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "label").distinct()


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def link_vectors(
    table: DataFrame, least: float = 0.93, filters: int = FILTERS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links`` (other ids linked directly), ``component_id`` (the smallest id reachable by links,
    itself included) and ``kept`` (whether that is its own).

    Two vectors link when their labels are equal and not null and their cosine is at least ``least``.  Vectors that are null, empty or
    zero, or hold a null or non-finite number, link with nothing, nor do vectors of different length or rows with a null id.  Rows that
    share an id count as one vector, linked to whatever any of them is.  ``filters`` trades work for recall: with 32, which grow with the table, about 99 in 100 links
    right at 0.93 are found, and nearly all above 0.95.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    vectors = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))).distinct()
    words, filters = code_size(table.count(), filters)
    decoded = vectors.mapInArrow(_decode(words, filters), "id long, label string, filter long")
    decoded = saved(decoded.select(F.xxhash64("label", "filter").alias("key"), "id", "label"), "filters")
    pivots = decoded.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id"), "id")).alias("first"))
    shared = saved(decoded.join(pivots.where("n > 1").select("key", F.col("first.id").alias("pivot")), "key"), "shared-filters")

    stars, balls = _balls(shared, vectors, least)
    across = saved(_compared(_across(shared, balls), vectors).where(F.col("cosine") >= least).select("a", "b").distinct(), "links")
    pivots = balls.select("pivot", "label").distinct().join(balls.select(F.col("id").alias("pivot")), "pivot", "left_anti")
    members = balls.union(pivots.select("pivot", "pivot", "label"))
    sizes = members.groupBy("pivot", "label").agg((F.count("*") - 1).alias("n"))
    counts = members.join(sizes, ["pivot", "label"]).select("id", "n")
    counts = counts.union(across.select("a", F.lit(1))).union(across.select("b", F.lit(1))).groupBy("id").agg(F.sum("n").alias("n_links"))

    groups = connected_components(stars.where(F.col("cosine") >= least).select("a", "b").union(across))
    found = rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.93 or more within their label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
