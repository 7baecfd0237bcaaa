"""Toxicity of documents by class-conditional Kneser-Ney language models.

Two models of letter sequences, one of toxic and one of ordinary texts, are counted over all
labelled documents outside a held-out fold.  Each discounts its own counts and gives what it saves to a shared lower order, which counts in how many
contexts a sequence occurs in either class, so rare expressions say little.  A sequence that neither class has is judged by what
each saves in its context; the lower order is the same for both and cancels out.  All counted sequences are used: a table of some
million is held by every task, a larger one is joined to the sequences of one portion of the documents at a time.

No document is judged by its own counts: the documents fall into five folds, and each fold has models that leave it out.  So a
text that was learned from and a new one are scored alike.  What counts is the difference of both log-likelihoods, per letter over the whole text
and for its two most toxic words; a logistic curve, fitted to labelled documents, turns it into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assistlog.llm.words import SPACE, UPPER_TO_LOWER, text_bytes, text_slices
from assistlog.llm.working import saved, small, small_batches

ORDER = 5
DISCOUNT = 1.5  # a sequence counted once is no evidence by itself
FOLDS = 5
CONTEXT = 1 << 8 * ORDER  # marks the key of a context, for sequences that are not in the model
HELD_ROWS = 1_000_000
PORTION_BYTES = 16 << 20
CURVE_ROWS = 50_000
FEATURES = ["mean", "word", "next_word"]

Batches = Iterable[pa.RecordBatch]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``ORDER`` bytes that end at each byte of the texts, as one number, and each text's offsets.

    A-Z count as lower case and white space as a space; a text begins with spaces.
    """
    data, at = text_bytes(texts)
    letters = np.where(SPACE, 32, UPPER_TO_LOWER).astype(np.int64)[data]
    grams = letters.copy()
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    for k in range(1, ORDER):
        before = np.full(len(data), 32, np.int64)
        before[k:] = letters[: max(len(data) - k, 0)]
        before[place < k] = 32
        grams |= before << (8 * k)
    return grams, at


def _count(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Counts sequences by fold and class; each slice is reduced before it leaves the task."""
    for part in text_slices(batches):
        grams, at = _sequences(part["text"])
        kind = 2 * part["fold"].to_numpy() + part["toxic"].to_numpy()
        found, where = np.unique(grams, return_inverse=True)
        counts = np.bincount(where * 2 * FOLDS + np.repeat(kind, np.diff(at)), minlength=len(found) * 2 * FOLDS).reshape(-1, 2)
        kept = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch({"gram": found[kept // FOLDS], "fold": kept % FOLDS, "toxic": counts[kept, 1], "ordinary": counts[kept, 0]})


def _differences(counts: DataFrame) -> DataFrame:
    """``key`` and for each fold the logarithm of its toxic over its ordinary probability, learned from the other folds, for all sequences and for
    what else may follow each context."""
    own = [F.sum(F.when(F.col("fold") == k, F.col(c)).otherwise(0)).alias(f"{c}{k}") for c in ("toxic", "ordinary") for k in range(FOLDS)]
    context, shorter = F.shiftright("gram", 8), F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    # All groups below agree in the letters between a sequence's first and last, so one shuffle by these serves them all.
    rows = counts.withColumn("lower", F.shiftright(shorter, 8)).repartition("lower")
    rows = rows.groupBy("lower", "gram").agg(*own, *(F.sum(c).alias(c) for c in ("toxic", "ordinary")))
    rows = rows.select("*", context.alias("context"), shorter.alias("shorter"))
    rows = rows.withColumn("backoff", F.count("*").over(W.partitionBy("lower", "shorter")) / F.count("*").over(W.partitionBy("lower")))
    around = W.partitionBy("lower", "context")
    parts = {}
    for name in ("toxic", "ordinary"):
        for k in range(FOLDS):
            count = F.col(name) - F.col(f"{name}{k}")
            taken = F.least(count, F.lit(DISCOUNT))
            parts[f"total_{name}{k}"], parts[f"taken_{name}{k}"] = F.sum(count).over(around), F.sum(taken).over(around)
            parts[f"left_{name}{k}"] = count - taken
    rows = rows.withColumns(parts)
    rest = lambda of: F.when(F.col(f"total_{of}") > 0, F.col(f"taken_{of}") / F.col(f"total_{of}")).otherwise(1.0)
    found = lambda of: F.when(F.col(f"total_{of}") > 0, F.col(f"left_{of}") / F.col(f"total_{of}")).otherwise(0.0) + rest(of) * F.col("backoff")
    ratios = lambda p: [F.log(p(f"toxic{k}") / p(f"ordinary{k}")).cast("float").alias(f"fold{k}") for k in range(FOLDS)]
    unseen, seen = F.struct((F.col("context") + CONTEXT).alias("key"), *ratios(rest)), F.struct(F.col("gram").alias("key"), *ratios(found))
    first = F.row_number().over(around.orderBy("gram")) == 1
    return rows.select(F.when(first, F.array(seen, unseen)).otherwise(F.array(seen)).alias("both")).select(F.inline("both"))


def _held(model: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a model and their differences, a column for each fold."""
    model = model.sort_by("key")
    return model["key"].to_numpy(), np.column_stack([model[f"fold{k}"].to_numpy() for k in range(FOLDS)])


def _look_up(grams: np.ndarray, keys: np.ndarray, differences: np.ndarray) -> np.ndarray:
    """The differences of each sequence, or else of its context; 0 if that is new too.  ``keys`` are sorted."""
    values = np.zeros((len(grams), FOLDS), np.float32)
    if len(keys):
        for wanted in ((grams >> 8) + CONTEXT, grams):
            index = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[index] == wanted
            values[known] = differences[index[known]]
    return values


def _two_highest(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest and the next value of each run of ``words``; ``starts`` says where the runs begin."""
    best = np.maximum.reduceat(words, starts)
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words)))
    hits = np.flatnonzero(words == best[run])
    others = words.copy()
    others[hits[np.unique(run[hits], return_index=True)[1]]] = -np.inf
    return best, np.maximum.reduceat(others, starts)


def _measure(keys: np.ndarray, differences: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Per text the ``FEATURES``: the difference for each letter and those of its two most toxic words."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, at = _sequences(part["text"])
            grams, where = np.unique(found, return_inverse=True)
            lengths = np.diff(at)
            values = _look_up(grams, keys, differences)[where, np.repeat(part["fold"].to_numpy(), lengths)]
            running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            features = np.zeros((len(FEATURES), len(lengths)))
            features[0] = (running[at[1:]] - running[at[:-1]]) / np.maximum(lengths, 1)
            edges = np.unique(np.concatenate([at[:-1], np.flatnonzero((found & 255) == 32), at[1:]]))
            filled = lengths > 0
            if filled.any():
                starts = np.searchsorted(edges, at[:-1][filled])
                features[1:, filled] = np.maximum(_two_highest(np.diff(running[edges]), starts), 0)
            for name, values in zip(FEATURES, features):
                part = part.append_column(name, pa.array(values))
            yield part

    return run


def _portions(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Numbers the texts by portions of about ``PORTION_BYTES``, each within one task."""
    first, read = TaskContext.get().partitionId() << 32, 0
    for part in text_slices(batches):
        yield part.append_column("portion", pa.array(np.full(part.num_rows, first + read // PORTION_BYTES)))
        read += len(text_bytes(part["text"])[0])


def _keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The keys that each portion looks up."""
    for part in text_slices(batches):
        found, at = _sequences(part["text"])
        portion = np.repeat(part["portion"].to_numpy(), np.diff(at))
        for number in np.unique(portion):
            grams = np.unique(found[portion == number])
            keys = np.concatenate([grams, np.unique(grams >> 8) + CONTEXT])
            yield pa.record_batch({"portion": np.full(len(keys), number), "key": keys})


def _measure_portion(texts: pa.Table, model: pa.Table) -> pa.Table:
    measure = _measure(*_held(model))
    return pa.Table.from_batches(measure(texts.drop_columns("portion").to_batches()))


def _measured(rows: DataFrame, model: DataFrame, held: pa.Table | None) -> DataFrame:
    """``rows``, which have a ``text`` and a ``fold``, with their ``FEATURES``; ``held`` is the whole model if it is small."""
    schema = T.StructType([*rows.schema, *(T.StructField(name, T.DoubleType()) for name in FEATURES)])
    if held is not None:
        return rows.mapInArrow(_measure(*_held(held)), schema)
    portions = saved(rows.mapInArrow(_portions, T.StructType([*rows.schema, T.StructField("portion", T.LongType())])), "portions")
    keys = portions.select("portion", "text").mapInArrow(_keys, "portion long, key long").distinct()
    wanted = keys.join(model, "key").select("portion", "key", *(f"fold{k}" for k in range(FOLDS)))
    return portions.groupBy("portion").cogroup(wanted.groupBy("portion")).applyInArrow(_measure_portion, schema)


def _curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve by Newton steps, held back a little so that clear-cut data stay finite.

    Labels of one class only, or none, give a constant near their share of toxic ones.
    """
    weights = np.zeros(features.shape[1])
    share = labels.mean() if len(labels) else 0.0
    if share in (0, 1):
        weights[0] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return weights
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - 0.1 * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on); columns of these names are replaced.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1; null is no label).  Documents whose crc32 of the id as text is
    divisible by five are held out of all learning.  Counts take every other labelled document, and up to ``CURVE_ROWS`` of them fit the curve.
    Empty and null texts get the curve's value for no evidence.  Where the curve's documents are of one class, every score is near their share of toxic labels; without any it is near 0.
    """
    small_batches(docs.sparkSession)
    fold = F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(FOLDS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.where("toxic in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    learned = texts.join(small(marks.where(fold != 0)), "id").withColumn("fold", fold)

    counts = learned.select("text", "fold", "toxic").mapInArrow(_count, "gram long, fold long, toxic long, ordinary long")
    counts = counts.groupBy("gram", "fold").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    model = saved(_differences(saved(counts, "sequences")), "differences")
    held = model.toArrow() if model.count() <= HELD_ROWS else None

    some = saved(learned.select("id", "text", "fold", "toxic").orderBy(F.xxhash64("id"), "id").limit(CURVE_ROWS), "curve")
    fitted = _measured(some, model, held).select("toxic", *FEATURES).toPandas()
    scale = np.array([1, 100, 1, 1])  # letters give small numbers
    weights = scale * _curve(scale * np.column_stack([np.ones(len(fitted)), fitted[FEATURES].to_numpy(float)]), fitted["toxic"].to_numpy(float))

    power = sum((float(w) * F.col(name) for w, name in zip(weights[1:], FEATURES)), F.lit(float(weights[0])))
    kept = [c for c in docs.columns if c not in ("held_out", "score", "predicted")]
    rows = docs.select(F.struct(*(c for c in kept if c != text_col)).alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("fold", F.coalesce(F.pmod(F.crc32(F.col("row")[id_col].cast("string").cast("binary")), F.lit(FOLDS)), F.lit(0)).cast("long"))
    measured = _measured(rows, model, held).withColumn("score", 1 / (1 + F.exp(-power))).withColumn("id", F.col("row")[id_col])
    out = [F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept]
    held_out = F.coalesce(fold == 0, F.lit(False))
    return measured.select(*out, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs.select("doc_id", "text"), labels).drop("text")
