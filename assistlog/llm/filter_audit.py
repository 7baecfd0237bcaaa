"""How document filters act on each other: what each one removes at every place of every order.

A document only matters by the set of filters that it fails, so all documents are first counted into mask cells, at most
2^5 for each part of the collection.  Each cell then walks through all 120 orders in SQL: a fold over an order's letters
says at which step the cell leaves, and gives five weighted counts for each order.  The 600 results of a part's cells are added up
place by place.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
STEPS = "array<struct<filter_order:string,step:int,filter:string," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"


def failed_filters(text: Column) -> Column:
    """The letters of the filters that a text fails by itself: A under 50 words, B under 65 percent distinct words, C over 5 percent
    capitals A-Z, D one of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return F.concat(*(F.when(fail, letter).otherwise("") for letter, fail in fails.items()))


def mask_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Documents counted by ``part`` and ``failed``, the letters of all filters that they fail: ``n``, ``good`` and ``toxic``.

    E fails a text that a smaller id has too.  Copies are counted together before anything compares them, so a text that fills a
    third of the table is a few rows by then.  Null texts and parts are empty strings.  A row without an id is no copy, and rows
    that repeat an id and its text are none of each other.  Of several labels of one document, the highest counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        failed_filters(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    marked = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    same = ["digest", "part", "failed", "good", "toxic"]
    copies = marked.groupBy("id", *same).agg(F.count("*").alias("n")).groupBy(*same).agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nameless"),
    )
    least = F.min("first.id").over(W.partitionBy("digest"))
    copies = copies.withColumn("own", F.when(F.col("first.id") == least, F.col("first.n")).otherwise(0) + F.col("nameless"))
    both = F.array(F.struct("failed", F.col("own").alias("n")), F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("own")).alias("n")))
    cells = copies.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return cells.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))


def _steps(order: Column) -> Column:
    """What a cell adds to each step of one order."""

    def step(state: Column, at: Column) -> Column:
        letter = F.substring(order, at, F.lit(1))
        fails = F.contains(F.col("failed"), letter)
        leaves = state["inside"] & fails
        weigh = lambda when, count="n": F.when(when, F.col(count)).otherwise(F.lit(0))
        counts = [weigh(state["inside"] & ~fails), weigh(leaves), weigh(fails & ~state["inside"]), weigh(F.col("failed") == letter), weigh(leaves, "good"), weigh(leaves, "toxic")]
        one = F.array(F.struct(order, at, letter, *counts)).cast(STEPS)
        return F.struct((state["inside"] & ~fails).alias("inside"), F.concat(state["steps"], one).alias("steps"))

    start = F.struct(F.lit(True).alias("inside"), F.array().cast(STEPS).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.length(order)), start, step, lambda state: state["steps"])


def _added(a: Column, b: Column) -> Column:
    return F.struct(*(a[c].alias(c) for c in ("filter_order", "step", "filter")), *((a[c] + b[c]).alias(c) for c in COUNTS))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    Documents are ``kept`` after the step, ``removed`` by it, or ``redundant``: they fail its filter but had gone before.  ``unique_fails`` fail
    no other filter; ``good_lost`` and ``toxic_lost`` are those of the removed with that label; ``shapley`` is what the filter
    removes in all orders together.  ``cells`` has one row per ``part`` and ``failed``, as ``mask_cells`` gives.
    """
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(filters)))
    folded = cells.select("part", F.flatten(F.transform(orders, _steps)).alias("steps"))
    summed = folded.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(  # one array per cell: 2^5 at most
        "part", F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.col("cells")[0], lambda a, b: F.zip_with(a, b, _added)).alias("steps")
    )
    letters = F.array(*map(F.lit, filters))
    total = lambda letter: F.aggregate("steps", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(s["filter"] == letter, s["removed"]).otherwise(0))
    totals = summed.withColumn("shapley", F.map_from_arrays(letters, F.transform(letters, total)))
    return totals.select("part", "shapley", F.inline("steps")).select("part", "filter_order", "step", *COUNTS, F.col("shapley")[F.col("filter")].alias("shapley"), "filter")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters over all documents, audited in every order for each source."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(mask_cells(docs, labels))
