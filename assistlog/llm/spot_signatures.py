"""Fingerprints of documents from the content words that follow common words.

Prose is full of common words, while menus, tables and lists hold few.  Each content word that
follows a common word starts a chain of three content words; the set of chains is the document's
signature.  So does one content word in eight, chosen by its hash, so that lists aren't left without chains.  It survives changes around the prose and falls apart only where the prose changes.
Signatures are compared by their Jaccard likeness, which their lengths alone bound: those of distant
length classes are not compared at all.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# The most common function words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "a an and are as at be by for from has have he in is it of on or that the this to was were which with "
    "aber als auch auf aus bei das dem den der des die ein eine einer für ist mit nicht sich sie und von war zu "
    "au aux avec ce dans de du elle en est et il la le les mais ou par pas pour que qui sur un une "
    "al como con del el era es esta las lo los más no para pero por se su y"
).split()
CHAIN = 3
OTHER_SPOTS = 8
LEAST_LIKENESS = 0.05
RANGE_ROWS = 100
MOST_RANGES_LOG2 = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spot_signature(text: Column) -> Column:
    """The sorted distinct chains of a text as 32-bit hashes.

    Where nothing starts a chain, as in very short texts, every content word does; a text without content words is one chain of
    its own.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")

    def tagged(ws: Column) -> Column:
        spot = lambda w, i: F.get(ws, i - 1).isin(COMMON_WORDS) | (F.pmod(F.hash(w), F.lit(OTHER_SPOTS)) == 0)
        pairs = F.transform(ws, lambda w, i: F.struct(w.alias("word"), spot(w, i).alias("spot")))
        return F.filter(pairs, lambda x: (x["word"] != "") & ~x["word"].isin(COMMON_WORDS))

    def chains(t: Column) -> Column:
        chain = lambda x, i: F.hash(x["word"], *(F.get(t, i + k)["word"] for k in range(1, CHAIN)))
        spots = F.array_compact(F.transform(t, lambda x, i: F.when(x["spot"], chain(x, i))))
        return _let(spots, lambda s: F.when(F.size(s) > 0, s).otherwise(F.transform(t, chain)))

    found = _let(_let(words, tagged), chains)
    return _let(found, lambda s: F.when(F.size(s) > 0, F.sort_array(F.array_distinct(s))).otherwise(F.array(F.hash(text))))


def fingerprint(signature: Column) -> Column:
    """A signature as a string: eight hexadecimal digits for each chain."""
    return F.array_join(F.transform(signature, lambda x: F.substring(F.hex(x.cast("long") + (1 << 32)), -8, 8)), "")


def length_class(signature: Column, least: float = LEAST_LIKENESS) -> Column:
    """Signatures whose classes are more than one apart are less than ``least`` alike."""
    return F.floor(F.log(F.size(signature).cast("double")) / F.log(F.lit(1 / least))).cast("int")


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard likeness of two signatures, or 0 where their lengths rule out ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = _let(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
    near = (F.abs(length_class(a, least) - length_class(b, least)) <= 1) & (shorter >= least * longer)
    return F.when(near, both).otherwise(0.0)


def with_next(rows: DataFrame, order: str, columns: Callable[[DataFrame], DataFrame], wanted: list[str]) -> DataFrame:
    """``columns(rows)`` with a struct ``next`` of the ``wanted`` columns of the row that follows by descending ``order``.

    The first row follows the last.  Rows are split at quantiles of ``order``, and each split's first row is copied
    to the end of the split before it, so no task sorts more than its split.  Rows of equal ``order`` follow each other by
    their text; null comes last.
    """
    total = rows.count()
    steps = max(0, min(MOST_RANGES_LOG2, (total // RANGE_ROWS).bit_length()))
    parts = 1 << steps
    shares = [k / parts for k in range(1, parts)] + [1.0]
    found = rows.agg(F.percentile_approx(order, shares, F.lit(10 * parts))).first()[0] or [0]
    tops = sorted(set(found))
    bounds = F.split(F.lit(",".join(map(str, tops))), ",").cast("array<bigint>")
    jumps = F.array(*(F.lit(1 << k) for k in reversed(range(steps + 1))))
    # The number of bounds below a row's value, found by halving.
    below = F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(F.get(bounds, at + jump - 1) < F.col(order), at + jump).otherwise(at))
    split = F.when(F.col(order).isNull(), 0).otherwise(below)
    guest = F.when(F.get(bounds, F.col("_split")) == F.col(order), (F.col("_split") + 1) % len(tops))
    dealt = rows.withColumn("_split", split).withColumn("_at", F.explode(F.array_compact(F.array(F.struct(F.col("_split").alias("split"), F.lit(False).alias("guest")), F.when(guest.isNotNull(), F.struct(guest.alias("split"), F.lit(True).alias("guest")))))))
    dealt = dealt.select(*rows.columns, F.col("_at.split").alias("_split"), F.col("_at.guest").alias("_guest"))
    dealt = columns(dealt.repartition("_split"))
    following = W.partitionBy("_split").orderBy("_guest", F.desc_nulls_last(order), "text")
    return dealt.withColumn("next", F.lead(F.struct(*wanted)).over(following)).where("not _guest").drop("_split", "_guest")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to an edit: one row per document with its fingerprint and that of an edited text.

    The edit replaces the last third of a text by as many characters from the beginning of the next document, by descending id, or
    by all of it.  ``near_edited`` and ``near_next`` are the likeness to the edited text's fingerprint and to the next document's.  Null
    texts are empty.  Rows with a null id follow all others; a single document is its own next.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sign = lambda dealt: dealt.withColumn("signature", spot_signature(F.col("text")))
    rows = with_next(rows, "id", sign, ["text", "signature"])
    chars = F.length("text")
    cut = F.floor(chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - cut), F.substring("next.text", F.lit(1), cut))
    rows = rows.select("id", chars.cast("long").alias("n_chars"), "signature", F.col("next.signature").alias("after"), edited.alias("edited"))
    pair = F.struct(F.sha2("edited", 256).alias("sha256"), spot_signature(F.col("edited")).alias("signature"))
    result = _let(
        pair,
        lambda e: F.struct(
            e["sha256"].alias("edited_sha256"),
            fingerprint(F.col("signature")).alias("fingerprint"),
            fingerprint(e["signature"]).alias("edited_fingerprint"),
            likeness(F.col("signature"), e["signature"]).alias("near_edited"),
            likeness(F.col("signature"), F.col("after")).alias("near_next"),
            length_class(F.col("signature")).alias("length_class"),
        ),
    )
    return rows.select(F.col("id").alias(id_col), "n_chars", result.alias("r")).select(id_col, "n_chars", "r.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
