"""Turns a collection of documents into packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages that occur more than once are cut out, the sources are
interleaved at their target weights, and the rest is packed into sequences of equal length.  Each stage
is written as Parquet before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.llm.mixing import mix_order
from assistlog.llm.packing import pack_documents
from assistlog.llm.repeated_passages import remove_repeats
from assistlog.llm.shingle_join import near_duplicate_groups
from assistlog.llm.toxicity import score_toxicity
from assistlog.llm.working import saved, small

PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the models learned from the ``labels`` table don't call toxic."""
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents without words are in no group.  Rows that repeat both id and text stay once.
    """
    groups = saved(near_duplicate_groups(docs, words=5, percent=80), "groups")
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id").join(copies, "doc_id", "left_anti")
    once = docs.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(small(copies.union(repeated)), "doc_id", "left_anti").unionByName(once.select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of ``PASSAGE_WORDS`` words or more that occur elsewhere too; those of which nothing is left go."""
    cut = remove_repeats(docs, PASSAGE_WORDS).where("n_removed = 0 or n_removed < n_words")
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", chars).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that interleaves their sources at their target weights."""
    return mix_order(docs).orderBy("mix_position").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2,048 tokens, which follow the order of the mix."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), in_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
