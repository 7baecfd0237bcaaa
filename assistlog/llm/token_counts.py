"""Token counts of documents, kept in a cache so that no text is ever encoded twice.

The cache is a Parquet table of content digest and token count for each version of a tokenizer.
A run joins the digests of its documents to it, encodes one document of each digest that is
missing, and appends those counts.  Two runs that append the same digest at once do no harm: they store the same count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assistlog.llm.tokens import load, read_definition, word_tokens
from assistlog.llm.working import saved, small
from assistlog.session import scratch_dir
from assistlog.sources.files import FileStore

COUNTS = "digest binary, n_tokens long"


def _digest(text: Column, by_word: bool) -> Column:
    """Digest of the content; white space counts as one space where the tokenizer drops it."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, "[ \\t\\n\\x0B\\f\\r]+", " ")) if by_word else text, 256))


def _encode(definition: str, by_word: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if by_word:
            words = word_tokens(definition)
            count = lambda text: sum(map(words.__getitem__, text.split()))
        else:
            tokenizer = load(definition)
            count = lambda text: len(tokenizer.encode(text.decode(), add_special_tokens=False))
        for batch in batches:
            counts = [count(text.as_buffer().to_pybytes()) if text.is_valid else 0 for text in batch["text"]]
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())})

    return run


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache: str, by_word: bool = True, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``cache`` is a folder that later runs use again.  ``by_word`` is right for tokenizers
    that drop white space: words are then counted one by one and remembered; others need ``by_word=False``.  Special
    strings inside a text are counted as the tokenizer reads them; none are added.  Null and empty texts have
    no tokens.  Rows with a null or repeated id each keep their own count.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_file)
    store = f"{cache.rstrip('/')}/{hashlib.sha256(definition.encode()).hexdigest()}-{'words' if by_word else 'texts'}"
    known = spark.read.schema(COUNTS).parquet(store) if FileStore(spark, store).exists(store) else spark.createDataFrame([], COUNTS)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"), F.col(text_col).alias("text"))
    keyed = saved(texts.select("id", "doc", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), _digest(F.col("text"), by_word).alias("digest")), "digests")
    missing = saved(keyed.groupBy("digest").agg(F.min("doc").alias("doc")).join(known, "digest", "left_anti"), "missing")
    found = texts.withColumn("digest", _digest(F.col("text"), by_word)).join(small(missing), ["doc", "digest"], "left_semi")
    counted = found.select("text", "digest").mapInArrow(_encode(definition, by_word), COUNTS)
    counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).write.mode("append").parquet(store)

    counts = spark.read.schema(COUNTS).parquet(store).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of every document under the lower-case word vocabulary.  Without a ``cache`` folder
    the run starts a new one."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), cache or scratch_dir(spark, "token-counts"))
