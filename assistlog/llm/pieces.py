"""SentencePiece encoding and decoding of a collection, segmenting every distinct word of a portion once.

A text is cut before each run of whitespace markers.  Where no piece of the vocabulary crosses such a cut, each marked word is
segmented alike wherever it stands.  So a task reads its texts in portions, lists the distinct words of each with the places where they
stand, encodes and decodes that list, and joins the ids back by position.  Nothing is shuffled, and one portion is in memory at a time.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from assistlog.llm.words import text_bytes, text_slices
from assistlog.llm.working import small_batches

MARK = "▁"
PORTION_BYTES = 8 << 20
SENT_ROWS = 1_000
PROBE = "  Ａ\t ﬁ é  "  # a full-width letter, a ligature and a combining accent, which normalisation would change

Batches = Iterable[pa.RecordBatch]


@functools.lru_cache(maxsize=1)
def load_pieces(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def cuts_at_marks(pieces: SentencePieceProcessor) -> bool:
    """True when texts are taken as they are, after one leading marker, and no piece has a marker after another letter."""
    plain = pieces.normalize(PROBE) == MARK + PROBE.replace(" ", MARK)
    return plain and not any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.vocab_size()))


def portions(batches: Batches) -> Iterator[pa.Table]:
    """Batches put together until they hold ``PORTION_BYTES`` of text, or one longer text."""
    held, size = [], 0
    for part in text_slices(batches):
        held.append(part)
        size += part["text"].nbytes
        if size >= PORTION_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def marked_words(texts: pa.Array, cut: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, each with the spaces before it, and how many each text has.

    Every text is given the leading space that the library adds.  A marker in a text is a space to the library.  Without ``cut``, a text is one word.
    """
    texts = pc.fill_null(texts, "")
    marked = pc.binary_join_element_wise("", pc.replace_substring(texts, MARK, " ") if cut else texts, " ")
    data, at = text_bytes(pc.if_else(pc.equal(texts, ""), "", marked))
    begins = data == 32 if cut else np.zeros(len(data), bool)
    begins[1:] &= data[:-1] != 32
    begins[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, at))


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.large_list(pa.uint32()))


def _encode(model: bytes, cut: bool, begin: bool, end: bool) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        mark = pieces.encode("a ")[len(pieces.encode("a")) :]  # a marker without a word
        around = [[pieces.bos_id()] if begin else [], [pieces.eos_id()] if end else []]
        for portion in portions(batches):
            words, counts = marked_words(portion["text"].combine_chunks(), cut)
            distinct = [w[1:] for w in words.dictionary.to_pylist()]
            ids = [found if w else mark for w, found in zip(distinct, pieces.encode(distinct, num_threads=1))]
            texts = pa.array([" " + t for t in pieces.decode(ids, num_threads=1)], pa.large_string())

            # Each document's words stand between the places of its begin and end ids.
            edges = np.concatenate([[0], np.cumsum(counts)])
            first, last = edges[:-1] + 2 * np.arange(len(counts)), edges[1:] + 2 * np.arange(len(counts)) + 1
            places = np.full(len(words) + 2 * len(counts), -1)
            places[first], places[last] = len(ids), len(ids) + 1
            places[places < 0] = words.indices.to_numpy()
            encoded = _lists(ids + around).take(pa.array(places))
            ends = 4 * encoded.offsets.to_numpy()[np.append(first, len(places))]
            binary = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), encoded.values.buffers()[1]])

            decoded = texts.take(words.indices)
            ends = np.frombuffer(decoded.buffers()[1], np.int64)[edges] if len(decoded) else np.zeros(len(edges), np.int64)
            decoded = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(ends), decoded.buffers()[2]])
            for part in range(0, len(counts), SENT_ROWS):
                rows = slice(part, part + SENT_ROWS)
                text = pc.utf8_slice_codeunits(decoded[rows], 1)  # the leading space that was added
                yield pa.record_batch({"id": portion["id"].combine_chunks()[rows], "ids": binary[rows].cast(pa.binary()), "decoded": text.cast(pa.string())})

    return run


def encode_pieces(docs: DataFrame, model_file: str, begin: bool = True, end: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``ids`` as little-endian 32-bit numbers, and the text ``decoded`` from them.

    Both are what the sentencepiece library gives for the whole text, with the begin and end ids if asked for.  Null texts are
    empty.  Rows with a null or repeated id each keep their own result.  Under a vocabulary with pieces that
    cross words, or a model that changes texts first, each distinct text counts as one word.
    """
    small_batches(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(_encode(model, cuts_at_marks(load_pieces(model)), begin, end), "id long, ids binary, decoded string")
    return encoded.withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids under the vocabulary of word pieces, and of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    count = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return rows.select("doc_id", count, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
