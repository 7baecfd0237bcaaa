"""Each text operator against a plain version on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from assistlog.llm import repeated_passages, shingle_join
from assistlog.llm.mixing import mix_order, schedule
from assistlog.llm.packing import first_fit, pack_documents
from assistlog.llm.repeated_passages import remove_repeats
from assistlog.llm.ring_shards import shard_documents
from assistlog.llm.shingle_join import near_duplicate_groups
from assistlog.llm.spot_signatures import fingerprint_edits
from assistlog.llm.token_counts import count_tokens
from assistlog.session import scratch_dir
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER_WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def roots(links, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def shingle_set(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1)))


@pytest.mark.parametrize("words, percent, crowd", [(3, 90, 1_000), (5, 80, 5)])
def test_near_duplicate_groups(spark, monkeypatch, words, percent, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    rows = odd_texts() + [(100 + k, prose(20, 90).replace(" ", f" x{k} ", 1 + k % 3)) for k in range(40)]
    sets = [(i, shingle_set(t, words)) for i, t in rows if i is not None]
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    want = roots(links, {i for i, _ in sets})
    got = near_duplicate_groups(documents(spark, rows), words, percent).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.n_shingles) for r in got if r.doc_id is not None) == sorted((i, len(s)) for i, s in sets)
    assert {r.doc_id: r.component_id for r in got} == want | {None: None}


@pytest.mark.parametrize("crowded", [0, 2_000])
def test_remove_repeats(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "MOST_PASSAGES", crowded)
    length, rows = 35, odd_texts()
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[k : k + length]) for w in words for k in range(len(w) - length + 1))
    want = []
    for (i, text), w in zip(rows, words):
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - length + 1):
            gone[k : k + length] |= seen[tuple(w[k : k + length])] > 1
        kept = " ".join(x for x, g in zip(w, gone) if not g) if gone.any() else text
        want.append((str(i), str(kept), len(w), int(gone.sum())))
    docs = documents(spark)
    got = remove_repeats(docs, length)
    assert got.columns == docs.columns + ["n_words", "n_removed"]
    assert sorted((str(r.doc_id), str(r.text), r.n_words, r.n_removed) for r in got.collect()) == sorted(want)


def test_a_common_footer_is_not_gathered_for_every_document(spark, monkeypatch):
    sizes, keep = {}, repeated_passages.saved

    def saved(df, name):
        kept = keep(df, name)
        if name == "words":
            sizes["held"] = kept.selectExpr("sum(size(words))").first()[0] or 0
        return kept

    monkeypatch.setattr(repeated_passages, "saved", saved)
    monkeypatch.setattr(repeated_passages, "MOST_PASSAGES", 50)
    footer = prose(1, 50)
    docs = documents(spark, [(k, f"{prose(100 + k, 60)} above{k} {footer} below{k} {prose(900 + k, 60)}") for k in range(300)])
    assert {(r.n_words, r.n_removed) for r in remove_repeats(docs, 35).collect()} == {(172, 50)}
    assert sizes["held"] < 300 * 35


def test_remove_repeats_refuses_long_windows(spark):
    with pytest.raises(ValueError):
        remove_repeats(documents(spark), 500)


def test_fingerprints_follow_the_edit(spark):
    rows = sorted(odd_texts(), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    texts = [t or "" for _, t in rows]
    want = []
    for (i, _), text, following in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        want.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprint_edits(documents(spark)).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    of = {r.doc_id: r for r in got}
    assert of[1].fingerprint == of[2].fingerprint != of[3].fingerprint
    assert of[2].near_next == 1 and of[3].near_next > 0.7
    assert of[14].near_next < 0.1 and 0.3 < of[14].near_edited < 0.9
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_token_counts_and_their_cache(spark):
    tokenizer = Tokenizer.from_file(LOWER_WORDS)
    cache = scratch_dir(spark, "test-counts")
    want = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_texts())
    for _ in range(2):
        got = count_tokens(documents(spark), LOWER_WORDS, cache).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 2048) for r in got)
    stored = spark.read.parquet(f"{cache}/*")
    assert stored.count() == stored.select("digest").distinct().count()


def test_shards_differ_by_one_document(spark):
    rows = shard_documents(documents(spark), shards=4).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(odd_texts()) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in odd_texts())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want


def test_few_documents_move_to_a_further_shard(spark):
    docs = documents(spark, [(k, "x") for k in range(5000)])
    before, after = ({r.doc_id: r.shard for r in shard_documents(docs, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


def test_packing_keeps_every_token_once(spark):
    tokenizer = Tokenizer.from_file(BYTES)
    ids = Counter()
    for i, text in odd_texts():
        ids[i, zlib.crc32(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())] += 1
    rows = pack_documents(documents(spark), BYTES, room=1 << 20).collect()
    assert Counter((r.doc_id, r.ids_crc32) for r in rows) == ids
    rows = pack_documents(documents(spark), BYTES, room=64).collect()
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_first_fit_takes_the_first_sequence_with_room():
    lengths = sorted(np.random.default_rng(1).integers(1, 100, 300).tolist(), reverse=True)
    room, want = [], []
    for n in lengths:
        at = next((k for k, free in enumerate(room) if free >= n), len(room))
        room[at:] = room[at:] or [100]
        want.append((at, 100 - room[at]))
        room[at] -= n
    assert list(zip(*first_fit(lengths, 100))) == want


def test_schedule_stays_within_one_block_of_every_weight():
    blocks = {"a": 61, "b": 30, None: 8, "c": 1}
    slots = schedule(blocks)
    assert sorted(x for s in slots.values() for x in s) == list(range(100))
    for name, share in blocks.items():
        for t in range(101):
            assert abs(sum(x < t for x in slots[name]) - share * t / 100) < 1


def test_schedule_keeps_uneven_weights_over_many_blocks():
    weights = {"a": 0.5, "b": 7**0.5 / 10, "c": 0.001, "d": 0.2}
    total = sum(weights.values())
    slots = schedule({s: int(100_000 * w / total) for s, w in weights.items()}, weights)
    for name, found in slots.items():
        share, at = weights[name] / total, np.array(found)
        # A block begins when fewer than one more than its target have come, and ends before one is missing.
        before = np.arange(len(at))
        assert (np.diff(at) > 0).all() and (before - share * at < 1).all() and (share * (at + 1) - before - 1 < 1).all()
        assert (share * at - before < 1).all() and (before + 1 - share * (at + 1) < 1).all()


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["block", "_hash", "_part", "_row", "row", "part", "code", "name", "number", "slot", "before", "hash", "id"]
    docs = spark.createDataFrame([(k, f"s{k % 3}", *(f"{n}{k}" for n in names)) for k in range(50)], ["doc_id", "source", *names])
    mixed = mix_order(docs)
    assert mixed.columns == [*docs.columns, "mix_block", "mix_position"]
    assert sorted(r[:-2] for r in mixed.collect()) == sorted(map(tuple, docs.collect()))


def test_mix_follows_the_weights_and_keeps_all_rows(spark):
    docs = documents(spark, [(k, "x") for k in range(3000)])
    rows = mix_order(docs, {"s0": 2, "s1": 1, "s2": 1, None: 1}, block_rows=4).collect()
    assert len({r.mix_position for r in rows}) == 3000
    head = Counter(r.source for r in sorted(rows, key=lambda r: r.mix_position)[:1000])
    for source, share in (("s0", 0.4), ("s1", 0.2), ("s2", 0.2), (None, 0.2)):
        assert abs(head[source] - 1000 * share) <= 5
    odd = mix_order(documents(spark)).collect()
    assert Counter((r.doc_id, r.text) for r in odd) == Counter(odd_texts())


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_groups,
        remove_repeats,
        fingerprint_edits,
        shard_documents,
        mix_order,
        lambda docs: pack_documents(docs, BYTES),
        lambda docs: count_tokens(docs, LOWER_WORDS, scratch_dir(docs.sparkSession, "test-counts")),
    ],
)
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
