"""Filter audits, shared conversation beginnings and word pieces against plain versions.  All texts and chat turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from assistlog.llm import pieces, prefix_trie
from assistlog.llm.filter_audit import COUNTS, audit_orders, mask_cells
from tests.llm.rows import documents, odd_texts, prose

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TURNS = "conv_id long, turns array<struct<role string, text string>>"


def failing(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 50, len(set(words)) * 100 < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
    return {letter for letter, fail in zip("ABCDE", fails) if fail}


def test_filter_audit_counts_every_order(spark):
    extra = [(20 + k, prose(k, 60 + k) + (" $5" if k % 3 else "") + " LOUD" * (k % 4) * 5) for k in range(12)]
    rows = odd_texts() + extra + [(40 + k, extra[k][1]) for k in range(5)]
    docs = documents(spark, rows)
    marks = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 45, 2)] + [(4, 0, 1), (6, None, None), (999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    label = {k: tuple(max(m[c] == 1 for m in marks if m[0] == k) for c in (1, 2)) for k, _, _ in marks}
    first = {}
    for i, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    want, parts = collections.Counter(), set()
    for r, (i, text) in zip(docs.collect(), rows):
        part, text = r.source or "", text or ""
        fails, (good, toxic) = failing(text, i is not None and first[text] < i), label.get(i, (0, 0))
        parts.add(part)
        for order in map("".join, itertools.permutations("ABCDE")):
            leaves = min((order.index(f) for f in fails), default=5)
            for step, letter in enumerate(order):
                here = [step < leaves, step == leaves, letter in fails and step > leaves, fails == {letter}, step == leaves and good, step == leaves and toxic]
                for name, value in zip(COUNTS, here):
                    want[part, order, step + 1, name] += value
            if leaves < 5:
                want[part, order[leaves]] += 1
    got = audit_orders(mask_cells(docs, labels)).collect()
    assert len(got) == 600 * len(parts) == len({(r.part, r.filter_order, r.step) for r in got})
    for r in got:
        assert [r[c] for c in COUNTS] == [want[r.part, r.filter_order, r.step, c] for c in COUNTS]
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]
    assert audit_orders(mask_cells(docs.limit(0), labels)).count() == 0


def trie_by_hand(conversations):
    """All nodes with their figures, from lists of members."""
    members, ends, children = collections.defaultdict(list), collections.defaultdict(list), collections.Counter()
    for i, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(i)
        for k in range(len(turns) + 1):
            members[turns[:k]].append(i)
    children.update(n[:-1] for n in members if n)
    leaves, savings = collections.Counter(), collections.Counter()
    for n, ids in members.items():
        for k in range(len(n) + 1):
            leaves[n[:k]] += not children[n]
            savings[n[:k]] += (len(ids) - 1) * len(n[-1][1]) if n else 0
    digest = lambda n: hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()
    return [(ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), children[n], leaves[n], savings[n], digest(n)) for n, ids in members.items()]


@pytest.mark.parametrize("shard_turns", [3, 40, 500_000])
def test_prefix_trie_in_any_number_of_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 8)
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "tool", None]), pick.choice(["hi", "hello 🙂", None, "x" * 30]))
    rows = [(k, [turn() for _ in range(pick.randrange(5))]) for k in range(-5, 90)]
    rows += [(100 + 3 * k, [("user", "same"), ("tool", "same")]) for k in range(40)] + [(300, [("user", f"{k}") for k in range(60)]), (301, None), (302, [("use", "rsame")])]
    got = prefix_trie.prefix_trie(spark.createDataFrame([*rows, (None, [("user", "hi")])], TURNS)).collect()
    order = lambda node: tuple((v is not None, v) for v in node)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r[c] for c in columns) for r in got), key=order) == sorted(trie_by_hand(rows), key=order)


def test_prefix_trie_without_turns(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    (root,) = prefix_trie.prefix_trie(spark.createDataFrame([(7, None), (5, [])], TURNS)).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_leaves) == (5, 0, None, 2, 1)


def test_every_parenthesis_finds_its_close():
    pick, parens, open_ = random.Random(2), [1], [0]
    closes = {}
    while open_:
        if len(parens) < 500 and (len(open_) < 2 or pick.random() < 0.55):
            open_.append(len(parens))
            parens.append(1)
        else:
            closes[open_.pop()] = len(parens)
            parens.append(0)
    opens = np.array(sorted(closes))
    assert prefix_trie.find_close(np.cumsum(2 * np.array(parens) - 1), opens).tolist() == [closes[o] for o in opens.tolist()]


@pytest.mark.parametrize("cut", [True, False])
def test_pieces_are_those_of_the_library(spark, monkeypatch, cut):
    monkeypatch.setattr(pieces, "PORTION_BYTES", 2000)
    if not cut:
        monkeypatch.setattr(pieces, "cuts_at_marks", lambda model: False)
    pick, library = random.Random(3), SentencePieceProcessor(model_file=MODEL)
    parts = [" ", "   ", "a", "the", "é", "é", "\n", "\t", "▁", "<s>", "</s>", "<unk>", "<0x0A>", "🙂", "東京", "\x00", " ", "1234", ".", "ﬁ"]
    rows = odd_texts() + [(1000 + k, "".join(pick.choice(parts) for _ in range(pick.randrange(20)))) for k in range(500)]
    got = pieces.encode_pieces(documents(spark, rows), MODEL).collect()
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((i or 0, np.array(ids, "<u4").tobytes(), library.decode(ids)))
    assert sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in got) == sorted(want)
    assert pieces.encode_pieces(documents(spark, []), MODEL).count() == 0


def test_vocabulary_allows_cuts_between_words():
    assert pieces.cuts_at_marks(SentencePieceProcessor(model_file=MODEL))
