"""Vector links against all pairs, web archives against their pages, toxicity on held-out texts, and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from assistlog.llm import packing, toxicity
from assistlog.llm.cap_filters import best_filters, code, code_size, link_vectors
from assistlog.llm.toxicity import score_toxicity
from assistlog.llm.web_archive import archived_pages, read_archive, write_archive
from assistlog.session import scratch_dir
from tests.llm.rows import SCHEMA, documents, odd_texts, prose
from tests.llm.test_text_operators import roots

VECTORS = "vec_id long, embedding array<float>, label int, key string"


def odd_vectors():
    """Random directions, each with copies at falling cosines, and vectors that link with nothing."""
    draw = np.random.default_rng(5)
    rows = []
    for group in range(12):
        base = draw.normal(size=64)
        for cosine in (1, 1, 0.999, 0.99, 0.985, 0.97, 0.95, 0.5):
            side = draw.normal(size=64)
            side -= side @ base / (base @ base) * base
            side *= np.linalg.norm(base) / np.linalg.norm(side)
            vector = (cosine * base + (1 - cosine**2) ** 0.5 * side) * draw.uniform(0.1, 10)
            rows.append((len(rows), vector.astype("f4").tolist(), group % 3))
    same = rows[0][1]
    odd = [None, [], [0.0] * 64, [None, *same[1:]], [float("nan"), *same[1:]], [float("inf"), *same[1:]], same[:8]]
    rows += [(200 + k, v, 0) for k, v in enumerate(odd)]
    return rows + [(300, same, None), (None, same, 0), rows[1]]


def test_vectors_link_as_in_all_pairs(spark):
    rows = odd_vectors()
    usable = {i: (v, g) for i, v, g in rows if i is not None and i < 200}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, (v, _) in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and usable[a][1] == usable[b][1] and unit[a] @ unit[b] >= 0.93]
    degree = Counter(x for pair in links for x in pair)
    component = roots(links, {i for i, _, _ in rows if i is not None}) | {None: None}
    got = link_vectors(spark.createDataFrame([(*r, "k") for r in rows], VECTORS)).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _, _ in rows)
    assert all(r.n_links <= degree[r.vec_id] and r.kept == (r.component_id in (r.vec_id, None)) for r in got)
    assert {r.vec_id: r.component_id for r in got} == component
    # Filters may miss a few links right at the limit.
    assert sum(r.n_links for r in got if r.vec_id != 1) >= 0.97 * sum(n for i, n in degree.items() if i != 1)


@pytest.mark.parametrize("rows", [1_000, 10**6, 10**9])
def test_filters_find_as_many_links_in_large_tables(rows):
    draw = np.random.default_rng(1)
    a, side = draw.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side -= np.sum(a * side, axis=1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)
    words, filters = code_size(rows, 32)
    codes = code(words, 32, 0), code(words, 32, 1)
    found = 0
    for k in range(0, 1500, 250):
        both = zip(*(best_filters(v[k : k + 250], codes, filters).tolist() for v in (a, b)))
        found += sum(not set(x).isdisjoint(y) for x, y in both)
    assert found >= 0.98 * 1500


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("split_bytes", [700, 32 << 20])
def test_archived_pages_read_back(spark, split_bytes):
    page = "<html>" + prose(1, 60) + "</html>"
    noise = "".join(chr(random.Random(k).randrange(32, 1 << 11)) for k in range(20_000))
    html = [page, "short", "short", None, "", page, noise, page + " ", "WARC/1.1\r\n\r\n" * 20, "\x1f\x8b\x08" * 60, page]
    rows = [(10 - k, f"https://example.org/ä b/{k}" if k % 3 else None, text, "c") for k, text in enumerate(html)]
    folder = scratch_dir(spark, "test-pages")
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2).write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: r for r in archived_pages(spark, folder, f"{folder}/warc", split_bytes).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, _, text, _ in rows:
        first[text] = min(i, first.get(text, i))
    for i, _, text, _ in rows:
        payload = (text or "").encode()
        original = first[text] if len(payload) >= 100 else i
        want = (len(payload), hashlib.sha256(payload).hexdigest(), "response" if original == i else "revisit", None if original == i else original)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want


def test_archives_in_a_store_that_only_spark_can_open(spark):
    folder = scratch_dir(spark, "test-store")
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i % 3) * 90) for i in range(50)], "page_id long, url string, html string")
    write_archive(pages, f"{folder}/warc")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.kept.link./in", folder)
    here, there = (sorted(map(tuple, read_archive(spark, place).collect())) for place in (f"{folder}/warc", "viewfs://kept/in/warc"))
    assert len(there) == 50 and there == here


def labelled(n: int):
    """Texts of which each fourth holds made-up abuse."""
    rows = [(k, prose(k, 40) + (" you utter blockhead, you vile dunce " if k % 4 == 0 else " ") + prose(-k, 20)) for k in range(1, n)]
    return rows, [(k, int(k % 4 == 0)) for k, _ in rows]


def test_toxic_texts_are_told_from_others_by_held_out_rows(spark):
    rows, marks = labelled(2000)
    docs = documents(spark, rows + [(None, None), (9000, ""), (9001, None)])
    got = score_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
    assert len(got) == len(rows) + 3 and got[0].asDict().keys() == {*docs.columns, "held_out", "score", "predicted"}
    held = [r for r in got if r.held_out and r.doc_id < 2000]
    assert len(held) > 300 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_a_joined_model_scores_like_a_held_one(spark, monkeypatch):
    rows, marks = labelled(800)
    marks = spark.createDataFrame(marks, "doc_id long, toxic int")
    docs, scores = documents(spark, rows + [(None, None), (9000, "")]), []
    monkeypatch.setattr(toxicity, "PORTION_BYTES", 50_000)
    for most in (toxicity.HELD_ROWS, 0):
        monkeypatch.setattr(toxicity, "HELD_ROWS", most)
        scores.append({r.doc_id: r.score for r in score_toxicity(docs, marks).collect()})
    assert len(scores[0]) == len(rows) + 2 and scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_sequences_that_no_text_had_are_judged_by_their_context(spark):
    counts = [(b"abcde", 1, 3, 0), (b"abcdf", 2, 2, 4), (b"xbcde", 2, 0, 2)]
    rows = [(int.from_bytes(g, "big"), f, t, o) for g, f, t, o in counts]
    model = toxicity._differences(spark.createDataFrame(rows, "gram long, fold long, toxic long, ordinary long")).toArrow()
    grams = np.array([int.from_bytes(g, "big") for g in (b"abcdz", b"xbcdz", b"qqqqq")])
    found = toxicity._look_up(grams, *toxicity._held(model))
    # After "abcd", toxic texts save 2 * 1.5 / 5 and ordinary ones 1.5 / 4; after "xbcd", all and 1.5 / 2.
    assert found[:, 0] == pytest.approx([np.log(0.6 / 0.375), np.log(1 / 0.75), 0])
    # Without the counts of fold 2, only toxic texts have "abcd", and none has "xbcd".
    assert found[:, 2] == pytest.approx([np.log(0.5), 0, 0])


def test_learned_and_new_documents_are_scored_alike(spark):
    rows, marks = labelled(1000)
    got = score_toxicity(documents(spark, rows), spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
    for held_out in (True, False):
        toxic = [r.predicted for r in got if r.held_out == held_out and r.doc_id % 4 == 0]
        clean = [r.predicted for r in got if r.held_out == held_out and r.doc_id % 4]
        assert sum(toxic) >= 0.95 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_the_two_highest_words():
    best, second = toxicity._two_highest(np.array([1.0, 5, 5, 2, 7, 3, 9]), np.array([0, 4, 5]))
    assert best.tolist() == [5, 7, 9] and second.tolist() == [5, -np.inf, 3]


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, None)]])
def test_without_toxic_labels_nothing_is_toxic(spark, marks):
    got = score_toxicity(documents(spark), spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
    assert len(got) == len(odd_texts()) and not any(r.predicted for r in got)


def test_pipeline_stages(spark):
    rows, marks = labelled(1000)
    folder = scratch_dir(spark, "test-corpus")
    odd = [(None if i is None else i + 5000, t) for i, t in odd_texts()]
    documents(spark, rows + odd).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        others = {(r.doc_id, r.lang, r.source, r.block, r.row, r.label) for r in docs.collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert name == "packing" or {(r.doc_id, r.lang, r.source, r.block, r.row, r.label) for r in docs.collect()} <= others
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
    toxic, copies, passages, mixed, packed = ids
    clean = {i for i, _ in rows if i % 4}
    assert len(clean - toxic) <= 0.03 * len(clean) and sum(i % 4 == 0 for i in toxic if i and i < 1000) <= 10
    assert {5001, 5002, 5003, 5004} & copies == {5001} and {5010, 5011} & copies == {5010}
    assert clean & toxic <= packed and passages == mixed == packed


def test_sequences_keep_the_mix_of_sources(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 256)
    monkeypatch.setattr(packing, "STRETCH_ROWS", 64)
    rows = [(k, prose(k, 20 + k % 50), "en", "small" if k % 10 == 0 else "large", 0, "b", "r", None) for k in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.saved(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    packed = sorted(corpus_pipeline.pack(spark, mixed, "").collect(), key=lambda r: r.sequence_id)
    assert sorted(r.doc_id for r in packed) == list(range(3000))
    # The small source weighs a quarter, so its 300 documents are spread over the first 1,200.
    shares = [sum(r.doc_id % 10 == 0 for r in packed[k : k + 256]) / 256 for k in range(0, 2560, 256)]
    assert all(abs(share - 0.25) < 0.08 for share in shares[:4]) and not any(shares[6:])
