"""Placement of documents in shards. All texts are made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from rivulet.llm import queries, shards


def check(rows, texts, count):
    """Row counts differ by one at most, slots have no gaps; returns the shards of each text."""
    slots = defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(count)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    where = defaultdict(Counter)
    for r in rows:
        where[texts[r["doc_id"]] or ""][r["shard"]] += 1
    return where


def test_equal_texts_share_a_shard(spark):
    texts = [f"text {i // 4} é" for i in range(300)] + [f"own {i}" for i in range(200)] + [None, "", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], "doc_id long, text string, shard int, KEY2 string").repartition(5)
    where = check(shards.place_texts(docs, 7).collect(), texts, 7)
    assert sum(len(v) > 1 for v in where.values()) <= 2
    again = shards.place_texts(docs.repartition(3), 7)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in shards.place_texts(docs, 7).collect()}


def test_a_text_that_fills_several_shards(spark):
    texts = ["same"] * 400 + [f"own {i}" for i in range(800)]
    where = check(shards.place_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 10).collect(), texts, 10)
    assert len(where["same"]) <= 7


def test_few_or_no_documents(spark):
    for texts in ([], ["a"], ["a", "a", "b"], ["same"] * 50):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        check(shards.place_texts(docs, 4).collect(), texts, 4)


def test_written_shards(spark, tmp_path):
    texts = [f"text {i // 2}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = queries.document_shards(spark, str(tmp_path))
    assert {(r["law"], r["grown_shard"]) for r in placed.collect()} == {("rows", None)}
    shards.write_shards(docs, placed, str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert {tuple(r) for r in out.select("doc_id", "text", "shard", "slot").collect()} == {
        (r["doc_id"], texts[r["doc_id"]], r["shard"], r["slot"]) for r in placed.collect()}
