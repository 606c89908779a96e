"""Corpus jobs against brute force and defined results on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import decontaminate, language, licenses, mixing, near_text, near_vectors, perplexity, quality, repeats, url_rules
from rivulet.llm.workers import ship_package

DOCS = "doc_id long, text string, lang string, source string, SIZE string"


@pytest.fixture(scope="module")
def docs(spark):
    """Two made-up languages, a near copy, an exact copy, a shared passage, and null, empty and letterless texts."""
    ship_package(spark)
    rng = random.Random(3)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["th", "er", "on", "in", "wh"], ["ch", "sch", "ei", "un", "zü"]
    texts = [make(one, 80) for _ in range(12)] + [make(two, 80) for _ in range(12)]
    passage = make(one, 30)
    texts[3] += " " + passage
    texts[5] = passage + " " + texts[5]
    texts += [texts[0], texts[1] + " neu", None, "", "123 !!", "a"]
    rows = [(i, t, "xx" if i < 12 else "yy" if i < 24 else None, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id").checkpoint()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_are_looked_up_in_even_buckets():
    words = random.Random(5)
    texts = [" ".join(str(words.random()) for _ in range(200)) for _ in range(40)]
    block = repeats._Texts(pa.table({"key": range(40), "row": pa.array([{"text": t} for t in texts])}), "text", 50)
    sizes = [question[3] for _, question in repeats._Finder(50, 32).first((0, 0), block) if question[1] == "bucket"]
    assert len(sizes) == 32 and max(sizes) < 2 * sum(sizes) / 32


def test_repeats_match_brute_force(docs):
    got, earlier = by_id(repeats.remove_repeats(docs)), set()
    for key, row in sorted(got.items()):
        data = (row["text"] or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, s in enumerate(strings):
            if s in earlier:
                gone[p:p + 50] = b"\1" * 50
        earlier.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    assert got[24]["n_removed"] == got[24]["n_bytes"] > 0 and got[5]["n_removed"] > 100


def test_near_copies(docs):
    got = by_id(near_text.group_near_copies(docs))
    assert {k: r["group_id"] for k, r in got.items() if r["group_id"] != k} == {24: 0, 25: 1}
    left = near_text.drop_near_copies(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(got) - {24, 25}


def test_copies_that_only_resemble_the_original_are_one_group(spark):
    """300 made-up copies with five other words each: 0.84 like the original, 0.71 like each other."""
    rng = random.Random(8)
    original = [rng.randrange(10**9) for _ in range(300)]
    texts = [original]
    for _ in range(300):
        copy = list(original)
        for place in range(10, 285, 55):
            copy[place + rng.randrange(40)] = rng.randrange(10**9)
        texts.append(copy)
    first, one, other = (near_text.shingles(np.array(t, np.uint64)) for t in texts[:3])
    assert near_text.alignment(first, one, 0.8) and not near_text.alignment(one, other, 0.8)
    rows = spark.createDataFrame([(i, " ".join(f"w{n}" for n in t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["group_size"] for r in near_text.group_near_copies(rows).collect()} == {301}


def test_alignment_respects_order():
    a = np.arange(1, 101, dtype=np.uint64)
    assert near_text.alignment(a, a, 0.8) == 1
    assert near_text.alignment(a, np.roll(a, 50), 0.8) == 0
    assert near_text.alignment(a, a[:80], 0.8) == pytest.approx(0.8)


def test_leaks_match_brute_force(spark, docs):
    words = docs.filter("doc_id = 3").first()["text"].split()
    items = [("a", "X, " + " ".join(words[5:20]).upper()), ("b", "nowhere to be found"), ("c", "123"), (None, None), ("c", "123")]
    got = by_id(decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")))
    assert (got[3]["items"], got[3]["n_hit"]) == (["a"], 15) and (got[28]["items"], got[28]["n_hit"]) == (["c"], 1)
    span = got[3]["spans"][0]
    assert got[3]["text"][span["start"]:span["end"]] == " ".join(words[5:20])
    assert sum(r["n_hit"] > 0 for r in got.values()) == 2


def test_mix_meets_its_targets(docs):
    rows = mixing.draw_mix(docs, mixing.cycling_weights([1, 2, 3])).collect()
    assert sum(r["size"] for r in rows) == sum(len((r["text"] or "").split()) for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 45
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    whole = mixing.draw_mix(docs, mixing.tempered_weights(0.7), fraction=None)
    assert whole.filter("size > 0 AND taken = 0").count() == 0
    assert mixing.write_order(whole).count() == sum(len(r["shards"]) for r in whole.collect())


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("org", "/fr/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://x.A.net/en/1?q": "a.net/en/", "http://a.net/de": "net/", "ftp://b.org/fr/": "org/fr/", "http://borg/fr/": None,
             "http://planet/": None, "no address": None, None: None, "http://net": None}
    got = url_rules.judge_urls(spark.createDataFrame([(u, "kept") for u in cases], "url string, Host string"), rules).collect()
    assert {r["url"]: r["rule"] for r in got} == cases


def test_licenses(spark):
    cases = {"Under the MIT License, or the mit license": (2, "mit", "mit"), "Licensed under CC BY-NC 4.0": (1, "cc-by", "cc-by,cc-by-nc"),
             "mit licenses": (0, "", ""), "GNU Lesser General Public License": (0, "", "lgpl"), None: (0, "", ""), "": (0, "", "")}
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r["text"]: (len(r["places"]), ",".join(r["phrase_labels"]), ",".join(r["labels"])) for r in got} == cases


def test_languages_and_quality(docs):
    model = language.train_language(docs)
    got = {r[0]: r[1] for r in docs.select("doc_id", language.predict_language(model, docs).alias("f")).collect()}
    assert all(got[i]["lang"] == ("xx" if i < 12 else "yy") for i in range(24))
    assert {got[i]["lang"] for i in (26, 27, 28)} == {"und"}
    marked = docs.withColumn("quality", (docs["doc_id"] < 12).cast("int")).filter("doc_id < 24")
    fitted = quality.train_quality(docs, marked)
    scores = dict(docs.select("doc_id", quality.quality_score(fitted, docs)).collect())
    assert min(scores[i] for i in range(12)) > max(scores[i] for i in range(12, 24))


def test_documents_stay_if_no_language_can_be_learnt(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = by_id(corpus_pipeline.keep_known_languages(spark, unlabelled, ""))
    assert set(left) == {*range(26), 29} and {r["lang"] for r in left.values()} == {"und"}


def test_likelihoods(docs):
    rows = perplexity.score_texts(docs, docs["doc_id"] < 20).collect()
    tokens = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""), None] for r in rows}
    known = {t for k, own in tokens.items() if k < 20 for t in own}
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in known for t in own)) and r["score"] < 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + 0.05 * rng.standard_normal(16)).tolist(), 1) for i in range(20)]
    rows += [(i, rng.standard_normal(16).tolist(), 1) for i in range(20, 60)]
    rows += [(60, rows[0][1], 1), (61, rows[0][1], 2), (62, [0.0] * 16, 1), (63, [float("nan")] * 16, 1), (64, None, 1), (65, rows[0][1], None)]
    got = {r[0]: tuple(r)[1:] for r in near_vectors.group_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(got[i] == (20, 0, i == 0) for i in [*range(20), 60])
    assert all(got[i] == (0, i, True) for i in range(61, 66))


def test_linked_clusters_equal_brute_force(spark, monkeypatch):
    """Pairs of tight clusters, each larger than a neighbour list, that are linked with each other; the audit sees few."""
    monkeypatch.setattr(near_vectors, "AUDITED", 4)
    rng, rows = np.random.default_rng(5), []
    unit = lambda v: v / np.linalg.norm(v)
    for _ in range(40):
        centre, side = unit(rng.standard_normal(32)), unit(rng.standard_normal(32))
        for shift in (0.0, 0.3):
            rows += [unit(centre + shift * side + 0.01 * rng.standard_normal(32)) for _ in range(12)]
    rows += [unit(rng.standard_normal(32)) for _ in range(1000)]
    near = np.array(rows) @ np.array(rows).T >= 0.93
    least = np.arange(len(rows))
    while True:
        lower = np.array([least[n].min() for n in near])
        if (lower == least).all():
            break
        least = lower
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.group_near_vectors(table).collect()}
    assert got == {i: (near[i].sum() - 1, least[i]) for i in range(len(rows))}
    assert near_vectors.group_near_vectors(table.limit(0)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == perplexity.score_texts(none, none["doc_id"] > 0).count() == 0
    assert near_text.drop_near_copies(none).count() == mixing.draw_mix(none, mixing.cycling_weights([1])).count() == 0
    assert language.train_language(none).languages == []


def test_language_model_runs_once_per_document(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and kept.columns == docs.columns
