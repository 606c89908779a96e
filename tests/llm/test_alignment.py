"""Tokenizer alignment against a plain comparison of token spans. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import alignment
from rivulet.llm.workers import ship_package

#: Null, empty, blanks that one tokenizer joins, a special token's name, long runs, and repeated texts.
TEXTS = [None, "", "the thing and the other thing", "the thing", "the thing", "two  blanks", "<|endoftext|> is plain", "größer ▁ 漢字 🚲",
         "a" * 5000, " " * 5000, "word " * 3000, "line\nline\ttab", "don't 12345 ... stop"]


@pytest.fixture(scope="module")
def files():
    return alignment.tokenizer_path("byte_bpe_50k.json"), alignment.tokenizer_path("piece_bpe_32k.model")


def spans(ids, tokens):
    out, end = [], 0
    for i in ids:
        out.append((end, end + len(tokens[i]), i))
        end = out[-1][1]
    return out


def compare(text, tokenizers):
    """Groups and links of one text, by looking at every pair of tokens near each other."""
    cut = [spans(t.encode([text])[0], t.tokens) if text else [] for t in tokenizers]
    spelled = [b"".join(t.tokens[i] for *_, i in c) for t, c in zip(tokenizers, cut, strict=True)]
    if not text or spelled != [b" " + text.encode()] * 2:
        return [], []
    links, first = [], 0
    for start, end, a in cut[0]:
        while cut[1][first][1] <= start:
            first += 1
        for s, _, b in cut[1][first:]:
            if s >= end:
                break
            links.append((a, b))
    ends = sorted({e for _, e, _ in cut[0]} & {e for _, e, _ in cut[1]})
    groups = [tuple([i for _, e, i in side if low < e <= high] for side in cut) for low, high in zip([0, *ends], ends, strict=False)]
    return groups, links


def test_alignment_matches_span_comparison(spark, files):
    ship_package(spark)
    texts = [t for t in TEXTS if len(t or "") < 5001 or t.startswith("word")]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a string, block int").repartition(3)
    aligned = alignment.align_texts(docs, *files)
    got = {r["doc_id"]: r for r in alignment.add_pair_counts(aligned, alignment.piece_count(files[1])).collect()}
    tokenizers = [kind(open(path, "rb").read()) for kind, path in zip((alignment.ByteTokenizer, alignment.PieceTokenizer), files, strict=True)]
    wanted = [compare(t, tokenizers) for t in texts]
    counts = Counter(p for _, links in wanted for p in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (groups, links) in enumerate(wanted):
        row = got[i]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row["n_groups"], row["n_links"], row["n_together"]) == (len(groups), len(links), sum(len(a) * len(b) for a, b in groups))
        assert (row["n_best"], row["count_sum"]) == (sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
    assert [i for i, (groups, _) in enumerate(wanted) if not groups][:2] == [0, 1] and len(got) == len(texts)


def test_alignment_of_an_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.add_pair_counts(alignment.align_texts(docs, *files), 32000).collect() == []


def test_document_digest(spark, files, tmp_path):
    from rivulet.llm import queries

    spark.createDataFrame([(1, "the thing"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.tokenizer_alignment(spark, str(tmp_path)).collect()}
    groups = alignment.align_texts(spark.createDataFrame([(1, "the thing")], "doc_id long, text string"), *files).select(F.col("groups")).first()[0]
    assert got[1]["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest() and got[2]["groups_sha256"] == ""
