"""Recognise licence notices in whole files.

The catalogue of notices is indexed by position: for each notice its rarest word (the highest
inverse document frequency over the catalogue) and where in the notice it stands. A file's words
are looked up in that index; each match proposes one place where the notice would have to start.
There its other words are compared at the same relative positions, and its key phrase has to stand
in full. Everything is an expression over the row's own words, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import lower_ascii, pack, unpack

#: Letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Wording of a licence notice; ``key`` is the part of it that has to stand in full."""

    label: str
    text: str
    key: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("gpl", "gnu general public license", "gnu general public license"),
    Notice("apache", "apache license", "apache license"),
    Notice("cc-by", "cc by", "cc by"),
    Notice("mit", "mit license", "mit license"),
)

#: Further wordings, by which files are labelled that don't use these phrases.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
           " and associated documentation files", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
           " provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("bsd", "bsd license", "bsd license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without"
           " fee is hereby granted", "permission to use copy modify"),
    Notice("apache", "licensed under the apache software license", "apache software license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license", "gnu affero general public license"),
    Notice("cc-by", "creative commons attribution", "creative commons attribution"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal", "cc0"),
)


def rare_words(notices: tuple[Notice, ...]) -> list[tuple[str, int]]:
    """For each notice the word of its key phrase with the highest IDF, and its place in the notice."""
    split = [n.text.split() for n in notices]
    held = Counter(w for words in split for w in set(words))
    out = []
    for notice, words in zip(notices, split, strict=True):
        start = next(i for i in range(len(words)) if " ".join(words[i:]).startswith(notice.key))
        places = range(start, start + len(notice.key.split()))
        best = max(places, key=lambda i: (math.log(len(notices) / held[words[i]]), len(words[i]), -i))
        out.append((words[best], best))
    return out


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _postings(notices: tuple[Notice, ...]) -> Column:
    """Map from rare word to the notices it looks up."""
    index: dict[str, list[Column]] = {}
    for notice, (word, place) in zip(notices, rare_words(notices), strict=True):
        before = len(notice.text.split(notice.key)[0].split())
        index.setdefault(word, []).append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(place).alias("place"), _strings(notice.text.split()).alias("words"),
            F.lit(before).alias("before"), _strings(notice.key.split()).alias("key")))
    return F.create_map(*[c for word, found in index.items() for c in (F.lit(word), F.array(*found))])


def _matches(words: Column, notices: tuple[Notice, ...]) -> Column:
    """Places where a notice's key phrase stands, with the share of the notice's words in place."""
    index = _postings(notices)
    rare = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda w: F.map_contains_key(index, w["word"]))
    proposed = F.flatten(F.transform(rare, lambda w: F.transform(
        F.element_at(index, w["word"]), lambda n: F.struct((w["at"] - n["place"]).alias("start"), n.alias("notice")))))

    def stands(m: Column) -> Column:
        first = m["start"] + m["notice"]["before"]
        return (first >= 0) & (F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(m["notice"]["key"])) == m["notice"]["key"])

    def share(m: Column) -> Column:
        agree = F.filter(m["notice"]["words"], lambda w, k: F.get(words, m["start"] + k) == w)
        return F.size(agree) / F.size(m["notice"]["words"])

    return F.transform(F.filter(proposed, stands), lambda m: F.struct(
        m["start"].cast("long").alias("start"), m["notice"]["label"].alias("label"), share(m).alias("share")))


def scan_licenses(files: DataFrame, text: str = "text", phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES, min_share: float = 0.7) -> DataFrame:
    """Add ``n_words``, ``places``, ``phrase_labels``, ``labels`` and ``score`` to every file.

    ``places`` lists where a phrase's words stand one after the other, as ``(start, label, share)``
    with words counted from 0. ``labels`` adds those of notices of which at least ``min_share`` of
    the words stand in place and the key phrase stands in full. ``score`` is the best share found,
    else 0. Null and empty texts have no words. Repeated rows are scanned one by one; an empty
    table gives an empty result. Input columns that carry a name of an added column are replaced.
    """
    anchors = sorted({w for w, _ in rare_words(phrases) + rare_words(notices)})
    words = F.regexp_extract_all(lower_ascii(F.col("body")), F.lit(WORD), F.lit(0))
    scanned = (
        pack(files, body=F.coalesce(F.col(text), F.lit("")))
        .select("row", "body", F.lower("body").alias("low"), F.regexp_count("body", F.lit(WORD)).cast("long").alias("n_words"))
        # only files that hold an index word anywhere need their words as a list
        .select("row", "n_words", F.when(reduce(or_, [F.contains(F.col("low"), F.lit(w)) for w in anchors]), words)
                .otherwise(F.array().cast("array<string>")).alias("words"))
        .select("row", "n_words", _matches(F.col("words"), phrases).alias("places"),
                F.filter(_matches(F.col("words"), notices), lambda m: m["share"] >= min_share).alias("more")))
    labels = lambda *found: F.array_sort(F.array_distinct(F.concat(*[F.transform(c, lambda m: m["label"]) for c in found])))
    return unpack(scanned.withColumns({
        "phrase_labels": labels("places"), "labels": labels("places", "more"),
        "score": F.coalesce(F.array_max(F.transform(F.concat("places", "more"), lambda m: m["share"])), F.lit(0.0))}),
        "n_words", "places", "phrase_labels", "labels", "score")
