"""Near words and usual spellings against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from rivulet.llm import spellings
from rivulet.llm.workers import ship_package


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def made_up_words() -> dict[str, int]:
    """A few hundred words from few letters, so that starts and ends are frequent and near words many."""
    rng = random.Random(5)
    found = {"".join(rng.choices("abé", k=rng.randint(1, 5))) + "".join(rng.choices(["abab", "ñañ", "aaaa"], k=rng.randint(1, 3))) for _ in range(700)}
    found |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "a", "b", "ab"}
    return {w: rng.choice([1, 2, 3, 30, 30, 400, 5000]) for w in sorted(found)}


def test_groups_match_all_pairs(spark):
    words = made_up_words()
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 10 * n else None
    table = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    got = {r["word"]: r for r in spellings.group_spellings(table).collect()}
    assert got.keys() == words.keys() and sum(f is not None for f in forms.values()) > 50
    for w, row in got.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert (row["form"], row["root"], row["n"], row["n_near"]) == (forms[w], root, words[w], len(near[w])), w
        assert row["form_n"] == (words[forms[w]] if forms[w] else None)


def test_words_are_counted_over_all_texts(spark):
    ship_package(spark)
    texts = ["Another WORDING, another×letter1another", None, "", "wording Étagère étagère short", "x" * 200_000, "anothe r"]
    docs = spark.createDataFrame([(t, 3) for t in texts], "text string, n int").repartition(3)
    got = {r["word"]: r["n"] for r in spellings.count_words(docs).collect()}
    assert got == {"another": 2, "wording": 2}
    assert spellings.count_words(docs, min_count=1).count() == 6
    assert spellings.group_spellings(spellings.count_words(docs.limit(0))).collect() == []
