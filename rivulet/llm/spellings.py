"""Group words that differ by a single letter, and find the usual spelling of rare ones.

Words are looked up in an index of variable-length grams: parts of a word that begin at its start or end at
its end, made longer until few words share them. The dictionary of the grams that are still frequent tells
how long. One edit can only affect the grams that reach it, so two near words share either the gram from the
start, or the gram up to the end, or, where the edit lies between the two, everything before and after it:
there the lists of two frequent grams have to be merged, which a key made of both does at once. Every list
is short, whatever the number of words, and each pair it proposes is verified by its edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

#: Letters of the Latin alphabet, with those of the Latin-1 block.
LETTERS = "A-Za-zÀ-ÿ"
#: Lengths of the grams that the dictionary is built for.
SHORTEST_GRAM, LONGEST_GRAM = 4, 9
#: Grams that more words share are frequent.
MOST_WORDS = 24
#: A usual spelling occurs at least this many times as often as the word.
RATIO = 10

_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def count_words(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times or more, and how often: ``word``, ``n``.

    A word is a maximal run of ``LETTERS`` with A-Z in lower case. Null counts as an empty text.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for value in batch.column(0):
                found.update(run.findall((value.as_py() or "").translate(_LOWER)))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(work, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _grams(word: Column) -> Column:
    """Both grams of each length, marked by the end of the word at which they are fixed."""
    sizes = F.sequence(F.lit(SHORTEST_GRAM), F.least(F.length(word), F.lit(LONGEST_GRAM)))
    return F.flatten(F.transform(sizes, lambda k: F.array(
        F.struct(k.alias("size"), F.lit(True).alias("at_start"), F.concat(F.lit("^"), F.left(word, k)).alias("gram")),
        F.struct(k.alias("size"), F.lit(False).alias("at_start"), F.concat(F.right(word, k), F.lit("$")).alias("gram")))))


def _with_reach(words: DataFrame) -> DataFrame:
    """Add the lengths from which on a word's grams are rare, ``head`` and ``tail``; longer than the word if none is."""
    long_enough = words.filter(F.length("word") >= SHORTEST_GRAM)
    grams = long_enough.select("word", F.explode(_grams(F.col("word"))).alias("g")).select("word", "g.*")
    frequent = grams.groupBy("gram").count().filter(F.col("count") > MOST_WORDS).select("gram")
    reach = grams.join(frequent, "gram").groupBy("word").agg(
        F.max(F.when(F.col("at_start"), F.col("size"))).alias("head"), F.max(F.when(~F.col("at_start"), F.col("size"))).alias("tail"))
    # beyond the longest gram in the dictionary nothing is known to be rare
    rare_from = lambda size: F.when(F.coalesce(size, F.lit(0)) >= LONGEST_GRAM, F.length("word") + 1).otherwise(
        F.greatest(F.coalesce(size, F.lit(0)) + 1, F.lit(SHORTEST_GRAM))).cast("int")
    return words.join(reach, "word", "left").select("word", "n", rare_from(F.col("head")).alias("head"), rare_from(F.col("tail")).alias("tail"))


def _keys(words: DataFrame) -> DataFrame:
    """The lists in which each word stands: its rare grams, and for edits that both leave out, the rest of the word."""
    word, length = F.col("word"), F.length("word")
    first = F.greatest(length - F.col("tail"), F.lit(0))  # an edit further left leaves the rare end whole
    last = F.least(F.col("head") - 1, length - 1)  # an edit further right leaves the rare start whole
    between = F.when(first <= last, F.transform(F.sequence(first, last), lambda p: F.concat(F.left(word, p), F.substring(word, p + 2, length))))
    rest = F.array_distinct(F.array_append(F.coalesce(between, F.array().cast("array<string>")), word))
    keys = F.array_compact(F.concat(
        F.array(F.when(F.col("head") <= length, F.concat(F.lit("^"), F.left(word, F.col("head")))),
                F.when(F.col("tail") <= length, F.concat(F.right(word, F.col("tail")), F.lit("$")))), rest))
    return words.select("word", "n", "head", "tail", F.explode(keys).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct words as ``word`` and their counts as ``n``. Each pair comes once, as ``a``,
    ``a_n``, ``b`` and ``b_n`` with ``a`` before ``b``. Null words and words of fewer than
    ``SHORTEST_GRAM`` letters are compared too, the latter by the rest of the word alone.
    """
    keys = _keys(_with_reach(words.filter("word is not null")))
    one, two = (keys.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "head", "tail")]) for side in "ab")
    head = lambda side: F.left(f"{side}_word", F.col(f"{side}_head"))
    tail = lambda side: F.right(f"{side}_word", F.col(f"{side}_tail"))
    # a pair that shares more than one list counts in the first of them only
    by_head, by_tail = head("a") == head("b"), tail("a") == tail("b")
    first_list = (F.when(F.col("key").startswith("^"), F.lit(True)).when(by_head, F.lit(False))
                  .when(F.col("key").endswith("$"), F.lit(True)).otherwise(~by_tail))
    close = F.levenshtein("a_word", "b_word", 1) == 1
    return (one.join(two, "key").filter((F.col("a_word") < F.col("b_word")) & first_list & close)
            .select(F.col("a_word").alias("a"), "a_n", F.col("b_word").alias("b"), "b_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word up to the last: ``word``, ``root``, for words that have a form.

    Every step leads to a word at least ``RATIO`` times as frequent, so the most frequent one limits the
    number of steps; each round doubles how far they reach.
    """
    links = forms.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    most, steps = forms.agg(F.max("n")).first()[0] or 1, 1
    while RATIO ** steps <= most:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return links


def group_spellings(words: DataFrame) -> DataFrame:
    """The usual spelling of each word.

    ``words`` has distinct words as ``word`` and their counts as ``n``. Added are ``n_near``, the number of
    words one letter away; ``form``, the most frequent of these (the first in code-point order among equals)
    if it occurs at least ``RATIO`` times as often, with its count ``form_n``; and ``root``, where following
    the forms ends, the word itself if it has none. An empty table gives an empty result; null words go.
    """
    checkpoint_root(words.sparkSession)
    words = words.filter("word is not null").select("word", "n").checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= RATIO * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")).checkpoint()
    return (forms.join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
