"""Score texts by how likely a language model of the corpus finds them.

The model predicts each word in two factors: its class, by a maximum-entropy model whose features are
the word before, the pair before and the word before that (a skip), all hashed; and the word within its
class, by its count. The most frequent words are classes of their own, the others fall into classes by
their ending. Weights are trained on every text that may be learnt from: each partition takes gradient
steps on its own texts, and after each round the weights of all partitions are averaged.

Counts are exact (up to collisions of 64-bit hashes) and cover all of the training texts: partitions
ask for the total counts of just the words they hold, so no task needs the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm import text as tx
from rivulet.llm.exchange import answers, ask, expand, merged, names_in, one_list_each, opened, releasing, scatter, squeeze, to_bytes, with_answers
from rivulet.llm.frames import pack, unpack

FEATURES = 1 << 15
ENDINGS = 16
HEADS = 16
CLASSES = ENDINGS + HEADS
ROUNDS = 2
RATE = 0.3
_STEP = 4096
END = np.uint64(0x0E0D_0E0D_0E0D_0E00)
_RESULTS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])


def tokens(run: tx.Run) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words, one ``END`` after each text, and where each text starts.

    The lowest four bits of a name tell the class of the word's ending.
    """
    starts, ends, first = tx.word_spans(run, tx.VISIBLE.astype(np.uint8))
    sums = tx.prefix_sums(run.data, tx.FOLDED)
    endings = tx.span_hashes(sums, np.maximum(ends - 2, starts), ends) >> np.uint64(60)
    names = (tx.span_hashes(sums, starts, ends) & ~np.uint64(ENDINGS - 1)) | endings
    return np.insert(names, first[1:], END), first + np.arange(len(first))


def features(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every token the rows of its three features. Nothing is seen beyond the text's start."""
    one = np.concatenate([[END], names[:-1]])
    two = np.concatenate([[END], one[:-1]])
    two[first[:-1]] = END
    hashed = np.stack([one, two + np.uint64(1), one * np.uint64(0x9E3779B97F4A7C15) + two])
    return (tx.mix(hashed) >> np.uint64(49)).astype(np.int32)


@dataclass
class Counts:
    """Totals of the training tokens, and the most frequent of them."""

    total: int
    distinct: int
    heads: np.ndarray
    by_ending: np.ndarray  # tokens and distinct tokens of each ending, without the heads

    def classes(self, names: np.ndarray) -> np.ndarray:
        found = (names & np.uint64(ENDINGS - 1)).astype(np.int32)
        for k, head in enumerate(self.heads):
            found[names == head] = ENDINGS + k
        return found


def _class_scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probability of each class."""
    scores = weights[rows[0]]
    scores += weights[rows[1]]
    scores += weights[rows[2]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(texts: Iterable[pa.Array], counts: Counts, weights: np.ndarray) -> np.ndarray:
    """Gradient steps over all tokens, each weight slowed by its past gradients."""
    weights, past = weights.copy(), np.ones(FEATURES, np.float32)
    for column in texts:
        for run in tx.runs(column):
            names, first = tokens(run)
            every, classes = features(names, first), counts.classes(names)
            for at in range(0, len(names), _STEP):
                rows, wanted = every[:, at:at + _STEP], classes[at:at + _STEP]
                error = np.exp(_class_scores(weights, rows))
                error[np.arange(len(wanted)), wanted] -= 1
                for own in rows:
                    order = np.argsort(own)
                    start = np.flatnonzero(np.r_[True, np.diff(own[order]) > 0])
                    slope, touched = np.add.reduceat(error[order], start, axis=0), own[order[start]]
                    past[touched] += (slope ** 2).mean(axis=1)
                    weights[touched] -= RATE * slope / np.sqrt(past[touched])[:, None]
    return weights


def _texts(rows: bytes, text: str) -> pa.Table:
    table = opened(rows)
    return table.append_column("body", pc.struct_field(table["row"].combine_chunks(), text))


def _count(part: tuple[int, int], rows: pa.Table, buckets: int) -> Iterator[tuple]:
    """Ask for the totals of all words here, telling how often the training texts here have them."""
    learn = rows["learn"].combine_chunks().to_numpy(zero_copy_only=False)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for run in tx.runs(rows["body"].combine_chunks()):
        names, first = tokens(run)
        counted = np.repeat(learn[run.first:run.first + len(run)], np.diff(first))
        held.append(_add(names, counted.astype(np.int32)))
    yield from ask(part, "count", held, buckets, np.add, tell=np.asarray)


def _add(names: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(names, kind="stable")
    names = names[order]
    start = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
    return (names[start], np.add.reduceat(amounts[order], start)) if len(start) else (names, amounts)


def _totals(asked: Iterable[tuple]) -> Iterator[tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]]:
    """The questions of each bucket, all names in them, and their totals."""
    by_bucket: dict[int, list] = {}
    for _, (part, _, bucket, size, gaps, amounts) in asked:
        by_bucket.setdefault(bucket, []).append((part, names_in(size, gaps), expand(amounts, size, np.int64)))
    for bucket, questions in by_bucket.items():
        names, totals = _add(np.concatenate([q[1] for q in questions]), np.concatenate([q[2] for q in questions]))
        yield bucket, [(part, own) for part, own, _ in questions], names, totals


def _answer(asked: Iterable[tuple]) -> Iterator[tuple]:
    for bucket, questions, names, totals in _totals(asked):
        for part, own in questions:
            yield part[0], (part[1], bucket, len(own), squeeze(totals[np.searchsorted(names, own)].astype(np.int64)))


def _summary(asked: Iterable[tuple]) -> Iterator[tuple]:
    """Sizes by ending and the most frequent names of each bucket."""
    for _, _, names, totals in _totals(asked):
        seen = totals > 0
        names, totals = names[seen], totals[seen]
        ending = (names & np.uint64(ENDINGS - 1)).astype(int)
        top = np.argsort(-totals, kind="stable")[:HEADS]
        yield (np.stack([np.bincount(ending, totals, ENDINGS), np.bincount(ending, minlength=ENDINGS)]),
               list(zip(totals[top].tolist(), names[top].tolist(), strict=True)))


def _count_corpus(asked: RDD) -> Counts:
    def merge(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], sorted(a[1] + b[1], key=lambda h: (-h[0], h[1]))[:HEADS]

    sizes, top = asked.mapPartitions(_summary).treeReduce(merge) if not asked.isEmpty() else (np.zeros((2, ENDINGS)), [])
    rest = sizes.copy()
    for amount, name in top:
        rest[:, name % ENDINGS] -= amount, 1
    return Counts(int(sizes[0].sum()), int(sizes[1].sum()), np.array([name for _, name in top], np.uint64), rest)


def _result(rows: pa.Table, told: list[tuple], counts: Counts, weights: np.ndarray) -> Iterator[pa.Table]:
    body, asked = rows["body"].combine_chunks(), rows["row"].combine_chunks()
    each = [np.unique(tokens(run)[0]) for run in tx.runs(body)]
    names = merged([(own, np.zeros(len(own), np.int8)) for own in each])[0]
    del each
    totals = np.concatenate([expand(own, size, np.int64) for _, _, size, own in sorted(told)])
    space = np.append(np.log10(np.maximum(counts.by_ending.sum(axis=0) + 1, 1)), np.zeros(HEADS))
    for run in tx.runs(body):
        own, first = tokens(run)
        held = totals[np.searchsorted(names, own)]
        seen, classes = np.log10(held + 1.0), counts.classes(own)
        every, chance = features(own, first), np.empty(len(own))
        for at in range(0, len(own), _STEP):
            part = _class_scores(weights, every[:, at:at + _STEP])
            chance[at:at + _STEP] = part[np.arange(len(part)), classes[at:at + _STEP]]
        within = np.where(classes < ENDINGS, seen, 0) - space[classes]
        size = np.diff(first)
        add = lambda values: tx.sums_by_text(values, first)
        columns = [size, add(held > 0).astype(np.int64), np.full(len(run), counts.total),
                   add(seen) - size * np.log10(counts.total + counts.distinct + 1), add(chance / np.log(10) + within)]
        yield pa.Table.from_arrays([asked.slice(run.first, len(run)), *map(pa.array, columns)], ["row", *_RESULTS.names])


def _learn(parts: RDD, text: str, counts: Counts) -> np.ndarray:
    """Average the weights that the partitions reach, round by round, each on its share of the texts."""
    sc, weights = parts.context, np.zeros((FEATURES, CLASSES), np.float32)
    for number in range(ROUNDS):
        start = sc.broadcast(weights)

        def steps(held: Iterator[list], number: int = number, start=start) -> Iterator[tuple]:
            seen = [0]

            def texts() -> Iterator[pa.Array]:
                for table in (_texts(rows, text) for blocks in held for rows in blocks):
                    turn = np.arange(len(table)) % ROUNDS == number
                    yield table["body"].combine_chunks().filter(pc.and_(table["learn"].combine_chunks(), pa.array(turn)))
                    seen[0] += int(turn.sum())

            moved = train(texts(), counts, start.value)
            if seen[0]:
                for k, piece in enumerate(np.split(moved, 16)):
                    yield k, (piece, seen[0])

        def weigh(a: tuple, b: tuple) -> tuple:
            both = max(1, a[1] + b[1])
            return (a[0] * (a[1] / both) + b[0] * (b[1] / both)).astype(np.float32), a[1] + b[1]

        pieces = dict(parts.mapPartitions(lambda held, steps=steps: releasing(steps(held))).reduceByKey(weigh, 16).collect())
        weights = np.concatenate([pieces[k][0] for k in sorted(pieces)]) if pieces else weights
    return weights


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every document.

    Tokens are the words between blanks, A-Z lower-cased, and one end for each text; null counts as an
    empty text. The model learns from rows where ``learn`` is true. ``n_known`` counts tokens that the
    training texts hold, ``train_tokens`` is the number of their tokens. Both scores are the log10
    probability of the whole text: ``base_score`` from add-one counts alone, ``score`` from the model.
    An empty table gives an empty result. Input columns that carry a name of an added column are
    replaced. The input is read several times and must give the same rows each time, as files do.
    """
    spark = docs.sparkSession
    packed = pack(docs, learn=F.coalesce(learn, F.lit(False)))
    if docs.isEmpty():
        return unpack(packed.select("row", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _RESULTS]), *_RESULTS.names)
    parts = one_list_each(packed)
    count, buckets = parts.getNumPartitions(), max(parts.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def first(part: int, held: Iterator[list]) -> Iterator[tuple]:
        return releasing(q for blocks in held for n, rows in enumerate(blocks) for q in _count((part, n), _texts(rows, text), buckets))

    asked = parts.mapPartitionsWithIndex(first).partitionBy(buckets, int)
    counts = _count_corpus(asked)
    weights = spark.sparkContext.broadcast(_learn(parts, text, counts))

    def last(held: Iterator[tuple]) -> Iterator[tuple]:
        return releasing((bytearray(to_bytes(table.to_batches())),) for blocks, told in held for n, rows in enumerate(blocks)
                         for table in _result(_texts(rows, text), [a for a in told if a[0] == n], counts, weights.value))

    scored = with_answers(parts, answers(asked, _answer, buckets, count)).mapPartitions(last)
    result = spark.createDataFrame(scored, "rows binary").mapInArrow(scatter, T.StructType([packed.schema["row"], *_RESULTS]))
    return unpack(result, *_RESULTS.names)
