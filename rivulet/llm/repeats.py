"""Remove passages that already stand in an earlier document, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller
key. Suffixes are told apart in two steps, as in bucket-pointer refinement. First every suffix falls
into the bucket of its first half ``length`` bytes; only buckets that two documents share can hold a
match. There a suffix is refined by the identifier of the bucket found half a length further on, which
the first step has made for every offset: the two identifiers together name the full ``length`` bytes.

For the first step a sample is enough: of the offsets in each string of ``length`` bytes the one with
the smallest identifier is looked up, so equal strings look up the same one. Identifiers are 64-bit
hashes. Each block of texts asks about each identifier once, however often it occurs, and gets one
bit back, so common passages are no burden. Blocks are dealt over the tasks once, and each step takes one
block with its answers at a time. No step hands its rows from one Python worker to another, so each task
needs a single worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from rivulet.llm import text as tx
from rivulet.llm.exchange import ask, expand, give_back, merged, names_in, opened, to_bytes
from rivulet.llm.frames import pack, unpack

_RESULTS = T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()), T.StructField("kept_text", T.StringType())])
_NO_KEY = np.iinfo(np.int64).max
#: Where passages repeat, every offset of a block gets a name, which takes many times its size in memory.
_BLOCK_BYTES = 2 << 20
#: A task answers so many buckets, one after the other, and unpacks only the one at hand.
_BUCKETS_A_TASK = 4
#: A block is named by the partition that it comes from and its number there.
_BLOCK = [("part", pa.int32()), ("block", pa.int32())]
_BLOCKS = pa.schema([*_BLOCK, ("rows", pa.binary())])
_QUESTIONS = pa.schema([*_BLOCK, ("topic", pa.string()), ("bucket", pa.int32()), ("size", pa.int64()), ("names", pa.binary()), ("numbers", pa.binary())])
_ANSWERS = pa.schema([*_BLOCK, ("topic", pa.string()), ("bucket", pa.int32()), ("size", pa.int64()), ("bits", pa.binary())])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class _Texts:
    """The texts of one block, and what their strings are called."""

    def __init__(self, batch: pa.Table, text: str, length: int):
        self.length, self.half = length, (length + 1) // 2
        keys = batch["key"].combine_chunks().fill_null(_NO_KEY).to_numpy(zero_copy_only=False)
        self.keys, ranks = np.unique(keys, return_inverse=True)
        self.ranks = ranks.astype(np.int32)  # of each text's key among the block's
        self.rows = batch["row"].combine_chunks()
        self.texts = pc.struct_field(self.rows, text)
        self._samples: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def runs(self) -> Iterator[tuple[tx.Run, np.ndarray]]:
        for run in tx.runs(self.texts):
            yield run, tx.prefix_sums(run.data, tx.EXACT)

    def wholes(self) -> np.ndarray:
        """A number for each whole text."""
        return np.concatenate([tx.span_hashes(sums, run.bounds[:-1], run.bounds[1:]) + np.diff(run.bounds).astype(np.uint64)
                               for run, sums in self.runs()] or [np.zeros(0, np.uint64)])

    def sampled(self, run: tx.Run, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled offsets and the identifiers of the half-length strings there."""
        if run.first not in self._samples:
            self._samples[run.first] = self._sample(run, sums)
        return self._samples[run.first]

    def forget_samples(self) -> None:
        self._samples.clear()

    def _sample(self, run: tx.Run, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(run.data) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        names = tx.every_span(sums, self.half)
        width = self.length - self.half + 1
        order = (names >> np.uint64(32)).astype(np.uint32)
        least = _sliding(order, width, np.minimum)
        padded = np.concatenate([np.zeros(width - 1, np.uint32), least, np.zeros(width - 1, np.uint32)])
        at = np.flatnonzero(_sliding(padded, width, np.maximum) == order)
        ends = run.bounds[1:][np.searchsorted(run.bounds[1:], at, side="right")]
        at = at[at + self.half <= ends]
        return at.astype(np.int32 if len(run.data) < 1 << 31 else np.int64), tx.mix(names[at])  # else small ones would fill the first bucket

    def suspects(self, run: tx.Run, sums: np.ndarray, shared: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Offsets whose full string holds a shared identifier, the names of these strings, and their texts."""
        at, names = self.sampled(run, sums)
        at = at[_found(names, shared)]
        change = np.zeros(len(run.data) + 1, np.int32)
        np.add.at(change, np.maximum(at - (self.length - self.half), 0), 1)
        np.add.at(change, at + 1, -1)
        starts = np.flatnonzero(np.cumsum(change) > 0)
        owner = np.searchsorted(run.bounds[1:], starts, side="right")
        fits = (starts + self.length <= run.bounds[1:][owner]) & ~skip[run.first + owner]
        starts, owner = starts[fits], owner[fits]
        later = starts + self.length - self.half
        names = (tx.span_hashes(sums, starts, starts + self.half) * np.uint64(0x9E3779B97F4A7C15)
                 + tx.span_hashes(sums, later, later + self.half))
        return starts, tx.mix(names), run.first + owner


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _least(names: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, with their smallest and largest rank."""
    order = np.argsort(names, kind="stable")
    names, ranks = names[order], ranks[order]
    start = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
    if not len(start):
        return names, ranks, ranks
    return names[start], np.minimum.reduceat(ranks, start), np.maximum.reduceat(ranks, start)


def _answer(asked: Iterable[tuple]) -> Iterator[tuple]:
    """For each name asked about: does another block know it, with a smaller key if keys are given?"""
    topics: dict[tuple, list] = {}
    for _, (part, topic, bucket, size, gaps, keys) in asked:
        topics.setdefault((topic, bucket), []).append((part, size, gaps, keys))
    for (topic, bucket), questions in topics.items():
        questions.sort(key=lambda q: q[0])
        names = [names_in(size, gaps) for _, size, gaps, _ in questions]
        sizes = [len(n) for n in names]
        every = np.concatenate(names)
        order = np.argsort(every, kind="stable")
        start = np.flatnonzero(np.r_[True, every[order][1:] != every[order][:-1]])
        if questions[0][3] is None:
            ranked = np.repeat(np.diff(np.r_[start, len(every)]) > 1, np.diff(np.r_[start, len(every)]))
        else:
            keys = np.concatenate([expand(k, size, np.int64) for _, size, _, k in questions])[order]
            ranked = np.repeat(np.minimum.reduceat(keys, start), np.diff(np.r_[start, len(every)])) < keys
        yes = np.empty(len(every), bool)
        yes[order] = ranked
        for (part, *_), own in zip(questions, np.split(yes, np.cumsum(sizes)[:-1]), strict=True):
            yield part[0], (part[1], topic, bucket, len(own), np.packbits(own).tobytes())


def _read(answers: list[tuple], topic: str) -> np.ndarray:
    """The answers to one topic, in the order of the sorted names."""
    own = sorted((bucket, size, bits) for _, t, bucket, size, bits in answers if t == topic)
    return np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for _, size, bits in own]
                          or [np.zeros(0, bool)])


class _Finder:
    """The steps on one block; each returns questions, and takes the answers to those before it."""

    def __init__(self, length: int, buckets: int):
        self.length, self.buckets = length, buckets

    def _buckets_of(self, texts: _Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sampled identifiers run by run, with their smallest and largest rank."""
        found = []
        for run, sums in texts.runs():
            at, names = texts.sampled(run, sums)
            found.append(_least(names, texts.ranks[run.first + np.searchsorted(run.bounds[1:], at, side="right")]))
        return found

    def _shared(self, texts: _Texts, answers: list[tuple]) -> np.ndarray:
        """Sampled identifiers that two keys share, here or elsewhere."""
        found = self._buckets_of(texts)
        names, least = merged([(names, least) for names, least, _ in found])
        here = least < merged([(names, most) for names, _, most in found], np.maximum)[1]
        return names[_read(answers, "bucket") | here]

    def first(self, part: tuple[int, int], texts: _Texts) -> Iterator[tuple]:
        yield from ask(part, "bucket", [f[:2] for f in self._buckets_of(texts)], self.buckets)
        yield from ask(part, "copy", [_least(texts.wholes(), texts.ranks)[:2]], self.buckets, tell=texts.keys.take)

    def _refined(self, texts: _Texts, answers: list[tuple]) -> tuple[np.ndarray, Iterator[tuple]]:
        """Texts that copy an earlier one, and the suspects of the others run by run."""
        shared = self._shared(texts, answers)
        wholes = texts.wholes()
        copied, earliest, _ = _least(wholes, texts.ranks)
        place = np.searchsorted(copied, wholes)
        copies = _read(answers, "copy")[place] | (earliest[place] < texts.ranks) if len(wholes) else np.zeros(0, bool)
        return copies, ((run, *texts.suspects(run, sums, shared, copies)) for run, sums in texts.runs())

    def second(self, part: tuple[int, int], texts: _Texts, answers: list[tuple]) -> Iterator[tuple]:
        _, suspects = self._refined(texts, answers)
        strings = [_least(names, texts.ranks[owners])[:2] for _, _, names, owners in suspects]
        yield from ask(part, "string", strings, self.buckets, tell=texts.keys.take)

    def result(self, texts: _Texts, answers: list[tuple]) -> Iterator[pa.Table]:
        copies, suspects = self._refined(texts, answers)
        found, strings = [], []
        for run, starts, own, owners in suspects:
            found.append((run, starts.astype(np.int32 if len(run.data) < 1 << 31 else np.int64), own))
            strings.append(_least(own, texts.ranks[owners])[:2])
        texts.forget_samples()
        names, least = merged(strings)
        del strings
        earlier = _read(answers, "string")
        for run, starts, own in found:
            owners = run.first + np.searchsorted(run.bounds[1:], starts, side="right")
            place = np.searchsorted(names, own)
            gone = starts[earlier[place] | (least[place] < texts.ranks[owners])] if len(own) else starts
            change = np.zeros(len(run.data) + 1, np.int32)
            np.add.at(change, gone, 1)
            np.add.at(change, gone + self.length, -1)
            covered = np.cumsum(change[:-1]) > 0
            rows = []
            for k, (a, b) in enumerate(zip(run.bounds[:-1], run.bounds[1:], strict=True)):
                lost = covered[a:b]
                if copies[run.first + k] and b - a >= self.length:
                    lost = np.ones(b - a, bool)
                kept = run.data[a:b][~lost].tobytes()
                spans = int(lost[:1].sum()) + int((lost[1:] & ~lost[:-1]).sum())
                rows.append((int(b - a), int(lost.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.Table.from_arrays([texts.rows.slice(run.first, len(run)), *columns], ["row", *_RESULTS.names])


def _cut(batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES) -> Iterator[bytes]:
    """Rows as compressed blocks, none much larger than asked for unless a single row is."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * block_bytes // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size >= block_bytes:
                yield to_bytes(held).to_pybytes()
                held, size = [], 0
    if held:
        yield to_bytes(held).to_pybytes()


def _rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Rows as a table, with the memory that making them took given back."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    del columns
    give_back()
    return table


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for n, rows in enumerate(_cut(batches)):
        yield from _table([(part, n, rows)], _BLOCKS).to_batches()


def _asked(questions: Iterable[tuple]) -> pa.Table:
    return _table(((*part, *question) for _, (part, *question) in questions), _QUESTIONS)


def _answered(asked: pa.Table) -> pa.Table:
    """Answers to all questions of a bucket."""
    questions = ((bucket, ((part, block), topic, bucket, *names)) for part, block, topic, bucket, *names in _rows(asked))
    return _table(((part, *answer) for part, answer in _answer(questions)), _ANSWERS)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text`` to every document.

    Strings are judged on the texts as they come in, not on what is left, and never reach across
    documents. ``n_spans`` counts the removed stretches. ``kept_text`` leaves out halves of characters
    that a cut may produce; the hash covers all kept bytes. Null and empty texts have no bytes. Rows with
    the same key don't remove from each other; a null key counts as the largest. An empty table gives an
    empty result. ``key`` is a whole number. Input columns that carry a name of an added column are
    replaced. The input may be read more than once and must give the same rows each time, as files do.
    """
    spark = docs.sparkSession
    packed = pack(docs, key=F.col(key).cast("long"))
    if docs.isEmpty():
        return unpack(packed.select("row", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _RESULTS]), *_RESULTS.names)
    buckets = max(packed.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    finder = _Finder(length, buckets * _BUCKETS_A_TASK)
    questions, answers = from_arrow_schema(_QUESTIONS), from_arrow_schema(_ANSWERS)

    def held(block: pa.Table) -> _Texts:
        return _Texts(opened(block["rows"][0].as_buffer()), text, length)

    def told(known: pa.Table) -> list[tuple]:
        return list(_rows(known.drop_columns("part")))

    def first(name: tuple, block: pa.Table) -> pa.Table:
        return _asked(finder.first(tuple(n.as_py() for n in name), held(block)))

    def second(name: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
        return _asked(finder.second(tuple(n.as_py() for n in name), held(block), told(known)))

    def last(block: pa.Table, known: pa.Table) -> pa.Table:
        found = pa.concat_tables(finder.result(held(block), told(known)))
        give_back()
        return found

    def answered(asked: DataFrame) -> DataFrame:
        return asked.groupBy("topic", "bucket").applyInArrow(_answered, answers).repartition("part", "block")

    blocks = packed.mapInArrow(_blocks, from_arrow_schema(_BLOCKS)).groupBy("part", "block")
    shared = answered(blocks.applyInArrow(first, questions))
    known = shared.unionByName(answered(blocks.cogroup(shared.groupBy("part", "block")).applyInArrow(second, questions)))
    schema = T.StructType([packed.schema["row"], *_RESULTS])
    return unpack(blocks.cogroup(known.groupBy("part", "block")).applyInArrow(last, schema), *_RESULTS.names)
