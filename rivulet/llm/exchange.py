"""Let partitions of a table ask each other about very many names, without moving the table.

A partition is a list of blocks: some rows each, in Arrow's format, small enough to work on in little
memory. A block deals its distinct, sorted 64-bit names over buckets; each bucket answers every block; and
the answers return to the partition that asked, in the order of the names. A name that occurs everywhere
costs one question per block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows are worked on in blocks of about this size.
BLOCK_BYTES = 5 << 20

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it


def squeeze(values: np.ndarray) -> bytes:
    """64-bit numbers without the byte positions that are zero in all of them."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    used = planes.any(axis=1)
    return np.packbits(used).tobytes() + planes[used].tobytes()


def expand(data: bytes, size: int, kind: type) -> np.ndarray:
    used = np.unpackbits(np.frombuffer(data, np.uint8, 1)).astype(bool)
    planes = np.zeros((8, size), np.uint8)
    planes[used] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def names_in(size: int, gaps: bytes) -> np.ndarray:
    """The sorted names of a question."""
    return np.cumsum(expand(gaps, size, np.uint64), dtype=np.uint64)


def _merge_slices(parts: list[tuple[np.ndarray, np.ndarray]], pick: np.ufunc, slices: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Merge lists of sorted names with one number each, one range of names after the other to save memory."""
    limits = (np.arange(1, slices, dtype=object) * (1 << 64) // slices).astype(np.uint64)
    cuts = [np.r_[0, np.searchsorted(p[0], limits), len(p[0])] for p in parts]
    for k in range(slices if parts else 0):
        names, numbers = (np.concatenate([p[i][c[k]:c[k + 1]] for p, c in zip(parts, cuts, strict=True)]) for i in range(2))
        order = np.argsort(names, kind="stable")
        names = names[order]
        start = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
        if len(start):
            yield k, names[start], pick.reduceat(numbers[order], start)


def merged(parts: list[tuple[np.ndarray, np.ndarray]], pick: np.ufunc = np.minimum) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order; ``pick`` joins the numbers of equal ones."""
    out = [(names, numbers) for _, names, numbers in _merge_slices(parts, pick, 16)]
    out = out or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


def give_back() -> None:
    """Return freed memory to the system: Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def releasing(results: Iterable) -> Iterator:
    """Pass results on, with freed memory given back before and after."""
    give_back()
    yield from results
    give_back()


def ask(part: tuple[int, int], topic: str, parts: list[tuple[np.ndarray, np.ndarray]], buckets: int, pick: np.ufunc = np.minimum,
        tell: Callable | None = None) -> Iterator[tuple]:
    """Questions about the distinct names in ``parts``, dealt by their size over the buckets.

    Each is ``(part, topic, bucket, size, names, numbers)``, with the partition and block that ask as ``part``; the numbers are what ``tell`` makes of them.
    """
    for bucket, names, numbers in _merge_slices(parts, pick, buckets):
        gaps = squeeze(np.diff(names, prepend=np.uint64(0)))
        yield bucket, (part, topic, bucket, len(names), gaps, squeeze(tell(numbers).astype(np.int64)) if tell else None)


def to_bytes(batches: Iterable[pa.RecordBatch]) -> pa.Buffer:
    """Arrow's own format, compressed; nothing for no batches."""
    sink, out = pa.BufferOutputStream(), None
    for batch in batches:
        out = out or pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4"))
        out.write(batch)
    if out:
        out.close()
    return sink.getvalue()


def _blocks(rows: Iterator[tuple], schema: pa.Schema, block_bytes: int) -> Iterator[bytes]:
    """Rows as a few compressed blocks."""
    held, size = [], 0
    for some in batched(rows, 500):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*map(tuple, some), strict=True), schema, strict=True)]
        held.append(pa.RecordBatch.from_arrays(columns, schema=schema))
        size += held[-1].nbytes
        if size >= block_bytes:
            yield to_bytes(held).to_pybytes()
            held, size = [], 0
    if held:
        yield to_bytes(held).to_pybytes()


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column(0):
            yield from pa.ipc.open_stream(rows.as_buffer())


def answers(asked: RDD, answer: Callable, buckets: int, parts: int, more: RDD | None = None) -> RDD:
    """One list of answers for each partition that asked, in the order of the partitions, after those of ``more``."""
    answered = asked.partitionBy(buckets, int).mapPartitions(answer)
    if more:
        answered = answered.union(more.mapPartitionsWithIndex(lambda part, lists: ((part, a) for old in lists for a in old)))
    return answered.partitionBy(parts, int).mapPartitions(lambda found: releasing([[answer for _, answer in found]]))


def one_list_each(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> RDD:
    """Every partition's blocks as one list; empty for a partition without rows."""
    schema = to_arrow_schema(rows.schema)
    return rows.rdd.mapPartitions(lambda held: releasing([list(_blocks(held, schema, block_bytes))]))


def opened(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def with_answers(parts: RDD, answered: RDD) -> RDD:
    """Pair each partition's blocks with its answers, where nothing has to move."""
    spare = answered.getNumPartitions() - parts.getNumPartitions()
    if spare:  # sessions may deal into more partitions than asked for
        parts = parts.union(parts.context.parallelize([[]] * spare, spare))
    return parts.zip(answered)
