"""Compare how two tokenizers cut the same texts.

Both tokenisations of a text are sparse matrices over its bytes: a row per token, a column per byte.
Multiplying one by the transpose of the other, row by row, gives every pair of overlapping tokens and the
number of bytes they share. Where a token of each ends at the same byte, the text falls into groups, and a
token-by-group matrix tells which tokens stand in the same group.

:func:`align_texts` does this for each text on its own. :func:`add_pair_counts` then counts over the whole
corpus in how many texts each pair of token ids is linked, and tells each text how usual its links are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.session import checkpoint_root

#: How byte-level vocabularies split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quick encoder's pattern can't match longer runs of blanks.
LONG_BLANKS = re.compile(r"\s{2000}")
#: Texts are worked on in runs of about this many characters.
RUN_CHARS = 1 << 18
#: Texts of about this many characters ask together for the corpus-wide counts of their pairs.
BLOCK_CHARS = 1 << 22

RESULT = ("block long, key {key}, n_a long, n_b long, n_groups long, n_links long, n_together long, groups string, "
          "pairs array<long>, times array<int>")


def _readable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as U+0100 onwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in JSON whose ids follow the order of its merges."""

    def __init__(self, data: bytes):
        file = json.loads(data)
        special = {token["content"] for token in file.get("added_tokens", ())}
        known, names = _readable_bytes(), file["model"]["vocab"]
        ranks = {bytes(known[c] for c in name): i for name, i in names.items() if name not in special}
        merges = [names["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in file["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError("the ids of this vocabulary don't follow the order of its merges")
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._slow = Tokenizer.from_str(data.decode())
        self._slow.encode_special_tokens = True
        self.tokens = [b""] * (max(names.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._slow.encode(" " + text, add_special_tokens=False).ids if LONG_BLANKS.search(text)
                else self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, data: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=data)
        pieces = [(self._model.id_to_piece(i), self._model.is_byte(i)) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@dataclass
class Rows:
    """A sparse matrix of ones: row ``i`` has them in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @classmethod
    def spans(cls, lengths: np.ndarray) -> Rows:
        """Tokens by bytes: each row has the ``lengths[i]`` columns after those of the row above."""
        starts = np.r_[0, np.cumsum(lengths)]
        return cls(starts, np.arange(starts[-1]))

    def transposed(self, width: int) -> Rows:
        owner = np.repeat(np.arange(len(self)), np.diff(self.starts))
        return Rows(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))], owner[np.argsort(self.columns, kind="stable")])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gustavson's product: each row gathers the rows of ``other`` that its columns name.

        Gives the row, column and value of every entry that isn't zero.
        """
        found = np.diff(other.starts)[self.columns]
        row = np.repeat(np.repeat(np.arange(len(self)), np.diff(self.starts)), found)
        first = np.repeat(other.starts[:-1][self.columns] - np.r_[0, np.cumsum(found)[:-1]], found) if len(found) else found
        column = other.columns[first + np.arange(len(row))]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (column[1:] != column[:-1])][:len(row)])
        return row[new], column[new], np.diff(np.r_[new, len(row)])


@dataclass
class Aligner:
    """Both tokenizers, the lengths of their tokens, and every id printed with each mark that can follow it."""

    a: ByteTokenizer
    b: PieceTokenizer
    lengths: list[np.ndarray] = field(init=False)
    printed: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.lengths = [np.array([len(x) for x in t.tokens]) for t in (self.a, self.b)]
        most = max(map(len, self.lengths))
        self.printed = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * len(self.lengths[1]) + b

    def _same_bytes(self, text: bytes, a: list[int], b: list[int]) -> bool:
        """Whether both lists of tokens spell a space and the text."""
        tokens = self.b.tokens
        return b"".join([tokens[i] for i in b]) == text and b"".join([self.a.tokens[i] for i in a]) == text

    def align(self, texts: list[str]) -> list[tuple]:
        """Per text: tokens of each kind, groups, links, pairs that share a group, groups as text, linked pairs and how often each is linked."""
        filled = [i for i, text in enumerate(texts) if text]
        out: list[tuple] = [(0, 0, 0, 0, 0, "", [], [])] * len(texts)
        some = [texts[i] for i in filled]
        cut = [(i, a, b) for i, text, a, b in zip(filled, some, self.a.encode(some), self.b.encode(some), strict=True)
               if self._same_bytes(b" " + text.encode(), a, b)]
        if not cut:
            return out
        ids = [np.concatenate([np.asarray(c[side], np.int64) for c in cut]) for side in (1, 2)]
        bounds = [np.r_[0, np.cumsum([len(c[side]) for c in cut])] for side in (1, 2)]
        by_byte = [Rows.spans(self.lengths[side][ids[side]]) for side in (0, 1)]
        width = by_byte[0].starts[-1]
        row, column, _ = by_byte[0].times(by_byte[1].transposed(width))

        # a group ends at each byte where tokens of both kinds end; texts end there too
        ends = [np.zeros(width + 1, bool) for _ in range(2)]
        for side in (0, 1):
            ends[side][by_byte[side].starts] = True
        before = np.cumsum(ends[0] & ends[1]) - 1  # groups that begin before or at each byte, less one
        group = [before[by_byte[side].starts[:-1]] for side in (0, 1)]
        sizes = [np.bincount(group[side], minlength=before[-1]) for side in (0, 1)]
        until = [np.r_[0, np.cumsum(s)] for s in sizes]

        # print each group's tokens of one kind, then of the other; the last of each gets its own mark
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        step = len(self.printed) // 3
        for side, shift in ((0, until[1][:-1]), (1, until[0][1:])):
            last = np.arange(len(ids[side])) == until[side][1:][group[side]] - 1
            order[np.arange(len(ids[side])) + shift[group[side]]] = ids[side] + last * (side + 1) * step
        words = self.printed[order]
        together = np.r_[0, np.cumsum(sizes[0] * sizes[1])]  # the group matrices' product, summed without its entries

        pairs = self.pair(ids[0][row], ids[1][column])
        links = np.searchsorted(row, bounds[0])
        for k, (i, a, b) in enumerate(cut):
            named, times = np.unique(pairs[links[k]:links[k + 1]], return_counts=True)
            first, end = bounds[0][k] + bounds[1][k], bounds[0][k + 1] + bounds[1][k + 1]
            low, high = group[0][bounds[0][k]], group[0][bounds[0][k + 1] - 1] + 1
            out[i] = (len(a), len(b), int(high - low), int(links[k + 1] - links[k]), int(together[high] - together[low]), "".join(words[first:end])[:-1], named, times)
        return out


_aligners: dict[tuple[bytes, bytes], Aligner] = {}


def _aligner(files: tuple[bytes, bytes]) -> Aligner:
    """One per worker process and pair of files; loading takes longer than aligning a small table."""
    if files not in _aligners:
        _aligners.clear()
        _aligners[files] = Aligner(ByteTokenizer(files[0]), PieceTokenizer(files[1]))
    return _aligners[files]


def _runs(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Whole texts in runs of about ``RUN_CHARS`` characters, with the place of the first."""
    start, size, held = 0, 0, []
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= RUN_CHARS:
            yield start, held
            start, size, held = start + len(held), 0, []
    if held:
        yield start, held


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenisations of each text.

    ``byte_file`` is a byte-level BPE vocabulary in JSON, ``piece_file`` a SentencePiece model; both are
    read here and sent to the tasks. Special tokens' names inside texts are plain text. One row per text:
    its key, ``n_a`` and ``n_b`` (tokens of each kind), ``n_groups``, ``n_links``,
    ``n_together`` (pairs of tokens in the same group), ``groups`` (ids such as ``a1,a2|b1;a3|b2,b3``), and ``pairs`` with ``times``: each linked pair of ids, as one number, and how
    often it is linked. Texts that are null or empty, or that a tokenizer can't spell byte for byte (it may
    join blanks, say), have no tokens: zeros, an empty string and empty lists. Repeated rows stay, other
    columns are left out, and ``block`` groups texts for :func:`add_pair_counts`.
    """
    held = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            held.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(tuple(held))
    kind = docs.schema[key].dataType.simpleString()
    names = [part.split()[0] for part in RESULT.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start, texts in _runs(batch.column(1)):
                found = list(zip(*aligner.align(texts), strict=True))
                keys = batch.column(0).slice(start, len(texts))
                kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
                columns = [pa.array([block] * len(texts), pa.int64()), keys, *[pa.array(v, k) for v, k in zip(found, kinds, strict=True)]]
                yield pa.RecordBatch.from_arrays(columns, names)
                size += sum(len(t or "") for t in texts)
                if size >= BLOCK_CHARS:
                    block, size = block + 1, 0

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(work, RESULT.format(key=kind)).withColumnRenamed("key", key)


def _read_counts(aligned: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up what the corpus knows about the pairs of each text; ``counts`` has all pairs of these texts."""
    pairs = counts.column("pair").to_numpy()
    order = np.argsort(pairs)
    pairs, numbers, best = pairs[order], counts.column("n_texts").to_numpy()[order], counts.column("is_best").to_numpy(zero_copy_only=False)[order]
    lists = aligned.column("pairs").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    times = aligned.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    at = np.searchsorted(pairs, lists.flatten().to_numpy())
    sums = [np.r_[0, np.cumsum(values)] for values in (times * best[at], times * numbers[at])] if len(at) else [np.zeros(1, np.int64)] * 2
    until = np.r_[0, np.cumsum(sizes)]
    kept = aligned.drop_columns(["block", "pairs", "times"])
    for name, total in zip(("n_best", "count_sum"), sums, strict=True):
        kept = kept.append_column(name, pa.array(total[until[1:]] - total[until[:-1]], pa.int64()))
    return kept


def add_pair_counts(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """Tell each text how usual its links are over all texts.

    ``aligned`` comes from :func:`align_texts`; leave out its column ``groups`` if it isn't needed, as the rows are stored. ``b_tokens`` is the number
    of tokens of the second kind. A pair's count is the number of texts in which it is linked. Added are
    ``n_best``, the links whose count is the highest that their first token has with any other (ties
    included), and ``count_sum``, the counts of all links added up. Both are 0 for texts without tokens.

    Blocks of texts ask once for each of their pairs, so a pair that stands everywhere moves once per
    block, and the lists of a block are the most that one task holds at a time.
    """
    checkpoint_root(aligned.sparkSession)
    aligned = aligned.checkpoint()
    asked = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    counts = asked.groupBy("pair").agg(F.sum("n").alias("n_texts")).withColumn("a", F.expr(f"pair div {b_tokens}"))
    best = counts.groupBy("a").agg(F.max("n_texts").alias("most"))
    known = counts.join(best, "a").select("pair", "n_texts", (F.col("n_texts") == F.col("most")).alias("is_best"))
    answers = asked.join(known, "pair").select(F.col("block").alias("asker"), "pair", "n_texts", "is_best")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("block", "pairs", "times"))
    return (aligned.groupBy("block").cogroup(answers.groupBy("asker"))
            .applyInArrow(_read_counts, f"{schema}, n_best long, count_sum long"))


def piece_count(piece_file: str) -> int:
    """Number of tokens of a SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or else in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
