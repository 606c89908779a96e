"""Tokenise and hash whole Arrow text columns with numpy, without a Python loop over words.

The texts of a batch are taken in runs of about ``RUN_BYTES`` as one byte array. Byte classes
mark where words start and end, and running sums give the hash of every word at once. Hashes
have 64 bits: among a billion different words the chance of any collision is below 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18  # working arrays then fit a core's cache

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

_bytes = np.arange(256)
_upper = (_bytes >= 65) & (_bytes <= 90)
#: Letters, digits and every non-ASCII character.
ALNUM = ((_bytes >= 48) & (_bytes <= 57)) | _upper | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
#: Everything but blanks and line breaks.
VISIBLE = ~np.isin(_bytes, [32, 9, 10, 11, 12, 13])
#: Letters and digits apart from runs of other signs.
PIECES = np.where(ALNUM, 1, np.where(VISIBLE & (_bytes > 32) & (_bytes != 127), 2, 0))
#: Byte codes that tell A-Z from a-z.
EXACT = _CODES
#: Byte codes that read A-Z as a-z.
FOLDED = _CODES[np.where(_upper, _bytes + 32, _bytes)]


@dataclass
class Run:
    """Some whole texts: ``data[bounds[i]:bounds[i + 1]]`` holds the bytes of text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a text column into runs of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + run_bytes, side="right")) - 1)
        yield Run(start, raw[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
        start = end


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_STEP), series(pow(_STEP, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _stir(h: np.ndarray) -> np.ndarray:
    """Spread the high bits, the good ones of a running sum, over the low ones; one to one."""
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    up, _ = _powers(1 << max(10, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    _, down = _powers(1 << max(10, int(len(sums) - 1).bit_length()))
    return _stir((sums[ends] - sums[starts]) * down[starts])


def every_span(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at each offset, equal to what :func:`span_hashes` gives."""
    count = max(0, len(sums) - size)
    _, down = _powers(1 << max(10, int(len(sums) - 1).bit_length()))
    return _stir((sums[size:] - sums[:count]) * down[:count])


def word_spans(run: Run, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the first word of each text.

    A word is a run of bytes of one class of ``kind``; class 0 parts words. Words never reach across texts. The third array has one more entry than there are texts.
    """
    padded = np.zeros(len(run.data) + 2, np.uint8)
    padded[1:-1] = kind[run.data]
    edge = padded[1:] != padded[:-1]
    edge[run.bounds[1:-1]] = True
    starts = np.flatnonzero(edge & (padded[1:] > 0))
    ends = np.flatnonzero(edge & (padded[:-1] > 0))
    return starts, ends, np.searchsorted(starts, run.bounds)


def words(run: Run, kind: np.ndarray = ALNUM, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word."""
    starts, ends, first = word_spans(run, kind)
    return span_hashes(prefix_sums(run.data, codes), starts, ends), first


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_STEP) + hashes[k:k + count]
    return mix(out)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` of each text; ``first`` as :func:`word_spans` gives it."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values[:first[-1]], first[:-1][full], axis=0)
    return out
