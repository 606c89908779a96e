"""Find documents that contain passages of benchmark items.

All windows of ``window`` consecutive words of the items form one Aho-Corasick automaton. Each
document is lower-cased, reduced to its words and scanned once, whatever the number of windows.
Hits are kept as word positions, which lead back to places in the original text.

The benchmark is a catalogue of test sets. Its text goes to every task, so its size is checked
first (``MAX_BENCHMARK_BYTES``); a larger one has to be applied in parts.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.frames import pack, unpack

MAX_BENCHMARK_BYTES = 64 << 20
RESULTS = ("n_words", "n_hit", "items", "spans")
_RESULT_TYPE = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: A-Z become a-z and ASCII signs become blanks; digits, letters and non-ASCII bytes stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def fold(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(_FOLD).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ahocorasick.Automaton:
    """Windows between blanks, each with its number of words and the items that hold it."""
    holders: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = fold(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            holders.setdefault(f" {b' '.join(part).decode()} ", (len(part), set()))[1].update([item] if item is not None else [])
    found = ahocorasick.Automaton()
    for phrase, (size, names) in holders.items():
        found.add_word(phrase, (size, tuple(names)))
    if holders:
        found.make_automaton()
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    words = fold(text or "")
    if not words or not len(automaton):
        return len(words), 0, [], []
    line = f" {b' '.join(words).decode()} "
    names: set[str] = set()
    at = seen = covered = 0
    stretches: list[list[int]] = []
    for last, (size, items) in automaton.iter(line):
        at += line.count(" ", seen, last)  # words up to the hit's last one
        seen = last
        names.update(items)
        start = at - size
        while stretches and stretches[-1][0] >= start:
            stretches.pop()
        if stretches and stretches[-1][1] >= start:
            stretches[-1][1] = at
        else:
            stretches.append([start, at])
    if not stretches:
        return len(words), 0, [], []
    covered = sum(b - a for a, b in stretches)
    places = [m.span() for m in _WORD.finditer(text)]
    return len(words), covered, sorted(names), [{"start": places[a][0], "end": places[b - 1][1]} for a, b in stretches]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` to every document.

    A word is hit if it lies in a passage of ``window`` words that also stands in an item; an item
    with fewer words counts as one passage. ``items`` lists the distinct items with such a
    passage, sorted as text. ``spans`` gives the hit stretches as character positions in the
    original text. Null and empty texts have no words, on either side. Repeated items count once,
    and items without an id mark words but aren't listed. Input columns that carry a name of an
    added column are replaced.
    """
    chosen = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).filter(F.col(item_text).isNotNull()).distinct()
    size = chosen.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; apply it in parts of {MAX_BENCHMARK_BYTES}")
    items = tuple(sorted((tuple(r) for r in chosen.collect()), key=lambda r: (r[0] or "", r[1])))
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(_RESULT_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(shared.value, window)
        rows = [_scan(t, automaton) for t in texts.to_pylist()]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=list(RESULTS))

    scanned = pack(docs, found=scan(F.col(text))).select("row", *[F.col("found")[c].alias(c) for c in RESULTS])
    return unpack(scanned, *RESULTS)


def digest(items: Column) -> Column:
    """SHA-256 of the comma-joined list."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def digest_of(items: list[str]) -> str:
    """The same on one Python list."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0, text: str = "text",
               window: int = 10) -> DataFrame:
    """Keep the documents of which at most ``max_share`` of the words are hit."""
    marked = find_leaks(pack(docs, **{text: F.col(text)}), benchmark, text, window=window)
    return marked.filter(F.col("n_hit") <= max_share * F.col("n_words")).select("row.*")
