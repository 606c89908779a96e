"""Score texts for quality with a logistic regression over hashed word n-grams.

Texts are cut into words and runs of other signs. A piece that repeats one of the two before it
counts as a back reference, whatever it says. Single pieces and pairs are hashed into a fixed number
of features, and the model is trained with FTRL updates. Scoring adds up weights: one pass, a whole
batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import text as tx
from rivulet.llm.ftrl import Ftrl, counted, sigmoid
from rivulet.llm.sampling import chosen_rows, in_one_partition

FEATURE_BITS = 18
_AGAIN = np.uint64(0x5EED)


def features(run: tx.Run) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of single pieces and of pairs, and the first piece of each text. A pair across texts is 0."""
    pieces, first = tx.words(run, tx.PIECES, tx.EXACT)
    again = np.zeros(len(pieces), bool)
    again[1:] = pieces[1:] == pieces[:-1]
    again[2:] |= pieces[2:] == pieces[:-2]
    again[first[:-1][first[:-1] < len(pieces)]] = False
    pieces = np.where(again, _AGAIN, pieces)
    pairs = np.zeros(len(pieces), np.uint64)
    pairs[:-1] = tx.grams(pieces, 2)[:max(0, len(pieces) - 1)]
    shift = np.uint64(64 - FEATURE_BITS)
    singles, pairs = ((tx.mix(x) >> shift).astype(np.int64) for x in (pieces, pairs))
    singles[singles == 0], pairs[pairs == 0] = 1, 1  # 0 is the bias
    pairs[np.maximum(first[1:] - 1, 0)] = 0
    return singles, pairs, first


@dataclass
class QualityModel:
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        inner = self.weights.copy()
        inner[0] = 0
        for run in tx.runs(texts):
            singles, pairs, first = features(run)
            total = tx.sums_by_text(inner[singles] + inner[pairs], first)
            out[run.first:run.first + len(run)] = total / np.sqrt(np.maximum(np.diff(first), 1))
        return sigmoid(out + self.weights[0])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, targets = [], []
    for batch in batches:
        targets += [np.array([y]) for y in batch.column(1).to_pylist()]
        for run in tx.runs(batch.column(0)):
            singles, pairs, first = features(run)
            for a, b in zip(first[:-1], first[1:], strict=True):
                both = np.concatenate([singles[a:b], pairs[a:b]])
                examples.append(counted(both[both > 0], 1 / np.sqrt(max(1, b - a))))
    model = Ftrl(1 << FEATURE_BITS, 1)
    model.fit(examples, targets)
    yield pa.RecordBatch.from_pydict({"weights": [model.weights()[:, 0].astype(np.float32).tobytes()]})


def train_quality(docs: DataFrame, marks: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                  most: int = 12_000) -> QualityModel:
    """Fit on at most about ``most`` of the ``marks``: a key of ``docs`` and 1 for good texts, 0 for bad ones.

    The sample is drawn from the marks and sent to the texts, which stay where they are. Rows without a label or key are left out. Without any rows every text scores 0.5.
    """
    known = marks.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).cast("double").alias("wanted"))
    rows = docs.select(key, text).join(F.broadcast(chosen_rows(known, key, "wanted", most)), key)
    fitted = in_one_partition(rows, key).select(text, "wanted").mapInArrow(_fit, "weights binary").first()
    return QualityModel(np.frombuffer(bytes(fitted[0]), np.float32) if fitted else np.zeros(1 << FEATURE_BITS, np.float32))


def quality_score(model: QualityModel, docs: DataFrame, text: str = "text") -> Column:
    """Chance that the text is good, 0 to 1. Null and empty texts get the score of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return score(F.col(text))
