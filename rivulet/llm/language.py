"""Tell the language of texts with a multinomial logistic regression over character n-grams.

One to three consecutive characters are hashed into a fixed number of features and weighed by TF-IDF;
the document frequencies are counted over all texts that may be learnt from. The model is trained with
FTRL updates under an elastic net, on a bounded sample shared evenly among the languages. A
temperature fitted on held-back rows then makes the scores match the share of right answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import text as tx
from rivulet.llm.exchange import give_back, releasing
from rivulet.llm.ftrl import Ftrl, counted, softmax
from rivulet.llm.sampling import chosen_rows, in_one_partition

FEATURES = 1 << 15
SIZES = (1, 2, 3)
UNKNOWN = "und"


def features(run: tx.Run) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram size a feature for every character, and the first character of each text.

    An n-gram that would reach into the next text has the feature 0.
    """
    chars = np.frombuffer(run.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum((run.data & 0xC0) != 0x80, out=lead[1:])
    first = lead[run.bounds]
    upper = ((chars - np.uint32(65)) < 26) | ((chars - np.uint32(0xC0)) < 31)  # A-Z and accented capitals
    chars = chars + upper * np.uint32(32)
    found, gram = [], np.zeros(len(chars), np.uint32)
    for k in SIZES:
        gram = gram * np.uint32(0x01000193)
        gram[:len(chars) - k + 1] += chars[k - 1:] + np.uint32(1)
        ids = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32)
        ids[ids == 0] = 1
        for back in range(1, k):
            ends = first[1:] - back
            ids[ends[ends >= first[:-1]]] = 0
        found.append(ids)
    return found, first


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each feature; feature 0 stands for the texts themselves."""
    held, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
    for batch in batches:
        for run in tx.runs(batch.column(0)):
            grams, first = features(run)
            for a, b in zip(first[:-1], first[1:], strict=True):
                for ids in grams:
                    seen[ids[a:b]] = True
                seen[0] = True
                held += seen
                seen[:] = False
    used = np.flatnonzero(held)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(used, pa.int32()), "texts": held[used]})


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        inner = self.weights.copy()
        inner[0] = 0
        for run in tx.runs(texts):
            grams, first = features(run)
            total = sum(inner[ids] for ids in grams)
            out[run.first:run.first + len(run)] = tx.sums_by_text(total, first) / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
        return softmax((out + self.weights[0]) / self.temperature)


def _fitter(idf: np.ndarray, languages: list[str]):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, answers = [], []
        for batch in batches:
            answers += [languages.index(x) for x in batch.column(1).to_pylist()]
            for run in tx.runs(batch.column(0)):
                grams, first = features(run)
                for a, b in zip(first[:-1], first[1:], strict=True):
                    ids = np.concatenate([g[a:b] for g in grams])
                    ids, values = counted(ids[ids > 0], 1 / np.sqrt(max(1, b - a)))
                    examples.append((ids, values * idf[ids]))
        learnt = len(examples) - len(examples) // 10
        model = Ftrl(FEATURES, len(languages), l1=0.02, l2=0.02)
        model.fit(examples[:learnt], np.eye(len(languages))[answers[:learnt]])
        weights = model.weights()
        held = [values @ weights[ids] for ids, values in examples[learnt:]] or [np.zeros(len(languages))]
        right = answers[learnt:] or [0]
        loss = lambda t: -np.log(softmax(np.array(held) / t)[np.arange(len(right)), right] + 1e-12).mean()
        best = min(np.geomspace(0.2, 5, 65), key=loss)
        yield pa.RecordBatch.from_pydict({"weights": [(weights * idf[:, None]).astype(np.float32).tobytes()], "temperature": [float(best)]})

    return lambda batches: releasing(fit(batches))


def train_language(rows: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                   most: int = 12_000) -> LanguageModel:
    """Fit on ``rows``: document frequencies from all of them, weights from about ``most`` at most.

    Rows without a text, language or key are left out. Without any rows the model knows no language.
    """
    known = rows.filter(F.col(text).isNotNull() & F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, text, label)
    languages = [r[0] for r in known.select(label).distinct().orderBy(label).collect()]
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    counts = (known.select(text).mapInArrow(lambda batches: releasing(_count_texts(batches)), "feature int, texts long")
              .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    held = np.zeros(FEATURES)
    held[counts["feature"]] = counts["texts"]
    idf = np.log((1 + held[0]) / (1 + held)) / np.log(2 + held[0]) + 0.1
    idf[0] = 1
    fitted = in_one_partition(chosen_rows(known, key, label, most), key).select(text, label).mapInArrow(
        _fitter(idf, languages), "weights binary, temperature double").first()
    return LanguageModel(languages, np.frombuffer(bytes(fitted[0]), np.float32).reshape(FEATURES, -1), fitted[1])


def predict_language(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """The struct ``(lang, score)``. A text that is null or has no letter is ``und`` with score 0."""
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = shared.value.scores(texts)
        best = scores.argmax(axis=1)
        names = pa.array(shared.value.languages).take(pa.array(best))
        give_back()
        return pa.StructArray.from_arrays([names, pa.array(scores[np.arange(len(best)), best])], names=["lang", "score"])

    predict = predict.asNondeterministic()  # or a filter on the result would run the model a second time
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(F.col(text))).otherwise(unknown)
