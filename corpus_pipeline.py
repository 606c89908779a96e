"""Turn raw documents into a training mix: language, near copies, repeats, benchmark leaks, sources.

Each stage takes the documents that the one before it kept and returns what goes on. ``run`` writes
every stage's result as Parquet under the folder in ``spark.checkpoint.dir`` and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontaminate, language, mixing, near_text, repeats
from rivulet.llm.queries import read
from rivulet.llm.workers import small_batches
from rivulet.session import work_folder

#: A document stays if some language is at least this likely; texts without a letter have none.
MIN_LANGUAGE_SCORE = 0.4
#: Sources are drawn by their size to this power, which lifts small sources.
SOURCE_EXPONENT = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing languages.

    If no document names its language, none can be learnt, and all texts that hold a letter stay.
    """
    small_batches(spark)
    model = language.train_language(docs)
    found = docs.withColumn("_found", language.predict_language(model, docs))
    recognised = F.col("_found.score") >= MIN_LANGUAGE_SCORE if model.languages else F.col("text").rlike(r"\p{L}")
    return (found.filter(recognised)
            .withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return near_text.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in earlier documents; documents of which nothing is left go."""
    small_batches(spark)
    found = repeats.remove_repeats(docs)
    return (found.filter(F.col("kept_text").rlike(r"\S") | (F.col("n_removed") == 0))
            .withColumns({"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")),
                          "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))})
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    small_batches(spark)
    return decontaminate.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources and deal all copies over shuffled shards; none is left out."""
    mixed = mixing.draw_mix(docs, mixing.tempered_weights(SOURCE_EXPONENT), fraction=None)
    return mixing.write_order(mixed)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
