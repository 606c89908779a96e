"""Corpus jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import alignment, decontaminate, language, licenses, mixing, near_text, near_vectors, perplexity, quality, repeats, shards, url_rules
from rivulet.llm.workers import ship_package
from rivulet.session import table_path

#: Addresses to leave out of a crawl, and exceptions from that.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Sources in name order weigh one, two and three parts in turn.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
#: Shards that documents are dealt over.
SHARDS = 40


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's address may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.draw_mix(docs, mixing.cycling_weights(SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "shards")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, and where."""
    found = licenses.scan_licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))
    starts = F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    found = decontaminate.find_leaks(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                     read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        decontaminate.digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remainder(parts: int) -> Column:
    """A stable fold of each document, by which rows are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality; one fold in five is held out of the training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marks = read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    model = quality.train_quality(docs, marks.filter(remainder(5) != 0))
    scored = docs.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"),
                         quality.quality_score(model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; one fold in four is held out of the training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language(docs.filter(remainder(4) != 2))
    return (docs.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"),
                        language.predict_language(model, docs).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other, and which one to keep."""
    return near_text.group_near_copies(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("wording")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand in earlier ones."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text", "kept_text")


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus; one fold in seven is held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = perplexity.score_texts(docs, remainder(7) != 2)
    return scored.select("doc_id", F.coalesce(remainder(7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings within each label, and which one to keep."""
    return near_vectors.group_near_vectors(read(spark, tables_dir, "embeddings"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the token pairs are that this links."""
    bytes_file, pieces_file = (alignment.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_texts(read(spark, tables_dir, "documents"), bytes_file, pieces_file)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.add_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"), alignment.piece_count(pieces_file))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and slot for each document; the shards have equally many documents."""
    placed = shards.place_texts(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
