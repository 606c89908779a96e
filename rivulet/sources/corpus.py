"""Notes corpus source: a folder of files read into the corpus table ``(path, raw, mtime)``.

Files are listed recursively with Spark's ``binaryFile`` source; ``path`` is relative
to the folder, ``raw`` is the UTF-8 text of Markdown and HTML files (null for other
files, which still count as link targets) and ``mtime`` the modification time.
Ignored folders are dropped by segment name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.notes import IGNORE_SEGMENTS
from rivulet.sources.drops import decoded_file_name

TEXT_EXTENSIONS = (".md", ".html")


def read_corpus_folder(spark: SparkSession, root: str, ignore: Sequence[str] = IGNORE_SEGMENTS) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = files.select(F.col("path").alias("_uri"), "modificationTime", "content")
    rel = F.regexp_replace(decoded_file_name(F.col("_uri")), r"^(file:)?/*", "")
    root_rel = root.rstrip("/").removeprefix("file:").lstrip("/")
    path = F.regexp_replace(rel, "^" + _quote(root_rel) + "/", "")
    is_text = F.lower(path).endswith(TEXT_EXTENSIONS[0]) | F.lower(path).endswith(TEXT_EXTENSIONS[1])
    out = base.select(path.alias("path"), F.when(is_text, F.decode("content", "UTF-8")).alias("raw"),
                      F.col("modificationTime").alias("mtime"))
    segments = F.split(F.col("path"), "/")
    return out.filter(~F.exists(segments, lambda s: s.isin(*ignore)))


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_-" else c for c in text)
