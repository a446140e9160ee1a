"""Readers for the raw text-file formats the jobs also accept as tables.

* :func:`read_rating_lines`   -- tab-separated ``user item rating timestamp`` lines; the
  timestamp is dropped and the rest cast with a declared schema.
* :func:`read_catalogue_lines` -- pipe-separated catalogue lines; the id and title are kept
  and later fields ignored.
* :func:`read_numbered_lines` -- any folder of line-oriented text files as
  ``file_name, line_no, line`` (1-based), the shape of the profile and corpus tables.
* :func:`read_class_corpus`   -- a corpus folder with one sub-folder per class, as
  ``source_file, line_no, text``; the class is the sub-folder name.
* :func:`read_bitmap_files`   -- the files lying directly in one folder as ``path, content``.

Line-numbered readers read line by line, so Spark can cut a large file into blocks. Lines are
counted within each block and numbered from the lines of the file's earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_LINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])


def read_rating_lines(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """``user_id, item_id, rating`` from tab-separated rating files (no header).

    ``strict`` fails the read on a malformed line instead of turning it into nulls.
    """
    df = (spark.read.option("sep", "\t").option("header", "false")
          .option("mode", "FAILFAST" if strict else "PERMISSIVE")
          .schema(RATING_LINE_SCHEMA).csv(path))
    return df.select("user_id", "item_id", "rating")


def read_catalogue_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``item_id, title`` from pipe-separated catalogue files; later fields are ignored.

    An empty title stays empty, a line without a title field has none, and an id that is no whole
    number fails the read. Blank lines are skipped.
    """
    lines = spark.read.option("sep", "\x01").option("quote", "").option("encoding", encoding).schema("line string").csv(path)
    fields = F.split("line", r"\|", 3)
    number = F.expr("try_cast(fields[0] AS BIGINT)")
    item_id = F.when(number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("no catalogue line with a whole number first: "), F.col("line"))).cast("bigint"))
    return (lines.where(F.trim("line") != "").withColumn("fields", fields)
            .select(item_id.alias("item_id"), F.get("fields", F.lit(1)).alias("title")))


def _numbered(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """``path, line_no, line`` of all text files in ``folder``; lines end at a newline alone."""
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower()).text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")))
    return lines.join(blocks, ["path", "block"]).select(
        "path", (F.col("row") - F.col("first") + F.col("ahead") + 1).alias("line_no"), "line")


def _decoded(path):
    """Part of a file's address as it is named; a plus sign is no blank there."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files directly in ``folder``."""
    return _numbered(spark, folder).select(_decoded(F.element_at(F.split("path", "/"), -1)).alias("file_name"), "line_no", "line")


def read_class_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, line_no, text`` for a corpus laid out as ``<folder>/<class>/<file>``.

    ``source_file`` is the path from the corpus folder's own name downwards, for example
    ``corpus/ham/000.txt``, so the class is the second-to-last path element.
    """
    root = folder.rstrip("/")
    base = root.rsplit("/", 1)[-1]
    rel = F.concat(F.lit(base + "/"), _decoded(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)))
    return _numbered(spark, root, recursive=True).select(rel.alias("source_file"), "line_no", F.col("line").alias("text"))


def read_bitmap_files(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """``path, content`` for the files directly in ``folder`` (sub-folders are not read).

    ``path`` is ``prefix`` plus the file name, so decoding can select the folder by prefix.
    """
    prefix = prefix if prefix is not None else folder.rstrip("/") + "/"
    return spark.read.text(folder, wholetext=True).select(
        F.concat(F.lit(prefix), F.col("_metadata.file_name")).alias("path"),
        F.col("value").alias("content"))
