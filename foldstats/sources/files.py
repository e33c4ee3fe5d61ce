"""Readers of an annotation store kept as plain folders of files.

They give the same tables the jobs read from Parquet, so a store on a
shared file system or object store can be annotated in place:

* :func:`list_files` lists files (path, time, size) without reading them:
  the ``binaryFile`` source is asked for metadata columns only, so file
  contents are pruned from the scan;
* :func:`read_text_files` reads every file whole, one row per file, with its
  path, time and size from the file metadata.

Spark's file listing hides names starting with '_' or '.', treats
``key=value`` sub-folders as partitions and gives no row for a zero-byte
file; both readers list recursively so that the path rules of
:mod:`foldstats.operators.listing` decide what is taken.  Where hidden or
empty files matter (an empty structure file is still searched), feed the
jobs a listing table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, folder: str, glob: str = "*", dataset: str | None = None) -> DataFrame:
    """Files under ``folder`` matching ``glob``: ``path, dataset, modification_time, length``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.col("path"), F.col("modificationTime").alias("modification_time"), "length")
    )
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.lit(dataset).cast("string").alias("dataset"),
        "modification_time",
        "length",
    )


def read_text_files(spark: SparkSession, folder: str, glob: str = "*", dataset: str | None = None) -> DataFrame:
    """Whole text of every file under ``folder``: ``path, dataset, modification_time, length, content``.

    Each file becomes one row, so a file must fit in a task's memory; hit
    files and reports are small, one per structure.
    """
    text = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(
        folder, wholetext=True
    )
    return text.select(
        F.url_decode(F.regexp_replace(F.regexp_replace("_metadata.file_path", "^file:", ""), "\\+", "%2B")).alias("path"),
        F.lit(dataset).cast("string").alias("dataset"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )
