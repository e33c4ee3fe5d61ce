"""Helpers the corpus operators share: reading tables, words, hashes and saved steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats.session import new_run_dir

# A word is a run of anything but ASCII white space.
SPACE = "\\x20\\x09-\\x0D"
WORD = f"[^{SPACE}]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files when an executor is lost,
    and Spark knows the table's true size when it plans joins with it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def row_hash(seed: int) -> Column:
    """A 64-bit hash of ``doc_id``, or of the text where the id is null."""
    return F.when(
        F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.col("text"))
    ).otherwise(F.xxhash64(F.lit(seed), F.col("doc_id")))


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with its own columns of these names out of the way of an operator that adds such columns."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names})


def put_back(docs: DataFrame, original: DataFrame) -> DataFrame:
    """The columns of ``original`` again, those that were set aside included."""
    aside = set(docs.columns)
    return docs.select(*[F.col(f"_own_{c}" if f"_own_{c}" in aside else c).alias(c) for c in original.columns])
