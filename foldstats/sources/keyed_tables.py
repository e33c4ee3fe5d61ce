"""Stored tables with one current row per key, changed by merges.

A table's rows are dealt into buckets by a hash of the key.  A merge reads
only the buckets its changes touch and writes them anew; all others stay as
they are:

    <folder>/rows/merge=<id>/bucket=<b>/   whole bucket b as merge <id> left it
    <folder>/merges/merge=<id>/            the buckets that merge <id> wrote

The second folder is written last, in one file, and makes the merge count:
readers take each bucket from the latest merge listed there, so a merge that
was cut short is never seen.  Merge ids only grow; a merge that already counts
is not repeated, which makes replayed stream batches harmless.  Buckets that later merges
replaced stay on storage for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A bucket is rewritten by one task, so its rows should fit into one.
BUCKETS = 64


def _latest_merges(spark: SparkSession, folder: str) -> dict[int, tuple[int, int]]:
    """Per bucket the latest merge that wrote it, with the table's number of buckets."""
    try:
        merges = spark.read.schema("bucket int, buckets int, merge bigint").parquet(f"{folder}/merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    latest = merges.groupBy("bucket").agg(F.max("merge").alias("merge"), F.max("buckets").alias("buckets"))
    return {r["bucket"]: (r["merge"], r["buckets"]) for r in latest.collect()}


def _read(spark: SparkSession, folder: str, schema: str | StructType, latest: dict[int, tuple[int, int]], buckets: Iterable[int]) -> DataFrame:
    paths = [f"{folder}/rows/merge={latest[b][0]}/bucket={b}" for b in sorted(buckets) if b in latest]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/rows").parquet(*paths).drop("merge", "bucket")


def merge_rows(changes: DataFrame, folder: str, merge_id: int, key: str, combine: Callable[[DataFrame], DataFrame],
               stored: str | StructType | None = None, buckets: int = BUCKETS) -> None:
    """Merge ``changes`` into the table at ``folder``.

    ``combine`` gets the changes together with the stored rows of the touched
    buckets and returns one row per key, of the columns ``stored`` names
    (those of ``changes`` by default, which stored rows must include).  The number of buckets is fixed by
    the first merge.
    """
    spark, folder = changes.sparkSession, folder.rstrip("/")
    latest = _latest_merges(spark, folder)
    if any(merge >= merge_id for merge, _ in latest.values()):
        return
    buckets = next((n for _, n in latest.values()), buckets)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changes = changes.persist()
    try:
        touched = [r["bucket"] for r in changes.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        before = _read(spark, folder, stored or changes.schema, latest, touched).select(*changes.columns)
        rows = combine(changes.unionByName(before)).withColumn("bucket", bucket)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/rows/merge={merge_id}")
    finally:
        changes.unpersist()
    done = spark.createDataFrame([(b, buckets) for b in touched], "bucket int, buckets int")
    done.coalesce(1).write.mode("overwrite").parquet(f"{folder}/merges/merge={merge_id}")


def read_rows(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """The current row of every key; no rows before the first merge."""
    folder = folder.rstrip("/")
    latest = _latest_merges(spark, folder)
    return _read(spark, folder, schema, latest, latest)
