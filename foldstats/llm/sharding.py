"""Shuffling a corpus into shards by a permutation of its row numbers.

All rows get a global number, and a keyed permutation sends number ``i`` to
position ``p``; the row then lies in shard ``p mod n`` at slot ``p div n``.  The
permutation is a formula, so anyone who knows the seed and the row count can
compute where a row went, without a table of places.

The formula is a Feistel network over a rectangle of ``a x b`` numbers just
large enough for all rows.  A number that it sends beyond the last row is sent
through it again until it falls inside (cycle walking), which keeps the map
one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, row_hash

BUCKET_BITS = 16  # rows are numbered within 65,536 hash buckets
ROUNDS = 4
MAX_WALK = 64
SEED = 23


def _feistel(number: Column, a: Column, b: Column, seed: int) -> Column:
    """One pass of the keyed permutation of the numbers below ``a * b``."""
    left, right = number % a, F.floor(number / a).cast("long")
    for k in range(ROUNDS):
        if k % 2 == 0:
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), right), a)) % a
        else:
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(k), left), b)) % b
    return left + a * right


def permuted(number: Column, rows: Column, seed: int = SEED) -> Column:
    """The position of row ``number`` in a shuffle of ``rows`` rows.

    At most ``a`` numbers of the rectangle lie beyond the last row, so a walk
    is all but always over after one or two passes; for tables of up to 4,096
    rows 64 passes are enough for certain, for larger ones the chance that they
    are not is below 64 ** -64.
    """
    rows = rows.cast("long")
    a = F.ceil(F.sqrt(rows.cast("double"))).cast("long")
    b = F.floor((rows + a - 1) / a).cast("long")
    first = _feistel(number, a, b, seed)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)), first,
        lambda at, _: F.when(at < rows, at).otherwise(_feistel(at, a, b, seed)),
    )
    return F.when(first < rows, first).otherwise(walk)


def number_rows(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``row`` (a row of ``docs``), its global ``number`` (from 0, gapless) and the row ``count``.

    Rows are numbered in the order of a hash of their id, so the number depends
    on the ids in the table and not on its files or partitions.  Row counts of
    the hash's buckets give each bucket's first number (a table of fixed size);
    within a bucket the rows are counted.  Rows equal in id are put in order by
    their text's hash.
    """
    hashed = docs.select(F.struct("*").alias("row"), row_hash(seed).alias("hash"), F.xxhash64("text").alias("tie"))
    hashed = hashed.withColumn("bucket", F.shiftrightunsigned("hash", 64 - BUCKET_BITS))
    starts = hashed.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("count"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("hash", "row.doc_id", "tie"))
    return hashed.join(F.broadcast(starts), "bucket").select(  # 65,536 rows at most
        "row", (F.col("start") + within - 1).alias("number"), "count")


def shard_documents(docs: DataFrame, n_shards: int, seed: int = SEED) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: a reproducible shuffle into equal shards.

    Row counts of shards differ by one at most, and the slots of a shard run
    from 0 without gaps.  Columns of ``docs`` named ``shard`` or ``slot`` are
    replaced, all others stay.  Repeated rows each get a place of their own; an
    empty table stays empty.
    """
    position = F.col("position")
    return (
        number_rows(docs.drop("shard", "slot"), seed)
        .select("row", permuted(F.col("number"), F.col("count"), seed).alias("position"))
        .select("row.*", (position % n_shards).cast("int").alias("shard"),
                F.floor(position / n_shards).cast("long").alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in 16 shards with equal row counts, and what each document weighs.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` its checksum (0
    for a null text).  With another shard count most rows move, so
    ``grown_shard``, which is for laws that keep rows in place, is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"))
    return shard_documents(narrow, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
