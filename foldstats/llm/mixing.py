"""Mixing sources to target weights with hash thresholds.

Every source gets a share of the corpus by weight.  A source that has more
words than its share gives a part of its documents, one that has fewer gives
them several times.  Which documents make up the part is decided by a hash of
the document id alone: those whose hash lies below the source's threshold.  So
a larger budget always takes the documents of a smaller one and some more, and
no document is sorted or compared with another.

The threshold comes from histograms.  Words are summed by source and leading
bits of the hash, the running sum shows the bucket in which the budget ends,
and only the documents of that one bucket are looked at with the next bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstats.llm.common import read_table, row_hash, save, word_count

BITS = 12  # of the hash per histogram, so 4096 buckets a source
LEVELS = 3
SEED = 11


def _point() -> Column:
    """Where a document lies: the leading bits of its hash that the histograms use."""
    return F.shiftrightunsigned(row_hash(SEED), 64 - BITS * LEVELS)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` (words; 0 for a null text) and ``point`` of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _point().alias("point"))


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``source, source_size, target``: each source's share of all words by weight.

    Sources take the weights in turn, in the order of their names, a null
    source last.  No target exceeds ``max_repeats`` times the source's words;
    what is cut off goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # The sources with the least room for their weight are the first to be cut
    # off.  `share` is what a weight of 1 gets if all before a source are cut
    # off and the rest is not; it is largest at the true number of cut sources.
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("room", F.col("source_size") * max_repeats)
        .withColumn("share", (F.sum("source_size").over(total) - F.coalesce(F.sum("room").over(before), F.lit(0)))
                    / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("target", F.least(F.col("room").cast("double"), F.col("weight") * F.max("share").over(total)))
        .select("source", "source_size", "target")
    )


def _bucket_words(sized: DataFrame, ends: DataFrame, level: int) -> DataFrame:
    """Words by source and bucket, of the documents in the bucket where the budget ends so far."""
    bucket = F.shiftright(F.col("point"), BITS * (LEVELS - 1 - level))
    return (
        sized.withColumn("bucket", bucket).alias("d")
        .join(ends.withColumnRenamed("bucket", "within").alias("e"),
              F.col("d.source").eqNullSafe(F.col("e.source")) & (F.shiftright("d.bucket", BITS) == F.col("e.within")))
        .groupBy("e.source", "left", "d.bucket").agg(F.sum("size").alias("size"))
    )


def plan_mix(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source, source_size, target, repeats, threshold``.

    Every document of the source is taken ``repeats`` times, and those whose
    point is below ``threshold`` once more.  The words taken differ from the
    target by half of one document at most.
    """
    targets = save(
        source_targets(sized, weights, max_repeats)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)),
        "mix-targets",
    )
    ends = targets.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("left"),
                          F.lit(0).cast("long").alias("bucket"))
    below = F.col("upto") - F.col("size")
    for level in range(LEVELS):
        ends = save(
            _bucket_words(sized, ends, level)
            .withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")))
            .where((below <= F.col("left")) & (F.col("left") < F.col("upto")))
            .select("source", (F.col("left") - below).alias("left"), "bucket", "size"),
            "mix-buckets",
        ).select("source", "left", "bucket", "size")
        if level < LEVELS - 1:
            ends = ends.drop("size")
    nearer = (F.col("size") - F.col("left") < F.col("left")).cast("long")  # with the last document or without
    last = ends.select(F.col("source").alias("of"), (F.col("bucket") + nearer).alias("threshold"))
    return targets.join(last, targets.source.eqNullSafe(last.of), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def _copies() -> Column:
    return F.col("repeats") + (F.col("point") < F.col("threshold")).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Documents without words count nothing towards a target; they are taken
    like the others.  An empty table gives an empty mix.  Rows with the same
    id share their fate.  All columns of ``docs`` stay as they are.
    """
    plan = plan_mix(save(measure(docs), "mix-sizes"), weights, max_repeats)
    # One row a source, so no text has to move to meet its source's plan.
    plan = plan.select(F.struct("source", "repeats", "threshold").alias("_mix"))
    copies = F.col("_mix.repeats") + (_point() < F.col("_mix.threshold")).cast("long")
    return (
        docs.join(F.broadcast(plan), docs.source.eqNullSafe(F.col("_mix.source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[docs[c] for c in docs.columns])
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes: one row per document with ``taken``, its words times its copies."""
    sized = save(measure(read_table(spark, folder, "documents")), "mix-sizes")
    plan = plan_mix(sized).alias("p")
    return sized.join(plan, sized.source.eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), sized.source.alias("source"))
