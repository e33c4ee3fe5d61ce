"""Per-structure and per-dataset summaries of accepted hits.

The dataset confidence is a *mean of means*: every structure weighs the same
whatever its number of hits, so the per-structure means are formed first and
never pooled with the raw hit rows.  All aggregations here are hash
aggregations that Spark runs partially before the shuffle, so a dataset or
class holding a large share of all hits is pre-reduced on every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstats.functions.rows import explode_where

UNASSIGNED = "UNASSIGNED"
NULL_LABEL = "None"

# Standard pLDDT confidence bands: (name, lower bound inclusive, upper bound exclusive).
PLDDT_BANDS = [
    ("very_low", None, 50.0),
    ("low", 50.0, 70.0),
    ("confident", 70.0, 90.0),
    ("very_high", 90.0, None),
]

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def structure_mean_plddt(hits: DataFrame) -> DataFrame:
    """Per structure: number of accepted hit rows and their unweighted mean pLDDT."""
    return hits.groupBy("dataset", "structure_id").agg(
        F.count("*").alias("n_hits"), F.avg("plddt").alias("mean_plddt")
    )


def structure_means_from_files(parsed: DataFrame) -> DataFrame:
    """Per-structure hit counts and mean pLDDT from parsed hit files.

    Uses each accepted file's hit count and pLDDT sum, so the hit rows are
    never exploded; equal to :func:`structure_mean_plddt` of the accepted hits.
    Rejected files count through conditional sums rather than a filter, which
    would be evaluated below the parse and repeat it.
    """
    accepted = (F.col("n_bad") == 0) & (F.col("file_hits") > 0)
    n = F.sum(F.when(accepted, F.col("file_hits")))
    return (
        parsed.groupBy("dataset", "structure_id")
        .agg(n.cast("bigint").alias("n_hits"), (F.sum(F.when(accepted, F.col("file_plddt_sum"))) / n).alias("mean_plddt"))
        .filter(F.col("n_hits") > 0)
    )


def structure_class_counts(hits: DataFrame) -> DataFrame:
    """Accepted hit rows per structure and class label (no de-duplication)."""
    return hits.groupBy("dataset", "structure_id", "cath_id").agg(
        F.count("*").alias("hit_count")
    )


def collate_hits(means: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per structure and class, carrying the structure's mean pLDDT."""
    return counts.join(means.drop("n_hits"), ["dataset", "structure_id"]).select(
        "dataset", "structure_id", "mean_plddt", "cath_id", "hit_count"
    )


def collate_files(parsed: DataFrame) -> DataFrame:
    """The collated table in one pass over parsed hit files.

    A structure has one current hit file, so its mean is that file's pLDDT sum
    over its hits: the same numbers, added in the same order, as in
    :func:`structure_means_from_files`.
    """
    mean = F.col("file_plddt_sum") / F.col("file_hits")
    hits = explode_where(parsed, F.col("n_bad") == 0, "hits", "dataset", "structure_id", "file_plddt_sum", "file_hits")
    return hits.groupBy("dataset", "structure_id", "cath_id").agg(
        F.first(mean).alias("mean_plddt"), F.count("*").alias("hit_count")
    ).select("dataset", "structure_id", "mean_plddt", "cath_id", "hit_count")


def dataset_class_totals(hits: DataFrame, datasets: DataFrame) -> DataFrame:
    """Accepted hits per dataset and class, with an ``UNASSIGNED`` row always present.

    ``datasets`` lists datasets that must appear even without hits; every
    dataset gets ``UNASSIGNED`` with 0 when it has no such hit.  Each hit
    also contributes a zero ``UNASSIGNED`` row for its dataset, which the
    partial aggregation folds away on the map side, so the datasets of the
    hits need no second pass.  Nothing is mapped to ``UNASSIGNED``; labels
    compare exactly.
    """
    pair = F.array(
        F.struct(F.col("cath_id").alias("cath_id"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(UNASSIGNED).alias("cath_id"), F.lit(0).cast("bigint").alias("n")),
    )
    ones = hits.select("dataset", F.inline(pair))
    zeros = datasets.select(
        "dataset", F.lit(UNASSIGNED).alias("cath_id"), F.lit(0).cast("bigint").alias("n")
    )
    return (
        ones.unionByName(zeros)
        .groupBy("dataset", "cath_id")
        .agg(F.sum("n").cast("bigint").alias("hit_count"))
    )


def mean_and_deviation(values: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """Count, mean and sample deviation of ``value`` per ``key``.

    Rows with a NULL ``value`` only make their key present.  Mean is 0 with
    no values and the deviation 0 below two values; NaN propagates.
    """
    n = F.count(value)
    return values.groupBy(key).agg(
        n.alias(count_name),
        F.coalesce(F.avg(value), F.lit(0.0)).alias("mean_plddt"),
        F.when(n < 2, F.lit(0.0)).otherwise(F.stddev_samp(value)).alias("std_plddt"),
    )


def dataset_plddt_stats(means: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: structures with a mean, mean of the means and their sample deviation.

    Datasets of ``means`` always appear; ``datasets`` adds those without any.
    """
    values = means.select("dataset", "mean_plddt").unionByName(
        datasets.select("dataset", F.lit(None).cast("double").alias("mean_plddt"))
    )
    return mean_and_deviation(values, "dataset", "mean_plddt", "n_structures")


def top_classes_per_dataset(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent labels of each dataset, ``UNASSIGNED`` and ``None`` left out.

    Ties rank by label in ascending byte order; ``share`` divides by all the
    dataset's accepted hits, every label included.
    """
    by_dataset = Window.partitionBy("dataset")
    ranked = Window.partitionBy("dataset").orderBy(F.col("hit_count").desc(), F.col("cath_id"))
    return (
        totals.withColumn("_total", F.sum("hit_count").over(by_dataset))
        .filter(~F.col("cath_id").isin(UNASSIGNED, NULL_LABEL))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select(
            "dataset", F.col("rank").cast("int").alias("rank"), "cath_id", "hit_count",
            (F.col("hit_count") / F.col("_total")).alias("share"),
        )
    )


def class_plddt_profile(hits: DataFrame) -> DataFrame:
    """Per dataset and class: hits, structures, and the mean, lowest and highest pLDDT of its hits.

    Shows which fold classes a proteome's models predict confidently.  A NaN
    score makes the class mean NaN; Spark orders NaN above every number, so it
    is also the class maximum.
    """
    return hits.groupBy("dataset", "cath_id").agg(
        F.count("*").alias("hit_count"),
        F.count_distinct("structure_id").alias("n_structures"),
        F.avg("plddt").alias("mean_plddt"),
        F.min("plddt").alias("min_plddt"),
        F.max("plddt").alias("max_plddt"),
    )


def structures_per_class(counts: DataFrame) -> DataFrame:
    """Per dataset and class: structures carrying it at least once, and its hits."""
    return counts.groupBy("dataset", "cath_id").agg(
        F.count("*").alias("n_structures"), F.sum("hit_count").cast("bigint").alias("hit_count")
    )


def compare_two_datasets_classes(totals: DataFrame, first: str = "human", second: str = "ecoli") -> DataFrame:
    """Side-by-side class totals and shares of two datasets.

    ``UNASSIGNED`` is always present; a share is 0 when its dataset has no hits.
    """
    pair = totals.filter(F.col("dataset").isin(first, second))
    pair = pair.withColumn("_total", F.sum("hit_count").over(Window.partitionBy("dataset")))
    pair = pair.unionByName(
        pair.sparkSession.range(1).select(
            F.lit(first).alias("dataset"), F.lit(UNASSIGNED).alias("cath_id"),
            F.lit(0).cast("bigint").alias("hit_count"), F.lit(0).cast("bigint").alias("_total"),
        )
    )

    def count_of(name: str):
        return F.coalesce(F.sum(F.when(F.col("dataset") == name, F.col("hit_count"))), F.lit(0))

    def share_of(name: str):
        share = F.when(F.col("_total") > 0, F.col("hit_count") / F.col("_total"))
        return F.coalesce(F.max(F.when(F.col("dataset") == name, share)), F.lit(0.0))

    return pair.groupBy("cath_id").agg(
        count_of(first).cast("bigint").alias(f"{first}_count"),
        count_of(second).cast("bigint").alias(f"{second}_count"),
        share_of(first).alias(f"{first}_share"),
        share_of(second).alias(f"{second}_share"),
    )


def _finite(col):
    return ~F.isnan(col) & (col != float("inf")) & (col != float("-inf"))


def approx_plddt_quantiles(means: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the finite per-structure means of each dataset.

    Uses Spark's mergeable quantile sketch, so every task summarises its
    share and only the sketches are shuffled.
    """
    finite = means.filter(_finite(F.col("mean_plddt")))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        finite.groupBy("dataset")
        .agg(F.percentile_approx("mean_plddt", [float(q) for q in quantiles], accuracy).alias("_v"))
        .select("dataset", F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"))
        .select("dataset", F.inline("_z"))
    )


def approx_distinct_classes(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct labels and structures per dataset (HyperLogLog++ sketches)."""
    return hits.groupBy("dataset").agg(
        F.approx_count_distinct("cath_id", rsd).alias("n_classes"),
        F.approx_count_distinct("structure_id", rsd).alias("n_structures"),
    )


def plddt_band_counts(means: DataFrame, datasets: DataFrame) -> DataFrame:
    """Structures per dataset in each confidence band of their mean, zero counts included."""
    m = F.col("mean_plddt")
    values = means.select("dataset", "mean_plddt").unionByName(
        datasets.select("dataset", F.lit(None).cast("double").alias("mean_plddt"))
    )
    counts = []
    for name, low, high in PLDDT_BANDS:
        cond = ~F.isnan(m)
        if low is not None:
            cond = cond & (m >= low)
        if high is not None:
            cond = cond & (m < high)
        counts.append(F.count(F.when(cond, True)).alias(name))
    wide = values.groupBy("dataset").agg(*counts)
    stacked = ", ".join(f"'{name}', `{name}`" for name, _, _ in PLDDT_BANDS)
    return wide.selectExpr(
        "dataset", f"stack({len(PLDDT_BANDS)}, {stacked}) as (band, n_structures)"
    ).withColumn("n_structures", F.col("n_structures").cast("bigint"))
