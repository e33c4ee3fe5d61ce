"""Where a structure's classified domains lie along its chain.

A hit's chopping lists the residues of its domain, such as ``12-140,160-210``.
All of a structure's hits are in one hit file, so everything here is worked out
inside the file's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstats.functions.rows import select_where
from foldstats.operators.search import merge_ranges
from foldstats.operators.summaries import NULL_LABEL, UNASSIGNED

def _number(text: Column) -> Column:
    return text.try_cast("decimal(38,0)")


def domain_architectures(parsed: DataFrame) -> DataFrame:
    """How many structures of each dataset have their classes in which order, and in how many datasets it occurs.

    Hits are ordered by the residue at which they start; those whose chopping
    starts with no number come last, and equal ones stay in the file's order.
    """
    def place(h: Column) -> Column:
        start = _number(F.regexp_extract(F.coalesce(h["chopping"], F.lit("")), "^([0-9]+)", 1))
        return F.struct(start.isNull().alias("none"), start.alias("start"), h["line_no"].alias("line_no"), h["cath_id"].alias("cath_id"))

    order = F.array_join(F.transform(F.sort_array(F.transform("hits", place)), lambda h: h["cath_id"]), "|")
    found = select_where(parsed.withColumn("architecture", order), F.expr("n_bad = 0 and file_hits > 0"), "dataset", "architecture")
    per_dataset = found.groupBy("dataset", "architecture").agg(F.count("*").alias("n_structures"))
    spread = per_dataset.groupBy("architecture").agg(F.count("*").alias("n_datasets"))
    return per_dataset.join(spread, "architecture").select("dataset", "architecture", "n_structures", "n_datasets")


def _covered(hits: Column, length: Column) -> Column:
    """Number of residues from 1 to ``length`` in any of the hits' ranges; malformed ranges cover none."""
    pattern = "^([0-9]+)-([0-9]+)\\z"
    parts = F.flatten(F.transform(hits, lambda h: F.split(F.coalesce(h["chopping"], F.lit("")), ",", -1)))
    ranges = F.transform(F.filter(parts, lambda p: p.rlike(pattern)), lambda p: F.struct(
        _number(F.regexp_extract(p, pattern, 1)).alias("start"), _number(F.regexp_extract(p, pattern, 2)).alias("end")))
    ranges = F.filter(ranges, lambda r: r["start"] <= r["end"])
    inside = F.transform(ranges, lambda r: F.struct(
        F.least(F.greatest(r["start"], F.lit(1)), length + 1).cast("int").alias("start"), F.least(r["end"], length).cast("int").alias("end")))
    merged = merge_ranges(F.filter(inside, lambda r: r["start"] <= r["end"]))
    return F.aggregate(merged, F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"] + 1)


def residue_coverage(parsed: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per dataset, residues in classified domains, in unassigned domains only, and in none.

    Counts every residue of every structure in ``lengths`` once, whether the
    structure has hits or not.
    """
    hits = select_where(parsed, F.col("n_bad") == 0, "dataset", "structure_id", "hits")
    length = F.greatest(F.col("n_residues"), F.lit(0)).cast("bigint")
    classified = F.filter("hits", lambda h: ~h["cath_id"].isin(UNASSIGNED, NULL_LABEL))
    per_structure = lengths.join(hits, ["dataset", "structure_id"], "left").select(
        "dataset", length.alias("n_residues"),
        F.coalesce(_covered(classified, length), F.lit(0)).alias("classified"),
        F.coalesce(_covered(F.col("hits"), length), F.lit(0)).alias("assigned"))
    total = F.sum("n_residues")
    return per_structure.groupBy("dataset").agg(
        F.count("*").alias("n_structures"), total.alias("n_residues"), F.sum("classified").alias("classified"),
        (F.sum("assigned") - F.sum("classified")).alias("unassigned"), (total - F.sum("assigned")).alias("uncovered"),
        F.when(total > 0, F.sum("classified") / total).otherwise(0.0).alias("classified_share"))
