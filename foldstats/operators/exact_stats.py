"""Confidence statistics whose bits do not depend on partitions, order or batches.

A dataset's statistics are formed from its structures' means (each structure
weighs the same).  Every Arrow batch first folds its structures into one row
of moments per dataset, so a dataset holding a large share of all structures
sends only as many rows as there are batches, and those rows add up exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstats.functions.exact import Moments, exact_mean, exact_sum

MOMENT_SCHEMA = "dataset string, n bigint, total string, squares string, nans bigint, highs bigint, lows bigint"
STATS_SCHEMA = f"{MOMENT_SCHEMA}, mean_plddt double, std_plddt double"


def _rows(moments: dict[str | None, Moments], finished: bool) -> pa.RecordBatch:
    found = list(moments.items())
    columns = {
        "dataset": pa.array([d for d, _ in found], pa.string()),
        "n": pa.array([m.n for _, m in found], pa.int64()),
        "total": pa.array([str(m.total) for _, m in found], pa.string()),
        "squares": pa.array([str(m.squares) for _, m in found], pa.string()),
        "nans": pa.array([m.nans for _, m in found], pa.int64()),
        "highs": pa.array([m.highs for _, m in found], pa.int64()),
        "lows": pa.array([m.lows for _, m in found], pa.int64()),
    }
    if finished:
        columns["mean_plddt"] = pa.array([m.mean() for _, m in found], pa.float64())
        columns["std_plddt"] = pa.array([m.deviation() for _, m in found], pa.float64())
    return pa.RecordBatch.from_pydict(columns)


def _fold_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        moments: dict[str | None, Moments] = defaultdict(Moments)
        for dataset, before, after in zip(*(batch.column(c).to_pylist() for c in ("dataset", "before", "after"))):
            counted = moments[dataset]
            if before is not None:
                counted.add(float(before), -1)
            if after is not None:
                counted.add(float(after))
        yield _rows(moments, finished=False)


def change_moments(changes: DataFrame) -> DataFrame:
    """Moments by which changed structure means move their dataset.

    ``changes`` holds ``dataset`` and the mean ``before`` and ``after`` as
    text, null where the structure had or has none.
    """
    return changes.select("dataset", "before", "after").mapInArrow(_fold_changes, MOMENT_SCHEMA)


def _merge(table: pa.Table) -> pa.Table:
    merged = Moments()
    for r in table.to_pylist():
        merged.merge(Moments(r["n"], Fraction(r["total"]), Fraction(r["squares"]), r["nans"], r["highs"], r["lows"]))
    return pa.Table.from_batches([_rows({table.column("dataset")[0].as_py(): merged}, finished=True)])


def merge_moments(moments: DataFrame) -> DataFrame:
    """One row per dataset: its moments added up, with their mean and deviation."""
    return moments.groupBy("dataset").applyInArrow(_merge, STATS_SCHEMA)


def confidence_columns(stats: DataFrame) -> DataFrame:
    """``dataset, n_structures, mean_plddt, std_plddt`` of merged moments."""
    return stats.select("dataset", F.col("n").alias("n_structures"), "mean_plddt", "std_plddt")


def _structure_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, after = (
            pa.array([repr(exact_mean(exact_sum(v), len(v))) if v else None for v in batch.column(c).to_pylist()], pa.string())
            for c in ("before", "after"))
        yield pa.RecordBatch.from_arrays([batch.column("dataset"), before, after], names=["dataset", "before", "after"])


def structure_means(scores: DataFrame) -> DataFrame:
    """Exact means, as text that keeps nan apart from null, of the scores ``before`` and ``after`` a change of each structure."""
    return scores.select("dataset", "before", "after").mapInArrow(_structure_means, "dataset string, before string, after string")


def exact_dataset_stats(parsed: DataFrame) -> DataFrame:
    """Per dataset with a hit file: structures with accepted hits, exact mean and deviation of their means.

    ``parsed`` holds current hit files, parsed.  The scores of one structure
    (usually one file) meet in one row.
    """
    scores = F.when(F.col("n_bad") == 0, F.transform("hits", lambda h: h["plddt"]))
    structures = (
        parsed.select("dataset", "structure_id", scores.alias("scores"))
        .groupBy("dataset", "structure_id")
        .agg(F.flatten(F.collect_list("scores")).alias("scores"))
        .select("dataset", F.lit(None).cast("array<double>").alias("before"), F.col("scores").alias("after"))
    )
    return confidence_columns(merge_moments(change_moments(structure_means(structures))))
