"""Row selection that keeps an expensive per-row computation single.

Spark pushes a filter below the projection that computes the columns it
tests, by substituting their definitions into the filter condition; when a
column comes from an expensive per-row computation (parsing a whole file),
the computation then runs twice, once in the filter and once above it.
Selecting rows through a generator instead (each row yields a one-element
array when it matches, nothing otherwise) keeps the condition above the
computation, so it runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """``df.filter(condition).select(*columns)`` evaluated above ``df``'s projections."""
    picked = [F.col(c) if isinstance(c, str) else c for c in columns]
    names = [c if isinstance(c, str) else None for c in columns]
    fields = [col.alias(name) if name else col for col, name in zip(picked, names)]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*fields)))))


def explode_where(df: DataFrame, condition: Column, array: str, *columns: str) -> DataFrame:
    """Rows of ``array`` (array of structs) of the rows matching ``condition``, with ``columns``."""
    return df.select(*columns, F.inline(F.when(condition, F.col(array))))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A table of few, large rows (whole files, vector batches) can arrive in
    fewer partitions than the cluster has cores, for instance from a single
    Parquet row group; such work is spread evenly first.  Tables that are
    already split finely are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
