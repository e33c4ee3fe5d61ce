"""Groups of things that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstats.session import new_run_dir


def save_links(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` (the component's smallest id) for every id in ``links`` (``a``, ``b``).

    Every id is linked to the smallest id it knows of, and its neighbours learn
    of that one too; repeated, this turns each component into a star around its
    smallest id, in about as many rounds as the logarithm of its width.  Links
    are written out after each round, so a lost executor costs one round only.
    No step gathers an id's neighbours: all aggregates are minima.
    """
    links = save_links(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Neighbours above an id, and the id itself, move to its smallest neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Neighbours below an id move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")
        ).select("l.*").where("a <> b").distinct()
        new = save_links(small)
        changed = not new.exceptAll(links).isEmpty() or not links.exceptAll(new).isEmpty()
        links = new
        if not changed:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
