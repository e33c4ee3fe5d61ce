"""Which structure files the annotation job takes, and the ids they yield.

A structure file is taken when it lies directly in its dataset's
``structures`` folder, is not hidden and ends in ``.pdb`` (case matters).
Empty files and names starting with '_' are taken; the search tool decides
what to do with them.  The structure id is the file name up to its first '.',
so ``x.v2.pdb`` and ``x.pdb`` both yield ``x`` and would share one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.functions import paths

LISTING_COLUMNS = ["dataset", "structure_id", "path", "length", "modification_time"]


def classify_listing(files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Add ``structure_id`` (NULL when not taken) and ``reason`` (NULL when taken).

    ``reason`` is the first rule the file breaks: ``not_direct`` (not directly
    in its dataset's structures folder), ``hidden`` (name starts with '.') or
    ``suffix`` (name does not end in ``.pdb``).
    """
    name = paths.name_in_folder(F.col("path"), root, F.col("dataset"), layout.STRUCTURES)
    reason = (
        F.when(name.isNull(), F.lit("not_direct"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(~name.endswith(layout.STRUCTURE_SUFFIX), F.lit("suffix"))
    )
    return files.withColumn("reason", reason).withColumn(
        "structure_id",
        F.when(F.col("reason").isNull(), paths.structure_id_of_structure(name)),
    )


def list_structures(files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """The taken structure files with their structure ids (one row per file)."""
    return (
        classify_listing(files, root)
        .filter(F.col("reason").isNull())
        .select(*LISTING_COLUMNS)
    )


def listing_exclusions(files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Every listed file the job does not take, with the reason it is skipped."""
    return (
        classify_listing(files, root)
        .filter(F.col("reason").isNotNull())
        .select("dataset", "path", "reason")
    )


def duplicate_structure_ids(taken: DataFrame) -> DataFrame:
    """Structure ids yielded by two or more taken files, with their paths.

    Such files would share one search output and one report.  Ids compare
    exactly; paths are listed in ascending byte order.
    """
    return (
        taken.groupBy("dataset", "structure_id")
        .agg(F.count("*").alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("n_files") >= 2)
    )


# DuckDB statement of the taken-file rule over the structure_files table.
LIST_STRUCTURES_SQL = """
WITH t AS (
  SELECT *, '/data/proteomes/' || dataset || '/structures/' AS prefix FROM structure_files
), n AS (
  SELECT *, CASE WHEN starts_with(path, prefix) THEN substr(path, length(prefix) + 1) END AS name FROM t
)
SELECT dataset, split_part(name, '.', 1) AS structure_id, path, length, modification_time
FROM n
WHERE name IS NOT NULL AND strpos(name, '/') = 0 AND NOT starts_with(name, '.')
  AND ends_with(name, '.pdb')
"""

# DuckDB statement of the exclusion reasons.
LISTING_EXCLUSIONS_SQL = """
WITH t AS (
  SELECT *, '/data/proteomes/' || dataset || '/structures/' AS prefix FROM structure_files
), n AS (
  SELECT *, CASE WHEN starts_with(path, prefix) AND strpos(substr(path, length(prefix) + 1), '/') = 0
                 THEN substr(path, length(prefix) + 1) END AS name FROM t
)
SELECT dataset, path,
       CASE WHEN name IS NULL THEN 'not_direct'
            WHEN starts_with(name, '.') THEN 'hidden'
            ELSE 'suffix' END AS reason
FROM n
WHERE name IS NULL OR starts_with(name, '.') OR NOT ends_with(name, '.pdb')
"""

# DuckDB statement of the ids yielded by several taken files.
DUPLICATE_STRUCTURE_IDS_SQL = f"""
WITH taken AS ({LIST_STRUCTURES_SQL})
SELECT dataset, structure_id, count(*) AS n_files, list_sort(list(path)) AS paths
FROM taken GROUP BY dataset, structure_id HAVING count(*) >= 2
"""
