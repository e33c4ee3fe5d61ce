"""The search tool's hit files: current versions, ids and their link to structures.

The hit-file table holds one row per file *version* (reruns rewrite a path;
log shipping repeats rows and delivers them out of order).  The output folder
holds only the latest write of each path, so every hit-based result starts
from :func:`current_search_outputs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.functions import paths

OUTPUT_COLUMNS = ["dataset", "structure_id", "path", "modification_time", "length"]


def current_versions(search_files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Latest version of every hit-file path, with its content.

    A newer version replaces an older one whatever the arrival order; exact
    repeats are one version.  Planned as a ``row_number`` group limit, which
    Spark evaluates partially before the shuffle, so a path with very many
    versions is cut down to one row per map task before it is moved.
    """
    latest_first = Window.partitionBy("path").orderBy(F.col("modification_time").desc())
    return (
        search_files.filter(F.col("path").isNotNull())
        .withColumn("_version_rank", F.row_number().over(latest_first))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
        .withColumn("dataset", paths.dataset_of(F.col("path"), root))
        .withColumn("structure_id", paths.structure_id_of_hit_file(F.col("path")))
    )


def current_search_outputs(search_files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """One row per hit-file path: its current version's time and size."""
    return current_versions(search_files.drop("content"), root).select(*OUTPUT_COLUMNS)


def hit_file_ids(search_files: DataFrame) -> DataFrame:
    """Each hit file's structure id next to the id the old character stripping gave."""
    files = (
        search_files.select("path")
        .distinct()
        .filter(paths.file_name(F.col("path")).endswith(layout.HIT_FILE_SUFFIX))
    )
    return (
        files.withColumn("structure_id", paths.structure_id_of_hit_file(F.col("path")))
        .withColumn("legacy_id", paths.legacy_structure_id(F.col("path")))
        .withColumn("differs", F.col("structure_id") != F.col("legacy_id"))
    )


def with_output_path(taken: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Add ``output_path``: where the search tool writes each taken file's hits."""
    return taken.withColumn(
        "output_path", paths.output_path(root, F.col("dataset"), F.col("structure_id"))
    )


def match_outputs(taken: DataFrame, outputs: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Taken files split by whether a current output exists for their id.

    Empty and header-only outputs count as existing.  ``outputs`` is
    :func:`current_search_outputs`.
    """
    present = outputs.select(F.col("path").alias("output_path"), F.lit(True).alias("has_output"))
    return (
        with_output_path(taken, root)
        .join(present, "output_path", "left")
        .select(
            "dataset", "structure_id", "path",
            F.coalesce(F.col("has_output"), F.lit(False)).alias("has_output"),
        )
    )


def orphan_search_outputs(outputs: DataFrame, taken: DataFrame) -> DataFrame:
    """Current hit files whose (dataset, structure id) no taken file yields."""
    return outputs.join(
        taken.select("dataset", "structure_id"), ["dataset", "structure_id"], "left_anti"
    ).select("dataset", "structure_id", "path", "modification_time")


def stale_search_outputs(taken: DataFrame, outputs: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Taken files whose current output is older than the structure file itself."""
    out = outputs.select(
        F.col("path").alias("output_path"), F.col("modification_time").alias("output_time")
    )
    return (
        with_output_path(taken, root)
        .join(out, "output_path")
        .filter(F.col("output_time") < F.col("modification_time"))
        .select(
            "dataset", "structure_id",
            F.col("path").alias("structure_path"), "output_path",
            F.col("modification_time").alias("structure_time"), "output_time",
        )
    )


# DuckDB statement of the current version of every hit file.
CURRENT_SEARCH_OUTPUTS_SQL = """
SELECT split_part(substr(path, length('/data/proteomes/') + 1), '/', 1) AS dataset,
       CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '_search.tsv')
            THEN left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 11)
            ELSE regexp_extract(path, '[^/]*$') END AS structure_id,
       path, modification_time, length
FROM (SELECT DISTINCT path, modification_time, length FROM search_files)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
"""

# DuckDB statement of the exact and legacy ids of every hit file.
HIT_FILE_IDS_SQL = """
WITH f AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM search_files
)
SELECT path,
       left(name, length(name) - 11) AS structure_id,
       rtrim(name, '_search.tsv') AS legacy_id,
       left(name, length(name) - 11) <> rtrim(name, '_search.tsv') AS differs
FROM f WHERE ends_with(name, '_search.tsv')
"""

_TAKEN_AND_CURRENT_SQL = """
WITH taken AS (
  SELECT dataset, split_part(name, '.', 1) AS structure_id, path, modification_time,
         '/data/proteomes/' || dataset || '/output/' || split_part(name, '.', 1) || '_search.tsv' AS output_path
  FROM (SELECT *, CASE WHEN starts_with(path, '/data/proteomes/' || dataset || '/structures/')
                       THEN substr(path, length('/data/proteomes/' || dataset || '/structures/') + 1) END AS name
        FROM structure_files)
  WHERE name IS NOT NULL AND strpos(name, '/') = 0 AND NOT starts_with(name, '.') AND ends_with(name, '.pdb')
), cur AS (""" + CURRENT_SEARCH_OUTPUTS_SQL + """)
"""

# DuckDB statement of which taken files have a current output.
MATCH_OUTPUTS_SQL = _TAKEN_AND_CURRENT_SQL + """
SELECT t.dataset, t.structure_id, t.path, c.path IS NOT NULL AS has_output
FROM taken t LEFT JOIN cur c ON c.path = t.output_path
"""

# DuckDB statement of current outputs no taken file yields.
ORPHAN_SEARCH_OUTPUTS_SQL = _TAKEN_AND_CURRENT_SQL + """
SELECT c.dataset, c.structure_id, c.path, c.modification_time FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.dataset = c.dataset AND t.structure_id = c.structure_id)
"""

# DuckDB statement of outputs older than their structure file.
STALE_SEARCH_OUTPUTS_SQL = _TAKEN_AND_CURRENT_SQL + """
SELECT t.dataset, t.structure_id, t.path AS structure_path, c.path AS output_path,
       t.modification_time AS structure_time, c.modification_time AS output_time
FROM taken t JOIN cur c ON c.path = t.output_path
WHERE c.modification_time < t.modification_time
"""

# DuckDB statement of the numbered lines of every current hit file.
HIT_FILE_LINES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT path, modification_time, content FROM search_files)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), split AS (
  SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                    ELSE regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS lines
  FROM cur
)
SELECT path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line FROM split
"""

# DuckDB statement of which current hit files hold more than a header.
VALIDATE_HIT_FILES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT path, modification_time, content FROM search_files)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) = 1
), split AS (
  SELECT path, CASE WHEN content = '' THEN 0
                    ELSE len(regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n')) END AS n
  FROM cur
)
SELECT split_part(substr(path, length('/data/proteomes/') + 1), '/', 1) AS dataset,
       CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '_search.tsv')
            THEN left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 11)
            ELSE regexp_extract(path, '[^/]*$') END AS structure_id,
       path, CAST(n AS INTEGER) AS n_lines, n > 1 AS has_hits
FROM split
"""
