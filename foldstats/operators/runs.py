"""Search-tool run log and the annotation outcome of every structure file.

The tool's log holds one record per attempt; records can arrive twice and out
of order, and attempts cut short by a cluster stop have no exit code and are
followed by a restart.  Together with the landed hit files this gives one
outcome per taken structure file: ``ok``, ``tool_failed``,
``missing_output``, ``no_hits`` or ``parse_error``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.operators.outputs import with_output_path

STATUSES = ["ok", "tool_failed", "missing_output", "no_hits", "parse_error"]


def distinct_attempts(tool_runs: DataFrame) -> DataFrame:
    """One row per attempt: repeated log records of one ``run_id`` are copies."""
    return tool_runs.dropDuplicates(["run_id"])


def latest_tool_attempts(tool_runs: DataFrame) -> DataFrame:
    """Per structure file: attempts, stopped attempts and the latest attempt's outcome.

    The latest attempt has the greatest ``started_at`` (ties: greater
    ``run_id``); arrival order of the records does not matter.
    """
    attempts = distinct_attempts(tool_runs)
    latest = F.max_by(
        F.struct("run_id", "started_at", "finished_at", "exit_code"),
        F.struct("started_at", "run_id"),
    )
    per_path = attempts.groupBy("path").agg(
        F.count("*").alias("n_attempts"),
        F.count(F.when(F.col("exit_code").isNull(), True)).alias("n_stopped"),
        latest.alias("_latest"),
        F.min("dataset").alias("dataset"),
    )
    code = F.col("_latest.exit_code")
    return per_path.select(
        "dataset", "path", "n_attempts", "n_stopped",
        F.col("_latest.run_id").alias("run_id"),
        F.col("_latest.started_at").alias("started_at"),
        F.col("_latest.finished_at").alias("finished_at"),
        code.alias("exit_code"),
        F.when(code.isNull(), "stopped").when(code == 0, "ok").otherwise("failed").alias("outcome"),
    )


def tool_run_stats(tool_runs: DataFrame) -> DataFrame:
    """Per dataset: attempts, successes, failures, stops, files and tool seconds."""
    attempts = distinct_attempts(tool_runs)
    code = F.col("exit_code")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return attempts.groupBy("dataset").agg(
        F.count("*").alias("attempts"),
        F.count(F.when(code == 0, True)).alias("ok"),
        F.count(F.when(code != 0, True)).alias("failed"),
        F.count(F.when(code.isNull(), True)).alias("stopped"),
        F.count_distinct("path").alias("files"),
        F.coalesce(F.sum(F.when(F.col("finished_at").isNotNull(), seconds)), F.lit(0.0)).alias("total_seconds"),
    )


def annotate_landed_outputs(
    taken: DataFrame,
    latest: DataFrame,
    parsed: DataFrame,
    root: str = layout.DEFAULT_ROOT,
) -> DataFrame:
    """One outcome per taken structure file, with mean pLDDT and hit count when usable.

    ``latest`` is :func:`latest_tool_attempts` and ``parsed`` the parsed
    current hit files (one row per current path).  The first matching status
    wins: a latest attempt that did not succeed, no output, a header-only
    output, a rejected output, else ``ok``.  Structure totals over all
    current files of a structure are attached to the file rows by one window,
    so the hit files are parsed once.
    """
    structure = Window.partitionBy("dataset", "structure_id")
    accepted = (F.col("n_bad") == 0) & (F.col("file_hits") > 0)
    n_struct = F.sum(F.when(accepted, F.col("file_hits"))).over(structure)
    sum_struct = F.sum(F.when(accepted, F.col("file_plddt_sum"))).over(structure)
    landed = (
        parsed.select("dataset", "structure_id", "path", "has_hits", "n_bad", "file_hits", "file_plddt_sum")
        .withColumn("_n", n_struct)
        .withColumn("_mean", sum_struct / F.col("_n"))
        .select(F.col("path").alias("output_path"), F.lit(True).alias("_landed"), "has_hits", "n_bad", "_n", "_mean")
    )
    outcome = latest.select("path", "outcome")
    status = (
        F.when(F.col("outcome").isNotNull() & (F.col("outcome") != "ok"), "tool_failed")
        .when(F.col("_landed").isNull(), "missing_output")
        .when(~F.col("has_hits"), "no_hits")
        .when(F.col("n_bad") > 0, "parse_error")
        .otherwise("ok")
    )
    judged = (
        with_output_path(taken, root)
        .join(outcome, "path", "left")
        .join(landed, "output_path", "left")
        .withColumn("status", status)
    )
    ok = F.col("status") == "ok"
    return judged.select(
        "dataset", "structure_id", "path", "status",
        F.when(ok, F.col("_n")).cast("bigint").alias("n_hits"),
        F.when(ok, F.col("_mean")).alias("mean_plddt"),
    )


def status_counts_by_dataset(status: DataFrame) -> DataFrame:
    """Files per dataset and outcome, all five outcomes listed with zero counts."""
    wide = status.groupBy("dataset").agg(
        *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in STATUSES]
    )
    stacked = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return wide.selectExpr("dataset", f"stack({len(STATUSES)}, {stacked}) as (status, n_files)")


def resume_after_stop(status: DataFrame, taken: DataFrame, outputs: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Taken files to search again after a stop: failed, missing or stale outputs."""
    out_time = outputs.select(F.col("path").alias("output_path"), F.col("modification_time").alias("output_time"))
    files = (
        with_output_path(taken, root)
        .select("path", "output_path", F.col("modification_time").alias("structure_time"))
        .join(out_time, "output_path", "left")
    )
    reason = (
        F.when(F.col("status").isin("tool_failed", "missing_output"), F.col("status"))
        .when(F.col("output_time") < F.col("structure_time"), F.lit("stale"))
    )
    return (
        status.select("dataset", "structure_id", "path", "status")
        .join(files.select("path", "output_time", "structure_time"), "path")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("dataset", "structure_id", "path", "reason")
    )


def dataset_overview(status: DataFrame, parsed: DataFrame, datasets: DataFrame) -> DataFrame:
    """One proteome-report row per dataset.

    ``status`` is :func:`annotate_landed_outputs`, ``parsed`` the parsed
    current hit files and ``datasets`` the listed datasets.  Hits, distinct
    classes and the mean and deviation of per-structure means come from one
    aggregation over the parsed files: every accepted file yields a structure
    row (its hit count and pLDDT sum) and one row per distinct label, grouped
    once by (dataset, kind, key) and then by dataset.
    """
    accepted = F.col("n_bad") == 0
    labels = F.transform(F.array_distinct(F.transform("hits", lambda h: h["cath_id"])), lambda c: F.struct(
        F.lit("class").alias("kind"), c.alias("key"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total")
    ))
    own = F.array(F.struct(
        F.lit("structure").alias("kind"), F.col("structure_id").alias("key"),
        F.col("file_hits").alias("n"), F.col("file_plddt_sum").alias("total"),
    ))
    tagged = parsed.select("dataset", F.inline(F.when(accepted, F.concat(own, labels))))
    keyed = tagged.groupBy("dataset", "kind", "key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    structure = (F.col("kind") == "structure") & (F.col("n") > 0)
    mean = F.when(structure, F.col("total") / F.col("n"))
    listed = datasets.select("dataset", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("key"),
                             F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("total"))
    n_means = F.count(mean)
    found = keyed.unionByName(listed).groupBy("dataset").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "structure", F.col("n"))), F.lit(0)).alias("hits"),
        F.count(F.when(F.col("kind") == "class", True)).alias("classes"),
        F.coalesce(F.avg(mean), F.lit(0.0)).alias("mean_plddt"),
        F.when(n_means < 2, F.lit(0.0)).otherwise(F.stddev_samp(mean)).alias("std_plddt"),
        F.max(structure | F.col("kind").isNull()).alias("_reported"),
    ).filter(F.col("_reported"))
    files = status.groupBy("dataset").agg(
        F.count("*").alias("taken"), F.count(F.when(F.col("status") == "ok", True)).alias("ok")
    )
    return found.join(files, "dataset", "left").select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("taken", "ok", "hits", "classes")],
        "mean_plddt", "std_plddt",
    )


# DuckDB statement of the latest attempt per structure file.
LATEST_TOOL_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM tool_runs),
agg AS (
  SELECT path, count(DISTINCT run_id) AS n_attempts,
         count(DISTINCT CASE WHEN exit_code IS NULL THEN run_id END) AS n_stopped
  FROM a GROUP BY path
),
last AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY path ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT last.dataset, agg.path, agg.n_attempts, agg.n_stopped, last.run_id, last.started_at,
       last.finished_at, last.exit_code,
       CASE WHEN last.exit_code IS NULL THEN 'stopped' WHEN last.exit_code = 0 THEN 'ok' ELSE 'failed' END AS outcome
FROM agg JOIN last USING (path)
"""

# DuckDB statement of the per-dataset run statistics.
TOOL_RUN_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM tool_runs)
SELECT dataset, count(*) AS attempts,
       count(*) FILTER (WHERE exit_code = 0) AS ok,
       count(*) FILTER (WHERE exit_code <> 0) AS failed,
       count(*) FILTER (WHERE exit_code IS NULL) AS stopped,
       count(DISTINCT path) AS files,
       coalesce(sum(CASE WHEN finished_at IS NOT NULL
                    THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 END), 0) AS total_seconds
FROM a GROUP BY dataset
"""
