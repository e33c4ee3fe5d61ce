"""Per-structure ``.parsed`` reports: reading them back, and rendering new ones.

A report is three parts: line 1 ``#<id> Results. mean plddt: <mean>``,
line 2 the header ``cath_id,count`` and then one ``label,count`` line per
class.  Reports are read the way the summary tools read them: files under two
lines are skipped, the mean is the text after the last ':' of line 1, and a
report body is used up to its first bad line.  Like hit files, each report is
one row and is examined inside that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.functions import paths, text
from foldstats.functions.rows import select_where
from foldstats.operators.summaries import UNASSIGNED, mean_and_deviation

SUMMARY_DATASETS = ("human", "ecoli")


def report_texts(report_files: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Report files of each dataset's report folder as ``(dataset, path, lines)``.

    A report lies directly in ``<root>/<dataset>/reports`` and ends in
    ``.parsed``; dot-files count, other suffixes do not.  Files of every line
    count are kept; readers drop those under two lines.
    """
    name = paths.name_in_folder(F.col("path"), root, F.col("dataset"), layout.REPORTS)
    return report_files.filter(
        name.isNotNull() & name.endswith(layout.REPORT_SUFFIX)
    ).select("dataset", "path", text.split_lines(F.col("content")).alias("lines"))


# Readers skip reports under two lines.  The tests below are applied inside
# generators rather than filters so that each report's text is split once
# (see foldstats.functions.rows).
def _readable() -> Column:
    return F.size("lines") >= 2


def report_file_lines(reports: DataFrame) -> DataFrame:
    """Numbered lines of every report with at least two lines."""
    return (
        reports.select("dataset", "path", F.posexplode(F.when(_readable(), F.col("lines"))).alias("pos", "line"))
        .select("dataset", "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def _head(lines: Column):
    first = text.py_strip(F.get(lines, 0))
    report_id = F.regexp_replace(text.first_token(first), "^#+", "")
    mean_text = text.py_strip(text.after_last(first, ":"))
    return first, report_id, mean_text


def report_means(reports: DataFrame) -> DataFrame:
    """Structure id and numeric mean pLDDT from line 1 of each readable report."""
    _, report_id, mean_text = _head(F.col("lines"))
    return select_where(
        reports, _readable() & text.is_number(mean_text),
        "dataset", "path", report_id.alias("report_id"), text.to_double(mean_text).alias("mean_plddt"),
    )


def _body_line(line: Column, i: Column) -> Column:
    parts = F.split(text.py_strip(line), ",", -1)
    count_text = text.py_strip(F.get(parts, 1))
    good = (F.size(parts) == 2) & F.coalesce(count_text.rlike(text.INTEGER_PATTERN), F.lit(False))
    return F.struct(
        (i + 3).cast("int").alias("line_no"),
        F.get(parts, 0).alias("cath_id"),
        count_text.try_cast("bigint").alias("hit_count"),
        good.alias("good"),
    )


def _with_body(reports: DataFrame) -> DataFrame:
    """Add ``body`` (typed lines 3 on) and ``first_bad`` (its first bad line_no or NULL)."""
    body = F.transform(F.slice("lines", 3, F.greatest(F.size("lines") - 2, F.lit(0))), _body_line)
    bad = F.filter(F.col("body"), lambda b: ~b["good"])
    return reports.withColumn("body", body).withColumn(
        "first_bad", F.array_min(F.transform(bad, lambda b: b["line_no"]))
    )


def report_counts(reports: DataFrame) -> DataFrame:
    """Class counts of report bodies, each report read up to its first bad line."""
    kept = F.filter(
        F.col("body"),
        lambda b: F.col("first_bad").isNull() | (b["line_no"] < F.col("first_bad")),
    )
    return (
        _with_body(reports)
        .select("dataset", "path", F.inline(F.when(_readable(), kept)))
        .select("dataset", "path", "line_no", "cath_id", "hit_count")
    )


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Reports the readers skip wholly or partly, with the first reason that applies."""
    _, _, mean_text = _head(F.col("lines"))
    short = F.size("lines") < 2
    reason = (
        F.when(short, F.lit("short"))
        .when(~text.is_number(mean_text), F.lit("bad_mean"))
        .when(F.col("first_bad").isNotNull(), F.lit("bad_body"))
    )
    with_reason = _with_body(reports).withColumn("reason", reason)
    return select_where(
        with_reason, F.col("reason").isNotNull(),
        "dataset", "path", "reason",
        F.when(F.col("reason") == "bad_body", F.col("first_bad")).cast("int").alias("bad_line"),
    )


def _collate_line(line: Column, i: Column) -> Column:
    parts = F.split(text.py_strip(line), ",", -1)
    return F.struct(
        (i + 3).cast("int").alias("line_no"),
        F.get(parts, 0).alias("cath_id"),
        F.get(parts, 1).alias("count"),
        (F.size(parts) == 2).alias("good"),
    )


def collate_reports(reports: DataFrame, dataset: str = "human") -> DataFrame:
    """Flatten one dataset's reports into id, mean, class and count text rows.

    Values pass through as text (a mean of ``n/a`` or a count of ``x`` is
    kept).  A report whose line 1 is blank gives nothing; a body line that is
    not two comma-separated parts ends that report, keeping earlier rows.
    """
    first, report_id, mean_text = _head(F.col("lines"))
    body = F.transform(F.slice("lines", 3, F.greatest(F.size("lines") - 2, F.lit(0))), _collate_line)
    stop = F.array_min(F.transform(F.filter(F.col("body"), lambda b: ~b["good"]), lambda b: b["line_no"]))
    kept = F.filter(F.col("body"), lambda b: F.col("_stop").isNull() | (b["line_no"] < F.col("_stop")))
    heads = select_where(
        reports.filter(F.col("dataset") == dataset), _readable() & (F.length(first) > 0),
        "path", report_id.alias("id"), mean_text.alias("mean_plddt"), body.alias("body"),
    )
    return (
        heads.withColumn("_stop", stop)
        .select("path", "id", "mean_plddt", F.inline(kept))
        .select("path", "line_no", "id", "mean_plddt", "cath_id", "count")
    )


def _named_datasets(spark, names) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "dataset string")


def summary_class_totals(counts: DataFrame, datasets=SUMMARY_DATASETS) -> DataFrame:
    """Per named dataset, class totals of its reports with ``UNASSIGNED`` always present."""
    named = _named_datasets(counts.sparkSession, datasets)
    rows = counts.filter(F.col("dataset").isin(*datasets)).select("dataset", "cath_id", "hit_count")
    zeros = named.select("dataset", F.lit(UNASSIGNED).alias("cath_id"), F.lit(0).cast("bigint").alias("hit_count"))
    return (
        rows.unionByName(zeros)
        .groupBy("dataset", "cath_id")
        .agg(F.sum("hit_count").cast("bigint").alias("total"))
    )


def summarize_datasets(means: DataFrame, datasets=SUMMARY_DATASETS) -> DataFrame:
    """Per named dataset (always present): mean and sample deviation of the report means."""
    named = _named_datasets(means.sparkSession, datasets)
    values = (
        means.filter(F.col("dataset").isin(*datasets))
        .select("dataset", "mean_plddt")
        .unionByName(named.select("dataset", F.lit(None).cast("double").alias("mean_plddt")))
    )
    return mean_and_deviation(values, "dataset", "mean_plddt", "n_reports").withColumnRenamed(
        "dataset", "organism"
    )


def summarize_all_datasets(means: DataFrame, report_files: DataFrame) -> DataFrame:
    """Report-based confidence statistics of every dataset of the report table."""
    values = means.select("dataset", "mean_plddt").unionByName(
        report_files.select("dataset", F.lit(None).cast("double").alias("mean_plddt"))
    )
    return mean_and_deviation(values, "dataset", "mean_plddt", "n_reports")


def render_collated(collated: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Report text of every structure of a collated table (one row per structure and class).

    Classes are listed ``UNASSIGNED`` first, then in ascending byte order.
    A label holding ',' or a line break cannot be written unambiguously and
    fails the job.
    """
    unsafe = F.col("cath_id").rlike("[,\\r\\n]")
    checked = F.when(
        unsafe, F.raise_error(F.concat(F.lit("class label cannot be written to a report: "), F.col("cath_id")))
    ).otherwise(F.col("cath_id"))
    classes = (
        collated.select(
            "dataset", "structure_id", "mean_plddt",
            F.struct(
                (F.col("cath_id") != UNASSIGNED).alias("k"), checked.alias("cath_id"), "hit_count"
            ).alias("c"),
        )
        .groupBy("dataset", "structure_id")
        .agg(F.first("mean_plddt").alias("mean_plddt"), F.sort_array(F.collect_list("c")).alias("classes"))
    )
    body = F.array_join(
        F.transform("classes", lambda c: F.concat(c["cath_id"], F.lit(","), c["hit_count"].cast("string"), F.lit("\n"))),
        "",
    )
    report_text = F.concat(
        F.lit("#"), F.col("structure_id"), F.lit(" Results. mean plddt: "),
        text.float_text(F.col("mean_plddt")), F.lit("\ncath_id,count\n"), body,
    )
    return classes.select(
        "dataset", "structure_id",
        paths.report_path(root, F.col("dataset"), F.col("structure_id")).alias("report_path"),
        report_text.alias("text"),
    )


def render_reports(means: DataFrame, counts: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Report text of every structure with accepted hits, from its mean and class counts."""
    collated = counts.join(means.drop("n_hits"), ["dataset", "structure_id"])
    return render_collated(collated, root)


def report_render_diff(files: DataFrame, stored: DataFrame, rendered: DataFrame, root: str = layout.DEFAULT_ROOT) -> DataFrame:
    """Class counts that differ between stored reports and the current hits.

    Compares every structure that has accepted hits (``rendered``, its class
    counts) and a report file at the path its own report would get; a label
    that one side lacks counts 0 there.
    """
    ours = rendered.withColumn("path", paths.report_path(root, F.col("dataset"), F.col("structure_id")))
    compared = ours.select("path", "dataset", "structure_id").distinct().join(files.select("path").distinct(), "path")
    none = F.lit(0).cast("bigint")
    both = stored.select("path", "cath_id", F.col("hit_count").alias("stored"), none.alias("rendered")).union(
        ours.select("path", "cath_id", none, "hit_count"))
    counts = both.groupBy("path", "cath_id").agg(F.sum("stored").alias("stored_count"), F.sum("rendered").alias("rendered_count"))
    return counts.where("stored_count <> rendered_count").join(compared, "path").select(
        "dataset", "structure_id", "cath_id", "stored_count", "rendered_count")


def report_vs_hits_drift(means: DataFrame, structure_means: DataFrame) -> DataFrame:
    """Report mean next to the mean from current hits, per matching report."""
    current = structure_means.select(
        "dataset", F.col("structure_id").alias("report_id"), F.col("mean_plddt").alias("hits_mean")
    )
    return (
        means.withColumnRenamed("mean_plddt", "report_mean")
        .join(current, ["dataset", "report_id"])
        .select(
            "dataset", F.col("report_id").alias("structure_id"), "path", "report_mean", "hits_mean",
            (F.col("hits_mean") - F.col("report_mean")).alias("delta"),
        )
    )


# DuckDB statement of the numbered lines of every readable report.
REPORT_FILE_LINES_SQL = """
WITH r AS (
  SELECT dataset, path, content,
         CASE WHEN starts_with(path, '/data/proteomes/' || dataset || '/reports/')
              THEN substr(path, length('/data/proteomes/' || dataset || '/reports/') + 1) END AS name
  FROM report_files
), split AS (
  SELECT dataset, path,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS lines
  FROM r WHERE name IS NOT NULL AND strpos(name, '/') = 0 AND ends_with(name, '.parsed')
)
SELECT dataset, path, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line
FROM split WHERE len(lines) >= 2
"""
