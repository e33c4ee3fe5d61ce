"""Parser, collation and summaries on plain folders.

Each step takes folders and needs nothing but the files in them, so it can run
alone: on the output folder of a search, or on reports from elsewhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstats import layout
from foldstats.functions import paths, text
from foldstats.functions.rows import select_where
from foldstats.operators import hits as hit_ops
from foldstats.operators import outputs, reports
from foldstats.operators.summaries import UNASSIGNED
from foldstats.session import configure, new_run_dir
from foldstats.sources import sinks
from foldstats.sources import tables as t
from foldstats.sources.plain_files import read_plain_files


def _stacked(spark: SparkSession, folders: Mapping[str, str], suffix: str) -> DataFrame:
    """The files of all folders, with the name of each one's dataset."""
    tables = [read_plain_files(spark, folder, suffix).withColumn("dataset", F.lit(name)) for name, folder in folders.items()]
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.union(table)
    return stacked


def parse_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Write a ``.parsed`` report beside every readable hit file; ``folders`` maps datasets to folders.

    Returns a row per report: ``dataset, structure_id, n_hits, n_classes,
    mean_plddt``.  A file with its header alone gives a report with mean 0; an
    empty file, or one with a bad line, gives none.
    """
    configure(spark)
    files = _stacked(spark, folders, layout.HIT_FILE_SUFFIX).withColumn("structure_id", paths.structure_id_of_hit_file(F.col("path")))
    labels = F.transform("hits", lambda h: h["cath_id"])
    mean = F.when(F.col("file_hits") > 0, F.col("file_plddt_sum") / F.col("file_hits")).otherwise(0.0)
    parsed = select_where(
        hit_ops.parse_hit_files(files), (F.col("n_lines") > 0) & (F.col("n_bad") == 0),
        "dataset", "structure_id", "path", F.col("file_hits").alias("n_hits"), mean.alias("mean_plddt"), labels.alias("labels"))
    folder = new_run_dir(spark, "parsed-folders")
    parsed.write.parquet(folder)  # parsed once, for the reports and for the result
    parsed = spark.read.parquet(folder)
    counted = F.transform(F.array_sort(F.array_distinct("labels")), lambda label: F.concat(
        label, F.lit(","), F.size(F.filter("labels", lambda other: other == label)).cast("string"), F.lit("\n")))
    report = F.concat(F.lit("#"), "structure_id", F.lit(" Results. mean plddt: "), text.float_text(F.col("mean_plddt")),
                      F.lit("\ncath_id,count\n"), F.array_join(counted, ""))
    beside = F.concat(F.regexp_extract("path", "^(.*/)[^/]*\\z", 1), "structure_id", F.lit(layout.REPORT_SUFFIX))
    sinks.write_text_files(parsed.select(beside.alias("path"), report.alias("text")), "path", "text")
    return parsed.select("dataset", "structure_id", "n_hits", F.size(F.array_distinct("labels")).cast("bigint").alias("n_classes"), "mean_plddt")


def _reports(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    return _stacked(spark, folders, layout.REPORT_SUFFIX).select("dataset", "path", text.split_lines(F.col("content")).alias("lines"))


def collate_folder(spark: SparkSession, folder: str, out_file: str) -> None:
    """Flatten the reports of ``folder`` into a CSV ``id,mean_plddt,cath_id,count``."""
    configure(spark)
    sinks.write_collated_reports_csv(reports.collate_reports(_reports(spark, {"": folder}), ""), out_file)


def summarize_folders(spark: SparkSession, folders: Mapping[str, str], out_dir: str) -> None:
    """From the reports of each dataset's folder, write ``<dataset>_cath_summary.csv`` and one ``plDDT_means.csv``."""
    configure(spark)
    found, names, out = _reports(spark, folders), tuple(folders), out_dir.rstrip("/")
    totals = reports.summary_class_totals(reports.report_counts(found), names)
    for name in names:
        rows = totals.where(F.col("dataset") == name).orderBy(F.col("cath_id") != UNASSIGNED, "cath_id")
        sinks.write_csv(rows.select("cath_id", F.col("total").alias("count")), f"{out}/{name}_cath_summary.csv", single_file=True)
    sinks.write_plddt_means(reports.summarize_datasets(reports.report_means(found), names), f"{out}/plDDT_means.csv")


def lay_out_hit_files(spark: SparkSession, tables_dir: str, base: str, root: str = layout.DEFAULT_ROOT) -> dict[str, str]:
    """Write the current hit files of a store as plain files below ``base``; returns the folder of each dataset."""
    configure(spark)
    files = outputs.current_versions(t.read_table(spark, tables_dir, t.SEARCH_FILES), root)
    place = F.concat(F.lit("/"), "dataset", F.lit(f"/{layout.OUTPUT}/"), "structure_id", F.lit(layout.HIT_FILE_SUFFIX))
    sinks.write_text_files(files.select(place.alias("path"), "content"), "path", "content", base)
    names = outputs.current_search_outputs(t.read_table(spark, tables_dir, t.SEARCH_FILES), root).select("dataset").distinct()
    return {r["dataset"]: f"{base}/{r['dataset']}/{layout.OUTPUT}" for r in names.orderBy("dataset").collect()}  # one row per proteome


def rebuild_reports_from_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the store's hit files out as folders and run all three steps on these."""
    base = new_run_dir(spark, "plain-store").removeprefix("file:")
    folders = lay_out_hit_files(spark, tables_dir, base)
    found = parse_folders(spark, folders)
    for name, folder in folders.items():
        collate_folder(spark, folder, f"{base}/{name}/collated.csv")
    summarize_folders(spark, folders, f"{base}/summary")
    return found
