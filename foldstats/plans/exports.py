"""Jobs that write the annotation's exchange files.

* :func:`export_report_summaries` - from a store's ``.parsed`` reports: one
  ``<dataset>_cath_summary.csv`` per summarised organism (``cath_id,count``,
  ``UNASSIGNED`` first) and ``plDDT_means.csv`` (``organism,mean plddt,plddt
  std``), replaced and then extended one organism at a time, as successive
  runs would append to it.
* :func:`export_collated_reports` - the collated CSV of one dataset's reports.
* :func:`export_hit_summaries` - from current hit files: the collated table,
  per-dataset class summaries (one folder per dataset), confidence statistics,
  the outcome table and the quarantine of rejected hit files.

Spark writes every "file" as a folder of part files; small summaries are
written as a single part.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foldstats.operators import cif, runs, search
from foldstats.operators import hits as hit_ops
from foldstats.operators import reports, summaries
from foldstats.plans.jobs import Store, _domains, _library
from foldstats.sources import sinks
from foldstats.sources import tables as t


def _ordered_classes(totals, count_column: str):
    return totals.select(
        "cath_id", F.col(count_column).alias("count"), (F.col("cath_id") != summaries.UNASSIGNED).alias("_later")
    ).orderBy("_later", "cath_id").drop("_later")


def export_report_summaries(spark: SparkSession, tables_dir: str, out_dir: str, datasets=reports.SUMMARY_DATASETS) -> dict:
    """Write the class summaries and confidence statistics of the named organisms' reports."""
    store = Store(spark, tables_dir)
    out = out_dir.rstrip("/")
    totals = reports.summary_class_totals(store.report_counts(), datasets)
    written = {}
    for name in datasets:
        target = f"{out}/{name}_cath_summary.csv"
        sinks.write_csv(_ordered_classes(totals.filter(F.col("dataset") == name), "total"), target, single_file=True)
        written[name] = target
    stats = reports.summarize_datasets(store.report_means(), datasets)
    means_file = f"{out}/plDDT_means.csv"
    for i, name in enumerate(datasets):
        row = stats.filter(F.col("organism") == name).select("organism", "mean_plddt", "std_plddt")
        header = ["organism", "mean plddt", "plddt std"]
        if i == 0:
            sinks.write_csv(row, means_file, header, single_file=True)
        else:
            sinks.append_csv(row, means_file, header)
    written["plddt_means"] = means_file
    sinks.write_table(reports.rejected_reports(store.reports()), f"{out}/rejected_reports")
    written["rejected_reports"] = f"{out}/rejected_reports"
    return written


def export_collated_reports(spark: SparkSession, tables_dir: str, out_file: str, dataset: str = "human") -> bool:
    """Write the collated CSV of one dataset's reports; False (no file) when it has no report."""
    found = Store(spark, tables_dir).reports()
    if found.where(F.col("dataset") == dataset).isEmpty():
        return False
    sinks.write_collated_reports_csv(reports.collate_reports(found, dataset), out_file)
    return True


def export_hit_summaries(spark: SparkSession, tables_dir: str, out_dir: str, reports_base: str | None = None) -> None:
    """Write the hit-based exchange files and tables of a store under ``out_dir``.

    The parsed hit files are checkpointed once (see
    :meth:`~foldstats.plans.jobs.Store.materialize_parsed`) and every output
    is derived from them.
    """
    store = Store(spark, tables_dir)
    store.materialize_parsed()
    out = out_dir.rstrip("/")
    sinks.write_collated_csv(summaries.collate_hits(store.means(), store.counts()), f"{out}/collated")
    sinks.write_named_class_summaries(store.class_totals(), out)
    sinks.write_csv(store.plddt_stats(), f"{out}/plddt_stats", single_file=True)
    sinks.write_table(store.status(), f"{out}/status", partition_by="dataset")
    sinks.write_table(hit_ops.rejected_hit_files(store.parsed()), f"{out}/rejected_hit_files")
    sinks.write_table(
        runs.resume_after_stop(store.status(), store.taken(), store.outputs(), store.root), f"{out}/resume_worklist"
    )
    if reports_base is not None:
        ok = store.status().where("status = 'ok'").select("dataset", "structure_id").distinct()
        means = store.means().join(ok, ["dataset", "structure_id"], "left_semi")
        sinks.write_reports(reports.render_reports(means, store.counts(), store.root), reports_base)


def export_embedding_search(spark: SparkSession, tables_dir: str, out_dir: str, k: int = 3) -> None:
    """Write the invalid-query quarantine, the top-``k`` neighbours and the embedding annotation."""
    store = Store(spark, tables_dir)
    out = out_dir.rstrip("/")
    domains, library = _domains(store), _library(store)
    sinks.write_table(search.invalid_query_embeddings(domains), f"{out}/invalid_query_embeddings")
    sinks.write_table(search.search_library(domains, library, k=k), f"{out}/nearest_library")
    sinks.write_table(search.embedding_annotation(domains, library), f"{out}/embedding_annotation")


def export_pdb_files(spark: SparkSession, tables_dir: str, base: str) -> None:
    """Write one PDB text per convertible mmCIF file, beside it with a ``.pdb`` suffix, under ``base``."""
    parsed = cif.parse_cif_files(Store(spark, tables_dir).read(t.CIF_FILES, "path", "dataset", "content"))
    texts = cif.pdb_texts(parsed).withColumn(
        "target", F.regexp_replace("path", "\\.cif$", ".pdb")
    )
    sinks.write_text_files(texts, "target", "pdb_text", base)
