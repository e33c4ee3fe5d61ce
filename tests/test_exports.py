"""Exported files: headers, line ends, ordering, appends and report round trips."""

import glob
import os
import tempfile

from foldstats.plans import exports, jobs


def _part_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [open(p, newline="").read() for p in parts]


def test_report_summary_files(spark, small_tables):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    written = exports.export_report_summaries(spark, small_tables, out)
    human = _part_text(written["human"])
    assert len(human) == 1
    lines = human[0].split("\r\n")
    assert lines[0] == "cath_id,count" and lines[1].startswith("UNASSIGNED,")
    totals = {(r.dataset, r.cath_id): r.total for r in jobs.summary_class_totals(spark, small_tables).collect()}
    body = [line.rsplit(",", 1) for line in lines[1:] if line]
    assert {(c, int(n)) for c, n in body} == {(c, n) for (d, c), n in totals.items() if d == "human"}
    means = _part_text(written["plddt_means"])
    assert len(means) == 2
    assert all(text.startswith("organism,mean plddt,plddt std\r\n") for text in means)
    back = spark.read.options(header=True).csv(written["plddt_means"]).collect()
    assert sorted(r.organism for r in back) == ["ecoli", "human"]


def test_collated_reports_file(spark, small_tables):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    assert exports.export_collated_reports(spark, small_tables, f"{out}/collated.csv")
    text = "".join(_part_text(f"{out}/collated.csv"))
    assert text.startswith("id,mean_plddt,cath_id,count\r\n")
    rows = spark.read.options(header=True).csv(f"{out}/collated.csv").count()
    assert rows == jobs.collate_reports(spark, small_tables).count()
    assert not exports.export_collated_reports(spark, small_tables, f"{out}/none.csv", dataset="no_such_dataset")
    assert not os.path.exists(f"{out}/none.csv")


def test_hit_summary_exports(spark, small_tables):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    exports.export_hit_summaries(spark, small_tables, out)
    collated = spark.read.options(header=True).csv(f"{out}/collated")
    assert collated.columns == ["id", "mean_plddt", "cath_id", "count"]
    assert collated.count() == jobs.collate_hits(spark, small_tables).count()
    datasets = {r.dataset for r in jobs.dataset_class_totals(spark, small_tables).collect()}
    for name in datasets:
        first = _part_text(f"{out}/{name}_cath_summary.csv")[0].split("\r\n")
        assert first[0] == "cath_id,count" and first[1].startswith("UNASSIGNED,")
    assert spark.read.parquet(f"{out}/status").count() == jobs.list_structures(spark, small_tables).count()
    assert spark.read.parquet(f"{out}/resume_worklist").count() == jobs.resume_after_stop(spark, small_tables).count()


def test_pdb_files_written(spark, small_tables):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    exports.export_pdb_files(spark, small_tables, out)
    records = jobs.convert_cif_to_pdb(spark, small_tables).collect()
    by_file = {}
    for r in records:
        by_file.setdefault(r.path, []).append((r.serial, r.record))
    for path, rows in by_file.items():
        with open(out + path[:-4] + ".pdb", encoding="utf-8") as handle:
            lines = handle.read().splitlines()
        assert lines[:-1] == [record for _, record in sorted(rows)] and lines[-1] == "END"


def test_embedding_exports(spark, small_tables):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    exports.export_embedding_search(spark, small_tables, out)
    assert spark.read.parquet(f"{out}/nearest_library").count() == jobs.search_library(spark, small_tables).count()
    assert spark.read.parquet(f"{out}/invalid_query_embeddings").count() == jobs.invalid_query_embeddings(spark, small_tables).count()
