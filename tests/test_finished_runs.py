"""Finishing a stopped run, and the commands on plain folders."""

import collections
import glob
import os
import statistics

import pytest
from pyspark.sql import functions as F

from foldstats.operators import hits as hit_ops
from foldstats.plans import folders, jobs
from foldstats.sources.plain_files import read_plain_files


HEADER = "\t".join(f"column {k}" for k in range(16)) + "\n"


def hit(score, label):
    return "\t".join(["q", "1-9", "", score, *[""] * 11, f'{{"cath": "{label}"}}']) + "\n"


def test_folders_with_hidden_and_empty_files(spark, tmp_path):
    files = {"_a_search.tsv": HEADER + hit("50", "1.10") + hit("70", "1.10") + hit("90", "UNASSIGNED"), ".b é_search.tsv": HEADER,
             "empty_search.tsv": "", "bad_search.tsv": HEADER + hit("x", "1.10"), "a.txt": HEADER}
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    assert {os.path.basename(r["path"]): r["content"] for r in read_plain_files(spark, str(tmp_path)).collect()} == files
    found = {tuple(r) for r in folders.parse_folders(spark, {"yeast": str(tmp_path)}).collect()}
    assert found == {("yeast", "_a", 3, 2, 70.0), ("yeast", ".b é", 0, 0, 0.0)}
    assert (tmp_path / "_a.parsed").read_text() == "#_a Results. mean plddt: 70.0\ncath_id,count\n1.10,2\nUNASSIGNED,1\n"
    folders.collate_folder(spark, str(tmp_path), str(tmp_path / "collated"))
    folders.summarize_folders(spark, {"yeast": str(tmp_path)}, str(tmp_path / "out"))

    def lines(path):
        return [line for part in sorted(glob.glob(f"{tmp_path}/{path}/part-*")) for line in open(part).read().splitlines()]

    assert lines("collated") == ["id,mean_plddt,cath_id,count", "_a,70.0,1.10,2", "_a,70.0,UNASSIGNED,1"]
    assert lines("out/yeast_cath_summary.csv") == ["cath_id,count", "UNASSIGNED,1", "1.10,2"]
    assert lines("out/plDDT_means.csv")[1].startswith("yeast,35.0,49.49747")


def test_reports_of_a_whole_store(spark, tables):
    parsed = hit_ops.parse_hit_files(jobs.Store(spark, tables).current_files()).where("n_lines > 0 and n_bad = 0")
    want = {(r["dataset"], r["structure_id"]): (r["file_hits"], r["n"]) for r in parsed.select(
        "dataset", "structure_id", "file_hits", F.size(F.array_distinct("hits.cath_id")).alias("n")).collect()}
    got = {(r["dataset"], r["structure_id"]): (r["n_hits"], r["n_classes"]) for r in folders.rebuild_reports_from_folders(spark, tables).collect()}
    assert got == want
