"""The command line runs the jobs and writes their files."""

import os
import sys
import tempfile

from foldstats.__main__ import main


def test_collate_and_summarize(spark, small_tables, capsys):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert main(["collate", "--tables", small_tables, "--out", f"{out}/collated.csv"]) == 0
    assert spark.read.options(header=True).csv(f"{out}/collated.csv").columns == ["id", "mean_plddt", "cath_id", "count"]
    assert main(["summarize", "--tables", small_tables, "--out", out]) == 0
    assert os.path.isdir(f"{out}/human_cath_summary.csv") and os.path.isdir(f"{out}/plDDT_means.csv")
    assert main(["query", "dataset_plddt_stats", "--tables", small_tables, "--out", f"{out}/stats"]) == 0
    assert spark.read.parquet(f"{out}/stats").count() > 0
    assert main(["query", "no_such_job", "--tables", small_tables]) == 2


def test_annotate_with_a_command(spark, small_tables):
    run = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    # A made-up tool that writes a header-only hit file for every structure.
    script = f"open('{{prefix}}_search.tsv', 'w').write('h\\n')"
    assert main(["annotate", "--tables", small_tables, "--run-dir", run, "--timeout", "60",
                 "--", sys.executable, "-c", script]) == 0
    statuses = {r.status for r in spark.read.parquet(f"{run}/status").collect()}
    assert statuses == {"no_hits"}


def test_export_commands(spark, small_tables):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    assert main(["export-search", "--tables", small_tables, "--out", f"{out}/search"]) == 0
    assert spark.read.parquet(f"{out}/search/nearest_library").count() > 0
    assert main(["export-pdb", "--tables", small_tables, "--out", f"{out}/store"]) == 0
    written = [os.path.join(d, f) for d, _, files in os.walk(f"{out}/store") for f in files]
    assert written and all(f.endswith(".pdb") for f in written)
