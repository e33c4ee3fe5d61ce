"""Hand-built stores with known answers, including malformed rows.

All file contents below are made up for the tests.
"""

import datetime
import os
import tempfile

import pytest

from foldstats.plans import jobs

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
HEADER = "\t".join(f"h{i}" for i in range(16))


def hit(score, label_json, extra=""):
    fields = ["q", "1-10", "0.9", str(score)] + ["x"] * 11 + [label_json]
    return "\t".join(fields) + extra


def label(name):
    return '{"cath": "%s"}' % name


def hit_file(*lines, end="\n"):
    return end.join([HEADER, *lines]) + end


def write_store(spark, structures, search, runs=None):
    folder = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.createDataFrame(structures, "path string, dataset string, modification_time timestamp, length bigint") \
        .write.parquet(f"{folder}/structure_files.parquet")
    spark.createDataFrame(search, "path string, modification_time timestamp, length bigint, content string") \
        .write.parquet(f"{folder}/search_files.parquet")
    spark.createDataFrame(runs or [], "run_id bigint, path string, dataset string, attempt int, host string, "
                          "started_at timestamp, finished_at timestamp, exit_code int, stderr string") \
        .write.parquet(f"{folder}/tool_runs.parquet")
    return folder


def structure(dataset, sid):
    return (f"/data/proteomes/{dataset}/structures/{sid}.pdb", dataset, T0, 100)


def output(dataset, sid, content, minutes=5):
    return (f"/data/proteomes/{dataset}/output/{sid}_search.tsv", T0 + datetime.timedelta(minutes=minutes),
            len(content), content)


@pytest.fixture(scope="module")
def golden(spark):
    structures = [structure("human", f"P0000{i}") for i in range(1, 7)] + [structure("ecoli", "Q00001")]
    search = [
        output("human", "P00001", hit_file(hit(90, label("3.40.50.300")), hit(80, label("3.40.50.300")),
                                            hit(70, label("1.10.10.10")))),
        output("human", "P00002", hit_file(hit(60, label("UNASSIGNED")))),
        output("human", "P00003", hit_file(hit(65, label("1.10.10.10")), hit(75, label("2.60.40.10")))),
        output("human", "P00004", hit_file()),
        output("human", "P00006", hit_file(hit(50, label("1.10.10.10")), hit("abc", label("1.10.10.10")))),
        output("ecoli", "Q00001", hit_file(hit(88.5, label("3.40.50.300")))),
        # an older version of P00001 arriving late changes nothing
        output("human", "P00001", hit_file(hit(10, label("9.9.9.9"))), minutes=1),
    ]
    return write_store(spark, structures, search)


def test_golden_statuses(spark, golden):
    status = {r.structure_id: (r.status, r.mean_plddt) for r in jobs.annotate_landed_outputs(spark, golden).collect()}
    assert status == {
        "P00001": ("ok", 80.0), "P00002": ("ok", 60.0), "P00003": ("ok", 70.0), "P00004": ("no_hits", None),
        "P00005": ("missing_output", None), "P00006": ("parse_error", None), "Q00001": ("ok", 88.5),
    }


def test_golden_class_totals(spark, golden):
    totals = {(r.dataset, r.cath_id): r.hit_count for r in jobs.dataset_class_totals(spark, golden).collect()}
    assert totals == {
        ("human", "UNASSIGNED"): 1, ("human", "1.10.10.10"): 2, ("human", "2.60.40.10"): 1,
        ("human", "3.40.50.300"): 2, ("ecoli", "UNASSIGNED"): 0, ("ecoli", "3.40.50.300"): 1,
    }


def test_golden_statistics(spark, golden):
    stats = {r.dataset: (r.n_structures, r.mean_plddt, r.std_plddt) for r in jobs.dataset_plddt_stats(spark, golden).collect()}
    assert stats["human"][0] == 3 and stats["human"][1] == pytest.approx(70.0) and stats["human"][2] == pytest.approx(10.0)
    assert stats["ecoli"] == (1, 88.5, 0.0)
    collated = jobs.collate_hits(spark, golden).collect()
    assert sorted((r.structure_id, r.cath_id, r.hit_count) for r in collated if r.dataset == "human") == [
        ("P00001", "1.10.10.10", 1), ("P00001", "3.40.50.300", 2), ("P00002", "UNASSIGNED", 1),
        ("P00003", "1.10.10.10", 1), ("P00003", "2.60.40.10", 1),
    ]


@pytest.fixture(scope="module")
def edge(spark):
    contents = {
        "quoted": hit_file(hit(70, '"{""cath"": ""1.2.3.4""}"')),
        "extra_field": hit_file(hit(70, label("1.2.3.4"), extra="\tmore")),
        "null_label": hit_file(hit(70, '{"cath": null}')),
        "array_label": hit_file(hit(70, label("1.1.1.1")), hit(70, '{"cath": [1]}')),
        "blank_line": hit_file(hit(70, label("1.1.1.1")), ""),
        "short_row": hit_file("\t".join(["x"] * 15)),
        "broken_json": hit_file(hit(70, '{"cath": ')),
        "missing_key": hit_file(hit(70, "{}")),
        "single_quotes": hit_file(hit(70, "{'cath': 'x'}")),
        "duplicate_key": hit_file(hit(70, '{"cath": "a", "cath": "b"}')),
        "crlf": hit_file(hit(70, label("1.1.1.1")), end="\r\n"),
        "no_final_newline": hit_file(hit(70, label("1.1.1.1"))).rstrip("\n"),
        "special_scores": hit_file(hit("nan", label("a")), hit(" 1e2 ", label("a")), hit("-INF", label("a"))),
        "bad_suffix_number": hit_file(hit("1.5d", label("a"))),
        "empty": "",
        "space_label": hit_file(hit(70, label(" 3.40.1.10"))),
    }
    search = [output("human", name, text) for name, text in contents.items()]
    return write_store(spark, [structure("human", name) for name in contents], search)


def test_edge_rows(spark, edge):
    rows = {(r.path.split("/")[-1][:-11], r.line_no): (r.plddt, r.cath_id, r.error)
            for r in jobs.parse_hit_rows(spark, edge).collect()}
    assert rows[("quoted", 2)] == (70.0, "1.2.3.4", False)
    assert rows[("extra_field", 2)] == (70.0, "1.2.3.4", False)
    assert rows[("null_label", 2)] == (70.0, "None", False)
    assert rows[("array_label", 3)] == (None, None, True)
    assert rows[("blank_line", 3)] == (None, None, True)
    assert rows[("short_row", 2)][2] is True
    assert rows[("broken_json", 2)][2] is True
    assert rows[("missing_key", 2)][2] is True
    assert rows[("single_quotes", 2)][2] is True
    assert rows[("duplicate_key", 2)] == (70.0, "b", False)
    assert rows[("crlf", 2)] == (70.0, "1.1.1.1", False)
    assert rows[("no_final_newline", 2)] == (70.0, "1.1.1.1", False)
    assert rows[("special_scores", 3)] == (100.0, "a", False)
    assert rows[("special_scores", 4)] == (float("-inf"), "a", False)
    assert rows[("bad_suffix_number", 2)][2] is True
    assert rows[("space_label", 2)] == (70.0, " 3.40.1.10", False)
    rejected = {r.path.split("/")[-1][:-11] for r in jobs.rejected_hit_files(spark, edge).collect()}
    assert rejected == {"array_label", "blank_line", "short_row", "broken_json", "missing_key",
                        "single_quotes", "bad_suffix_number"}
    means = {r.structure_id: r.mean_plddt for r in jobs.structure_mean_plddt(spark, edge).collect()}
    assert means["special_scores"] != means["special_scores"]
    assert "empty" not in means
    status = {r.structure_id: r.status for r in jobs.annotate_landed_outputs(spark, edge).collect()}
    assert status["empty"] == "no_hits" and status["crlf"] == "ok"
