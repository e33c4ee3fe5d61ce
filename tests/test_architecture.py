"""Architectures, residue coverage, report differences and strict parsing on rows made up for the tests."""

import json

import pytest

from foldstats.operators import architecture, reports
from foldstats.operators.hits import parse_hit_files
from foldstats.plans import jobs


def line(score, meta, chopping="1-9"):
    return "\t".join(["d", chopping, "x", str(score), *["x"] * 11, meta])


def parsed(spark, *bodies):
    rows = [("human", f"s{k}", f"/p/s{k}", "\n".join(["header", *body])) for k, body in enumerate(bodies)]
    return parse_hit_files(spark.createDataFrame(rows, "dataset string, structure_id string, path string, content string"))


def label(name):
    return json.dumps({"cath": name})


@pytest.mark.parametrize("meta, good", [
    ('{"cath":"a"}', True), (' {"cath":"a"} ', True), ('"{""cath"":""a""}"', True), ('{"cath":"a","b":[1,{"c":"]}"}]}', True),
    ('{"cath":"a"}}', False), ('{"cath":"a"}]}', False), ('{"cath":"a"} {"b":1}', False), ('{"cath":"a"},{"b":1}', False),
    ('{"cath":"a"},"b":{}', False), ('{"cath":"a"} junk}', False), ('"{""cath"":""a""}"x', False), ('"{""cath"":""a""}" }', False),
    ('"{""cath"":""a"",""note"":""' + "z" * 500_000 + '""}"', True),
])
def test_metadata_is_one_json_object(spark, meta, good):
    row = parsed(spark, [line(50, meta)]).collect()[0]
    assert (row["n_bad"] == 0) == good


def test_architectures_follow_the_chain(spark):
    files = parsed(
        spark, [line(1, label("b"), "200-300"), line(1, label("a"), "9-20,400-500"), line(1, label("c"), "?")],
        [line(1, label("a"), "1-2"), line(1, label("b"), "1-2"), line(1, label("c"), "")], [line(1, "{}")], [])
    got = {tuple(r) for r in architecture.domain_architectures(files).collect()}
    assert got == {("human", "a|b|c", 2, 1)}


def test_each_residue_counts_once(spark):
    files = parsed(
        spark, [line(1, label("a"), "0-10,5-20,x,30-25"), line(1, label("UNASSIGNED"), "15-40,90-99999999999999999999999")],
        [line(1, label("None"), "1-5")])
    lengths = spark.createDataFrame(
        [("s0", "human", 100), ("s1", "human", 3), ("s9", "human", 7), ("s8", "yeast", -1)], "structure_id string, dataset string, n_residues int")
    got = {r["dataset"]: tuple(r)[1:] for r in architecture.residue_coverage(files, lengths).collect()}
    assert got == {"human": (3, 110, 20, 20 + 11 + 3, 110 - 54, 20 / 110), "yeast": (1, 0, 0, 0, 0, 0.0)}


def test_report_differences(spark):
    def path(name):
        return f"/data/proteomes/human/reports/{name}.parsed"

    files = spark.createDataFrame([(path("s0"),), (path("s1"),), (path("old"),)], "path string")
    stored = spark.createDataFrame([(path("s0"), "a", 2), (path("s0"), "a", 1), (path("s0"), "b", 1), (path("old"), "a", 4)],
                                   "path string, cath_id string, hit_count long")
    rendered = spark.createDataFrame([("human", "s0", "a", 3), ("human", "s0", "c", 5), ("human", "s1", "a", 1), ("human", "new", "a", 1)],
                                     "dataset string, structure_id string, cath_id string, hit_count long")
    got = {tuple(r) for r in reports.report_render_diff(files, stored, rendered).collect()}
    assert got == {("human", "s0", "b", 1, 0), ("human", "s0", "c", 0, 5), ("human", "s1", "a", 0, 1)}


def test_rendered_mean_is_the_structure_mean(spark, tables):
    means = {(r["dataset"], r["structure_id"]): r["mean_plddt"] for r in jobs.structure_mean_plddt(spark, tables).collect()}
    texts = jobs.render_reports(spark, tables).collect()
    assert len(texts) == len(means)
    for r in texts:
        read = float(r["text"].split("\n")[0].rpartition(":")[2])
        mean = means[r["dataset"], r["structure_id"]]
        assert read == mean or (read != read and mean != mean)
