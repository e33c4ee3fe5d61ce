"""Hit-file jobs against a file-at-a-time reading of the same tables."""

from collections import Counter

from foldstats.plans import jobs
from tests import brute
from tests.conftest import assert_rows


def test_current_search_outputs(spark, tables):
    got = {r.path: (r.dataset, r.structure_id, r.modification_time, r.length)
           for r in jobs.current_search_outputs(spark, tables).collect()}
    want = {p: (f["dataset"], f["structure_id"], f["modification_time"], f["length"])
            for p, f in brute.current_files(tables).items()}
    assert_rows(got, want)


def test_hit_file_lines(spark, tables):
    got = {(r.path, r.line_no): (r.line,) for r in jobs.hit_file_lines(spark, tables).collect()}
    want = {(p, i + 1): (line,) for p, f in brute.current_files(tables).items()
            for i, line in enumerate(brute.lines_of(f["content"]))}
    assert_rows(got, want)


def test_validate_hit_files(spark, tables):
    got = {r.path: (r.n_lines, r.has_hits) for r in jobs.validate_hit_files(spark, tables).collect()}
    want = {p: (f["n_lines"], f["n_lines"] > 1) for p, f in brute.parsed_files(tables).items()}
    assert_rows(got, want)


def test_parse_hit_rows(spark, tables):
    got = {(r.path, r.line_no): (r.plddt, r.cath_id, r.error)
           for r in jobs.parse_hit_rows(spark, tables).collect()}
    want = {}
    for p, f in brute.parsed_files(tables).items():
        for line_no, parsed in f["hits"]:
            want[(p, line_no)] = (None, None, True) if parsed is None else (parsed[0], parsed[1], False)
    assert_rows(got, want)


def test_rejected_hit_files(spark, tables):
    got = {r.path: (r.first_bad_line, r.n_bad, r.n_good) for r in jobs.rejected_hit_files(spark, tables).collect()}
    want = {p: (min(f["bad"]), len(f["bad"]), len(f["hits"]) - len(f["bad"]))
            for p, f in brute.parsed_files(tables).items() if f["bad"]}
    assert_rows(got, want)


def test_accepted_hits(spark, tables):
    got = {(r.path, r.line_no): (r.dataset, r.structure_id, r.plddt, r.cath_id)
           for r in jobs.accepted_hits(spark, tables).collect()}
    want = {(p, n): (d, s, score, label) for d, s, p, n, score, label in brute.accepted(tables)}
    assert_rows(got, want)


def test_structure_mean_plddt(spark, tables):
    got = {(r.dataset, r.structure_id): (r.n_hits, r.mean_plddt)
           for r in jobs.structure_mean_plddt(spark, tables).collect()}
    assert_rows(got, brute.structure_means(tables))


def test_structure_class_counts(spark, tables):
    got = {(r.dataset, r.structure_id, r.cath_id): (r.hit_count,)
           for r in jobs.structure_class_counts(spark, tables).collect()}
    want = Counter((d, s, label) for d, s, _, _, _, label in brute.accepted(tables))
    assert_rows(got, {k: (v,) for k, v in want.items()})


def test_dataset_class_totals(spark, tables):
    got = {(r.dataset, r.cath_id): (r.hit_count,) for r in jobs.dataset_class_totals(spark, tables).collect()}
    assert_rows(got, {k: (v,) for k, v in brute.class_totals(tables).items()})


def test_dataset_plddt_stats(spark, tables):
    got = {r.dataset: (r.n_structures, r.mean_plddt, r.std_plddt)
           for r in jobs.dataset_plddt_stats(spark, tables).collect()}
    per_dataset = {}
    for (dataset, _), (_, mean) in brute.structure_means(tables).items():
        per_dataset.setdefault(dataset, []).append(mean)
    datasets = {r["dataset"] for r in brute.rows(tables, "structure_files")} | set(per_dataset)
    want = {}
    for d in datasets:
        values = per_dataset.get(d, [])
        want[d] = (len(values), *brute.mean_std(values))
    assert_rows(got, want)


def test_annotate_landed_outputs(spark, tables):
    got = {r.path: (r.dataset, r.structure_id, r.status, r.n_hits, r.mean_plddt)
           for r in jobs.annotate_landed_outputs(spark, tables).collect()}
    assert_rows(got, brute.annotation_status(tables))


def test_status_counts_cover_every_taken_file(spark, tables):
    counts = jobs.status_counts_by_dataset(spark, tables).collect()
    assert {r.status for r in counts} == {"ok", "tool_failed", "missing_output", "no_hits", "parse_error"}
    assert sum(r.n_files for r in counts) == len(brute.taken(tables))


def test_collate_hits(spark, tables):
    means = brute.structure_means(tables)
    counts = Counter((d, s, label) for d, s, _, _, _, label in brute.accepted(tables))
    want = {(d, s, label): (means[(d, s)][1], n) for (d, s, label), n in counts.items()}
    got = {(r.dataset, r.structure_id, r.cath_id): (r.mean_plddt, r.hit_count)
           for r in jobs.collate_hits(spark, tables).collect()}
    assert_rows(got, want)
