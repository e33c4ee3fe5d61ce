"""Report readers and writers against plain-Python readings of the report files."""

from collections import defaultdict

from foldstats.plans import jobs
from tests import brute
from tests.conftest import assert_rows


def test_report_file_lines(spark, tables):
    got = {(r.path, r.line_no): (r.line,) for r in jobs.report_file_lines(spark, tables).collect()}
    want = {(r["path"], i + 1): (line,) for r in brute.reports(tables) if len(r["lines"]) >= 2
            for i, line in enumerate(r["lines"])}
    assert_rows(got, want)


def test_report_means(spark, tables):
    got = {r.path: (r.report_id, r.mean_plddt) for r in jobs.report_means(spark, tables).collect()}
    want = {}
    for r in brute.reports(tables):
        if len(r["lines"]) >= 2 and brute.report_mean(r["lines"]) is not None:
            want[r["path"]] = brute.report_mean(r["lines"])
    assert_rows(got, want)


def test_report_counts(spark, tables):
    got = {(r.path, r.line_no): (r.cath_id, r.hit_count) for r in jobs.report_counts(spark, tables).collect()}
    want = {(r["path"], i): (label, n) for r in brute.reports(tables) if len(r["lines"]) >= 2
            for i, label, n in brute.report_counts(r["lines"])}
    assert_rows(got, want)


def test_summarize_datasets(spark, tables):
    values = defaultdict(list)
    for r in brute.reports(tables):
        if len(r["lines"]) >= 2 and brute.report_mean(r["lines"]) is not None:
            values[r["dataset"]].append(brute.report_mean(r["lines"])[1])
    want = {d: (len(values[d]), *brute.mean_std(values[d])) for d in ("human", "ecoli")}
    got = {r.organism: (r.n_reports, r.mean_plddt, r.std_plddt) for r in jobs.summarize_datasets(spark, tables).collect()}
    assert_rows(got, want)


def test_summary_class_totals(spark, tables):
    want = defaultdict(int)
    for d in ("human", "ecoli"):
        want[(d, "UNASSIGNED")] += 0
    for r in brute.reports(tables):
        if r["dataset"] in ("human", "ecoli") and len(r["lines"]) >= 2:
            for _, label, n in brute.report_counts(r["lines"]):
                want[(r["dataset"], label)] += n
    got = {(r.dataset, r.cath_id): (r.total,) for r in jobs.summary_class_totals(spark, tables).collect()}
    assert_rows(got, {k: (v,) for k, v in want.items()})


def test_collate_reports(spark, tables):
    want = {}
    for r in brute.reports(tables):
        if r["dataset"] != "human" or len(r["lines"]) < 2 or not r["lines"][0].strip():
            continue
        first = r["lines"][0].strip()
        rid, mean = first.split()[0].lstrip("#"), first.split(":")[-1].strip()
        for i, line in enumerate(r["lines"][2:], start=3):
            parts = line.strip().split(",")
            if len(parts) != 2:
                break
            want[(r["path"], i)] = (rid, mean, parts[0], parts[1])
    got = {(r.path, r.line_no): (r.id, r.mean_plddt, r.cath_id, r["count"])
           for r in jobs.collate_reports(spark, tables).collect()}
    assert_rows(got, want)


def test_rejected_reports(spark, tables):
    want = {}
    for r in brute.reports(tables):
        lines = r["lines"]
        if len(lines) < 2:
            want[r["path"]] = ("short", None)
        elif brute.report_mean(lines) is None:
            want[r["path"]] = ("bad_mean", None)
        elif len(brute.report_counts(lines)) < len(lines) - 2:
            want[r["path"]] = ("bad_body", 3 + len(brute.report_counts(lines)))
    got = {r.path: (r.reason, r.bad_line) for r in jobs.rejected_reports(spark, tables).collect()}
    assert_rows(got, want)


def test_rendered_reports_read_back(spark, tables):
    """Rendering then reading a report gives back the structure's mean and counts."""
    means = brute.structure_means(tables)
    rendered = jobs.render_reports(spark, tables).collect()
    assert len(rendered) == len(means)
    for row in rendered:
        lines = brute.lines_of(row.text)
        assert lines[0].startswith(f"#{row.structure_id} Results. mean plddt: ")
        assert lines[1] == "cath_id,count"
        _, mean = brute.report_mean(lines)
        n, expected = means[(row.dataset, row.structure_id)]
        assert (mean != mean and expected != expected) or abs(mean - expected) <= 1e-9 * max(1, abs(expected))
        counts = brute.report_counts(lines)
        assert sum(c for _, _, c in counts) == n
        labels = [line.rsplit(",", 1)[0] for line in lines[2:]]
        rest = [label for label in labels if label != "UNASSIGNED"]
        assert rest == sorted(rest, key=lambda s: s.encode())
        assert "UNASSIGNED" not in labels or labels[0] == "UNASSIGNED"
