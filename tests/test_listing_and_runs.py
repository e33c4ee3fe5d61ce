"""Listing and run-log jobs against plain-Python readings of the tables."""

from collections import defaultdict

from foldstats.plans import jobs
from tests import brute
from tests.conftest import assert_rows


def test_list_structures(spark, tables):
    got = {r.path: (r.dataset, r.structure_id, r.length) for r in jobs.list_structures(spark, tables).collect()}
    want = {t["path"]: (t["dataset"], t["structure_id"], t["length"]) for t in brute.taken(tables)}
    assert_rows(got, want)


def test_listing_is_split_exactly(spark, tables):
    taken = {r.path for r in jobs.list_structures(spark, tables).collect()}
    skipped = {r.path: r.reason for r in jobs.listing_exclusions(spark, tables).collect()}
    listed = {r["path"] for r in brute.rows(tables, "structure_files")}
    assert not taken & set(skipped)
    assert taken | set(skipped) == listed
    assert set(skipped.values()) <= {"not_direct", "hidden", "suffix"}


def test_duplicate_structure_ids(spark, tables):
    groups = defaultdict(list)
    for t in brute.taken(tables):
        groups[(t["dataset"], t["structure_id"])].append(t["path"])
    want = {k: (len(v), sorted(v, key=lambda p: p.encode())) for k, v in groups.items() if len(v) > 1}
    got = {(r.dataset, r.structure_id): (r.n_files, list(r.paths))
           for r in jobs.duplicate_structure_ids(spark, tables).collect()}
    assert_rows(got, want)


def test_latest_tool_attempts(spark, tables):
    got = {r.path: (r.n_attempts, r.n_stopped, r.run_id, r.outcome)
           for r in jobs.latest_tool_attempts(spark, tables).collect()}
    want = {p: (a["n_attempts"], a["n_stopped"], a["run_id"], a["outcome"])
            for p, a in brute.latest_attempts(tables).items()}
    assert_rows(got, want)


def test_tool_run_stats(spark, tables):
    runs = {r["run_id"]: r for r in brute.rows(tables, "tool_runs")}
    want = {}
    for r in runs.values():
        a, ok, failed, stopped, files, seconds = want.get(r["dataset"], (0, 0, 0, 0, set(), 0.0))
        code = r["exit_code"]
        if r["finished_at"] is not None:
            seconds += (r["finished_at"] - r["started_at"]).total_seconds()
        want[r["dataset"]] = (a + 1, ok + (code == 0), failed + (code not in (None, 0)),
                              stopped + (code is None), files | {r["path"]}, seconds)
    want = {d: (a, ok, f, s, len(files), sec) for d, (a, ok, f, s, files, sec) in want.items()}
    got = {r.dataset: (r.attempts, r.ok, r.failed, r.stopped, r.files, r.total_seconds)
           for r in jobs.tool_run_stats(spark, tables).collect()}
    assert_rows(got, want)


def test_match_orphan_and_stale_outputs(spark, tables):
    current = brute.current_files(tables)
    taken = brute.taken(tables)
    expected = {t["path"]: f"{brute.ROOT}{t['dataset']}/output/{t['structure_id']}_search.tsv" for t in taken}
    got = {r.path: (r.has_output,) for r in jobs.match_outputs(spark, tables).collect()}
    assert_rows(got, {p: (o in current,) for p, o in expected.items()})
    ids = {(t["dataset"], t["structure_id"]) for t in taken}
    orphans = {r.path for r in jobs.orphan_search_outputs(spark, tables).collect()}
    assert orphans == {p for p, f in current.items() if (f["dataset"], f["structure_id"]) not in ids}
    stale = {r.structure_path for r in jobs.stale_search_outputs(spark, tables).collect()}
    assert stale == {t["path"] for t in taken if expected[t["path"]] in current
                     and current[expected[t["path"]]]["modification_time"] < t["modification_time"]}


def test_resume_after_stop(spark, tables):
    status = brute.annotation_status(tables)
    current = brute.current_files(tables)
    want = {}
    for t in brute.taken(tables):
        st = status[t["path"]][2]
        out = current.get(f"{brute.ROOT}{t['dataset']}/output/{t['structure_id']}_search.tsv")
        if st in ("tool_failed", "missing_output"):
            want[t["path"]] = (st,)
        elif out is not None and out["modification_time"] < t["modification_time"]:
            want[t["path"]] = ("stale",)
    got = {r.path: (r.reason,) for r in jobs.resume_after_stop(spark, tables).collect()}
    assert_rows(got, want)
