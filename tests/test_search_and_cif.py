"""Embedding search, library duplicates and mmCIF conversion."""

import time

import numpy as np

from foldstats.operators import cif
from foldstats.plans import jobs
from tests import brute
from tests.conftest import assert_rows


def _brute_top(tables, k):
    lib = sorted(brute.rows(tables, "library_domains"), key=lambda r: r["target_id"])
    ids = np.array([r["target_id"] for r in lib])
    mat = np.array([r["embedding"] for r in lib], dtype=np.float32).astype(np.float64)
    norms = np.linalg.norm(mat, axis=1)
    out = {}
    for q in brute.rows(tables, "domain_embeddings"):
        e = q["embedding"]
        if e is None or len(e) != 64 or any(x is None for x in e):
            continue
        v = np.array(e, dtype=np.float32).astype(np.float64)
        if not np.all(np.isfinite(v)) or not np.any(v):
            continue
        s = (mat @ v) / (norms * np.linalg.norm(v))
        order = sorted(range(len(ids)), key=lambda i: (-s[i], ids[i]))[:k]
        for rank, i in enumerate(order, 1):
            out[(q["query_id"], rank)] = (int(ids[i]), lib[i]["cath_id"], float(s[i]))
    return out


def test_search_library_matches_brute_force(spark, small_tables):
    got = {(r.query_id, r.rank): (r.target_id, r.cath_id, r.score)
           for r in jobs.search_library(spark, small_tables).collect()}
    assert_rows(got, _brute_top(small_tables, 3))


def test_approx_nearest_library_recall(spark, small_tables):
    exact = {(r.query_id, r.target_id) for r in jobs.search_library(spark, small_tables).collect()}
    approx = jobs.approx_nearest_library(spark, small_tables).collect()
    pairs = {(r.query_id, r.target_id) for r in approx}
    assert len(exact & pairs) >= 0.9 * len(exact)
    per_query = {}
    for r in approx:
        per_query.setdefault(r.query_id, []).append(r)
    for rows in per_query.values():
        assert sorted(r.rank for r in rows) == list(range(1, min(3, 100) + 1))


def test_invalid_query_embeddings(spark, tables):
    got = {r.query_id: (r.reason,) for r in jobs.invalid_query_embeddings(spark, tables).collect()}
    want = {}
    for q in brute.rows(tables, "domain_embeddings"):
        e = q["embedding"]
        if e is None:
            want[q["query_id"]] = ("null",)
        elif len(e) != 64:
            want[q["query_id"]] = ("length",)
        elif any(x is None or not np.isfinite(x) for x in e):
            want[q["query_id"]] = ("non_finite",)
        elif all(x == 0 for x in e):
            want[q["query_id"]] = ("zero",)
    assert_rows(got, want)


def test_library_duplicate_vectors(spark, tables):
    groups = {}
    for r in brute.rows(tables, "library_domains"):
        groups.setdefault(tuple(r["embedding"]), []).append(r)
    want = {}
    for members in groups.values():
        if len(members) > 1:
            ids = sorted(m["target_id"] for m in members)
            want[ids[0]] = (len(ids), ids, sorted({m["cath_id"] for m in members}, key=lambda s: s.encode()))
    got = {r.first_target_id: (r.n_entries, list(r.target_ids), list(r.labels))
           for r in jobs.library_duplicate_vectors(spark, tables).collect()}
    assert_rows(got, want)


ONE_ATOM = (
    "data_demo\nloop_\n_atom_site.group_PDB\n_atom_site.id\n_atom_site.label_atom_id\n"
    "_atom_site.label_comp_id\n_atom_site.auth_asym_id\n_atom_site.auth_seq_id\n_atom_site.Cartn_x\n"
    "_atom_site.Cartn_y\n_atom_site.Cartn_z\n_atom_site.occupancy\n_atom_site.B_iso_or_equiv\n"
    "_atom_site.type_symbol\nATOM 1 CA MET A 1 1.000 2.500 -3.250 1.00 90.00 C\n#\n"
)


def test_cif_conversion_fixture(spark):
    wide = ONE_ATOM.replace("1.000 2.500", "12345.000 2.500")
    shuffled = (
        "data_x\nloop_\n_atom_site.Cartn_x\n_atom_site.group_PDB\n_atom_site.id\n"
        "_atom_site.type_symbol\n_atom_site.label_atom_id\n"
        "1.5 HETATM 7 ZN 'ZN'\n2.5 ATOM 8 C CA\n#\n"
    )
    files = spark.createDataFrame(
        [("a", "demo", ONE_ATOM), ("b", "demo", "data_b\n_entry.id b\n"), ("c", "demo", wide), ("d", "demo", shuffled)],
        "path string, dataset string, content string",
    )
    parsed = cif.parse_cif_files(files)
    records = {(r.path, r.serial): r.record for r in cif.convert_cif_to_pdb(parsed).collect()}
    assert records[("a", 1)] == "ATOM      1  CA  MET A   1       1.000   2.500  -3.250  1.00 90.00           C"
    assert set(records) == {("a", 1), ("d", 7), ("d", 8)}
    atoms = {(r.path, r.serial): r for r in cif.cif_atom_sites(parsed).collect()}
    assert atoms[("d", 7)].atom == "ZN" and atoms[("d", 7)].x == 1.5 and atoms[("d", 7)].residue is None
    errors = {r.path: r.reason for r in cif.cif_conversion_errors(parsed).collect()}
    assert errors == {"b": "no_atom_site", "c": "too_wide"}


def test_cif_jobs_cover_every_file(spark, tables):
    files = {r["path"] for r in brute.rows(tables, "cif_files")}
    converted = {r.path for r in jobs.convert_cif_to_pdb(spark, tables).collect()}
    errors = {r.path for r in jobs.cif_conversion_errors(spark, tables).collect()}
    assert not converted & errors
    assert converted | errors == files


def test_structure_domain_coverage(spark, tables):
    per = {}
    for q in brute.rows(tables, "domain_embeddings"):
        key = (q["dataset"], q["structure_id"])
        ids, covered, bad = per.setdefault(key, (set(), set(), [0]))
        ids.add(q["query_id"])
        for part in (q["chopping"] or "").split(","):
            lo, _, hi = part.strip().partition("-")
            if lo.isdigit() and hi.isdigit() and int(hi) >= int(lo):
                covered.update(range(int(lo), int(hi) + 1))
            else:
                bad[0] += 1
    want = {}
    for key, (ids, covered, bad) in per.items():
        cells = sorted(covered)
        segments = sum(1 for i, c in enumerate(cells) if i == 0 or cells[i - 1] != c - 1)
        want[key] = (len(ids), segments, len(cells), cells[0] if cells else None, cells[-1] if cells else None, bad[0])
    got = {(r.dataset, r.structure_id): (r.n_domains, r.n_segments, r.residues_covered, r.first_residue, r.last_residue, r.bad_ranges)
           for r in jobs.structure_domain_coverage(spark, tables).collect()}
    assert_rows(got, want)
