"""Dataset summaries, report drift and embedding agreement against plain Python."""

import math
from collections import Counter, defaultdict

from foldstats.plans import jobs
from tests import brute
from tests.conftest import assert_rows


def _key(s):
    return s.encode()


def test_top_classes_per_dataset(spark, tables):
    totals = brute.class_totals(tables)
    per_dataset = defaultdict(list)
    for (d, label), n in totals.items():
        per_dataset[d].append((label, n))
    want = {}
    for d, items in per_dataset.items():
        total = sum(n for _, n in items)
        ranked = sorted([(label, n) for label, n in items if label not in ("UNASSIGNED", "None")],
                        key=lambda x: (-x[1], _key(x[0])))[:10]
        for rank, (label, n) in enumerate(ranked, 1):
            want[(d, rank)] = (label, n, n / total)
    got = {(r.dataset, r.rank): (r.cath_id, r.hit_count, r.share)
           for r in jobs.top_classes_per_dataset(spark, tables).collect()}
    assert_rows(got, want)


def test_structures_per_class(spark, tables):
    seen = defaultdict(set)
    hits = Counter()
    for d, s, _, _, _, label in brute.accepted(tables):
        seen[(d, label)].add(s)
        hits[(d, label)] += 1
    got = {(r.dataset, r.cath_id): (r.n_structures, r.hit_count) for r in jobs.structures_per_class(spark, tables).collect()}
    assert_rows(got, {k: (len(v), hits[k]) for k, v in seen.items()})


def test_compare_two_datasets_classes(spark, tables):
    totals = brute.class_totals(tables)
    sums = {d: sum(n for (dd, _), n in totals.items() if dd == d) for d in ("human", "ecoli")}
    labels = {label for (d, label) in totals if d in ("human", "ecoli")} | {"UNASSIGNED"}
    want = {}
    for label in labels:
        h, e = totals.get(("human", label), 0), totals.get(("ecoli", label), 0)
        want[label] = (h, e, h / sums["human"] if sums["human"] else 0.0, e / sums["ecoli"] if sums["ecoli"] else 0.0)
    got = {r.cath_id: (r.human_count, r.ecoli_count, r.human_share, r.ecoli_share)
           for r in jobs.compare_two_datasets_classes(spark, tables).collect()}
    assert_rows(got, want)


def test_plddt_band_counts(spark, tables):
    datasets = {r["dataset"] for r in brute.rows(tables, "structure_files")}
    means = brute.structure_means(tables)
    datasets |= {d for d, _ in means}
    want = {(d, b): 0 for d in datasets for b in ("very_low", "low", "confident", "very_high")}
    for (d, _), (_, m) in means.items():
        if math.isnan(m):
            continue
        band = "very_low" if m < 50 else "low" if m < 70 else "confident" if m < 90 else "very_high"
        want[(d, band)] += 1
    got = {(r.dataset, r.band): (r.n_structures,) for r in jobs.plddt_band_counts(spark, tables).collect()}
    assert_rows(got, {k: (v,) for k, v in want.items()})


def test_approx_plddt_quantiles_within_rank_error(spark, tables):
    finite = defaultdict(list)
    for (d, _), (_, m) in brute.structure_means(tables).items():
        if math.isfinite(m):
            finite[d].append(m)
    rows = jobs.approx_plddt_quantiles(spark, tables).collect()
    assert {r.dataset for r in rows} == set(finite)
    for r in rows:
        values = sorted(finite[r.dataset])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - r.value) <= 1e-9 * max(1.0, abs(v))]
        target = math.ceil(r.q * n)
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_classes(spark, tables):
    classes, structures = defaultdict(set), defaultdict(set)
    for d, s, _, _, _, label in brute.accepted(tables):
        classes[d].add(label)
        structures[d].add(s)
    for r in jobs.approx_distinct_classes(spark, tables).collect():
        assert abs(r.n_classes - len(classes[r.dataset])) <= 0.05 * len(classes[r.dataset])
        assert abs(r.n_structures - len(structures[r.dataset])) <= 0.05 * len(structures[r.dataset])


def test_dataset_overview(spark, tables):
    status = brute.annotation_status(tables)
    rows = {r.dataset: r for r in jobs.dataset_overview(spark, tables).collect()}
    stats = {r.dataset: r for r in jobs.dataset_plddt_stats(spark, tables).collect()}
    assert set(rows) == set(stats)
    hits = Counter(d for d, *_ in brute.accepted(tables))
    classes = defaultdict(set)
    for d, _, _, _, _, label in brute.accepted(tables):
        classes[d].add(label)
    for d, r in rows.items():
        assert r.taken == sum(1 for v in status.values() if v[0] == d)
        assert r.ok == sum(1 for v in status.values() if v[0] == d and v[2] == "ok")
        assert r.hits == hits[d] and r.classes == len(classes[d])
        for got, want in ((r.mean_plddt, stats[d].mean_plddt), (r.std_plddt, stats[d].std_plddt)):
            assert (got != got and want != want) or abs(got - want) <= 1e-9 * max(1.0, abs(want))


def test_report_vs_hits_drift(spark, tables):
    means = brute.structure_means(tables)
    want = {}
    for r in brute.reports(tables):
        if len(r["lines"]) < 2 or brute.report_mean(r["lines"]) is None:
            continue
        rid, mean = brute.report_mean(r["lines"])
        if (r["dataset"], rid) in means:
            hits_mean = means[(r["dataset"], rid)][1]
            want[r["path"]] = (rid, mean, hits_mean, hits_mean - mean)
    got = {r.path: (r.structure_id, r.report_mean, r.hits_mean, r.delta) for r in jobs.report_vs_hits_drift(spark, tables).collect()}
    assert_rows(got, want)


def test_embedding_annotation_and_agreement(spark, small_tables):
    nearest = {r.query_id: r.cath_id for r in jobs.search_library(spark, small_tables).collect() if r.rank == 1}
    domains = {q["query_id"]: q for q in brute.rows(small_tables, "domain_embeddings")}
    per_structure = defaultdict(list)
    for qid, label in nearest.items():
        q = domains[qid]
        per_structure[(q["dataset"], q["structure_id"])].append((label, q["plddt"]))
    want = {}
    for (d, s), items in per_structure.items():
        known = [p for _, p in items if p is not None]
        mean = sum(known) / len(known) if known else None
        for label, n in Counter(label for label, _ in items).items():
            want[(d, s, label)] = (mean, n)
    got = {(r.dataset, r.structure_id, r.cath_id): (r.mean_plddt, r.hit_count)
           for r in jobs.embedding_annotation(spark, small_tables).collect()}
    assert_rows(got, want)
    tool = defaultdict(set)
    for d, s, _, _, _, label in brute.accepted(small_tables):
        tool[(d, s)].add(label)
    emb = defaultdict(set)
    for (d, s, label) in want:
        emb[(d, s)].add(label)
    expected = defaultdict(list)
    for key in set(tool) & set(emb):
        a, b = tool[key], emb[key]
        expected[key[0]].append((a == b, len(a & b) / len(a | b)))
    got = {r.dataset: (r.compared, r.same, r.mean_jaccard) for r in jobs.embedding_vs_tool_agreement(spark, small_tables).collect()}
    assert_rows(got, {d: (len(v), sum(s for s, _ in v), sum(j for _, j in v) / len(v)) for d, v in expected.items()})


def test_class_plddt_profile(spark, tables):
    scores, structures = defaultdict(list), defaultdict(set)
    for d, s, _, _, score, label in brute.accepted(tables):
        scores[(d, label)].append(score)
        structures[(d, label)].add(s)
    want = {}
    for k, v in scores.items():
        finite = [x for x in v if not math.isnan(x)]
        mean = sum(v) / len(v)
        want[k] = (len(v), len(structures[k]), mean,
                   min(finite) if finite else math.nan, math.nan if len(finite) < len(v) else max(v))
    got = {(r.dataset, r.cath_id): (r.hit_count, r.n_structures, r.mean_plddt, r.min_plddt, r.max_plddt)
           for r in jobs.class_plddt_profile(spark, tables).collect()}
    assert_rows(got, want)
