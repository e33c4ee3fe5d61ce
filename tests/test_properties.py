"""Properties that hold whatever the data: partitioning independence and conservation of counts."""

from collections import Counter

from foldstats.plans import jobs


def _collect(df):
    """Rows with floats rounded to 12 significant digits: sums may be added in another order."""
    def value(v):
        if isinstance(v, float):
            return "nan" if v != v else float(f"{v:.12g}")
        return v
    return sorted((tuple(value(v) for v in r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [_collect(jobs.dataset_class_totals(spark, small_tables)),
               _collect(jobs.annotate_landed_outputs(spark, small_tables))]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [_collect(jobs.dataset_class_totals(spark, small_tables)),
                _collect(jobs.annotate_landed_outputs(spark, small_tables))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_class_totals_sum_to_accepted_hits(spark, tables):
    hits = Counter(r.dataset for r in jobs.accepted_hits(spark, tables).collect())
    totals = Counter()
    for r in jobs.dataset_class_totals(spark, tables).collect():
        totals[r.dataset] += r.hit_count
    assert {d: n for d, n in totals.items() if n} == dict(hits)


def test_structure_counts_sum_to_means(spark, tables):
    per_structure = Counter()
    for r in jobs.structure_class_counts(spark, tables).collect():
        per_structure[(r.dataset, r.structure_id)] += r.hit_count
    means = {(r.dataset, r.structure_id): r.n_hits for r in jobs.structure_mean_plddt(spark, tables).collect()}
    assert dict(per_structure) == means
