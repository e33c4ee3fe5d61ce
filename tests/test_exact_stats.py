"""Exact statistics against Python's own, live tables against merges in any order."""

import datetime
import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldstats.functions.exact import Moments, exact_mean, exact_sum, from_text, square_root
from foldstats.plans import jobs
from foldstats.streaming import jobs as streaming
from tests import brute

FINITE = st.floats(allow_nan=False, allow_infinity=False)


@given(st.lists(FINITE, min_size=2, max_size=20), st.lists(st.floats(), max_size=5))
def test_moments_equal_statistics_and_take_values_back(values, passing):
    moments = Moments()
    for v in values + passing:
        moments.add(v)
    for v in passing:
        moments.add(v, -1)
    exact = [Fraction(v) for v in values]
    assert moments.mean() == float(sum(exact) / len(exact))
    variance = statistics.variance(exact)
    if variance < Fraction(2) ** 2040:
        assert moments.deviation() == statistics.stdev(values)


@given(st.fractions(min_value=0))
def test_square_root_is_the_nearest_double(value):
    root = square_root(value)
    below, above = (Fraction(math.nextafter(root, to)) for to in (0.0, math.inf))
    assert ((below + Fraction(root)) / 2) ** 2 <= value <= ((above + Fraction(root)) / 2) ** 2 or root == 0 == value


@pytest.mark.parametrize("values, mean", [
    ([math.inf, 1.0], math.inf), ([-math.inf, 1.0], -math.inf), ([math.inf, -math.inf], math.nan), ([math.nan, 1.0], math.nan),
])
def test_values_that_are_not_finite(values, mean):
    moments = Moments()
    for v in values:
        moments.add(v)
    total = from_text(str(exact_sum(values)))
    assert str(moments.mean()) == str(mean) == str(exact_mean(total, 2))
    assert math.isnan(moments.deviation())


def test_sums_keep_what_doubles_lose():
    assert exact_mean(exact_sum([1e300, 1.0, -1e300, 1.0]), 2) == 1.0


def _expected(folder):
    scores = defaultdict(list)
    for dataset, structure, _, _, score, _ in brute.accepted(folder):
        scores[dataset, structure].append(score)
    means = {r["dataset"]: [] for r in brute.current_files(folder).values()}
    for (dataset, _), values in scores.items():
        means[dataset].append(statistics.mean(values))
    out = {}
    for dataset, m in means.items():
        spread = 0.0 if len(m) < 2 else statistics.stdev(m) if all(map(math.isfinite, m)) else math.nan
        out[dataset] = (len(m), float(statistics.mean(m)) if m else 0.0, spread)
    return out


def test_dataset_stats_have_the_same_bits_for_any_partitioning(spark, tables):
    want = {k: str(v) for k, v in _expected(tables).items()}
    rows = jobs.exact_dataset_stats(spark, tables).collect()
    assert {r.dataset: str(tuple(r)[1:]) for r in rows} == want


def _version(name, day, scores):
    # Hit files made up for this test.
    lines = ["\t".join(["q", "1-9", "9", str(s), *["x"] * 11, '{"cath": "1.10.8.10"}']) for s in scores]
    text = "\n".join(["header", *lines])
    path = f"/data/proteomes/human/output/{name}_search.tsv"
    return path, datetime.datetime(2026, 1, day, tzinfo=datetime.timezone.utc), len(text), text


HIT_FILES = "path string, modification_time timestamp, length bigint, content string"


def test_live_stats_follow_rewrites_late_versions_and_restarts(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / d) for d in ("landing", "table", "checkpoint"))
    steps = [
        ([("a", 2, [0.1, 0.2, 0.3]), ("b", 1, ["nan"])], (2, math.nan, math.nan)),
        ([("b", 3, [90.7]), ("a", 2, [0.1, 0.2, 0.3])], None),
        ([("b", 2, ["inf"]), ("a", 1, [5.0])], None),
        ([("a", 4, [])], (1, 90.7, 0.0)),
    ]
    settled = [statistics.mean([0.1, 0.2, 0.3]), 90.7]
    for versions, want in steps:
        spark.createDataFrame([_version(*v) for v in versions], HIT_FILES).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(HIT_FILES).parquet(landing)
        streaming.start_live_confidence_stats(stream, table, checkpoint).awaitTermination()
        (row,) = streaming.read_confidence_stats(spark, table).collect()
        assert str(tuple(row)[1:]) == str(want or (2, statistics.mean(settled), statistics.stdev(settled)))


def test_structure_and_class_tables_follow_rewrites_and_late_versions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    starts = {"means": streaming.start_incremental_annotation, "classes": streaming.start_stream_class_totals}
    steps = [
        ([("a", 1, [10.0]), ("a", 2, [20.0, 40.0]), ("b", 1, [50.0])], {"a": 30.0, "b": 50.0}, 3),
        ([("a", 1, [10.0]), ("b", 2, ["nan"]), ("b", 3, [60.0, 70.0])], {"a": 30.0, "b": 65.0}, 4),
        ([("b", 2, [1.0] * 5), ("a", 3, [])], {"b": 65.0}, 2),
    ]
    for versions, means, n_hits in steps:
        spark.createDataFrame([_version(*v) for v in versions], HIT_FILES).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(HIT_FILES).parquet(landing)
        for name, start in starts.items():
            start(stream, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")).awaitTermination()
        found = streaming.read_annotation(spark, str(tmp_path / "means")).collect()
        assert {r.structure_id: r.mean_plddt for r in found} == means
        totals = streaming.read_class_totals(spark, str(tmp_path / "classes")).collect()
        assert {r.cath_id: r.hit_count for r in totals} == {"1.10.8.10": n_hits, "UNASSIGNED": 0}


@pytest.mark.parametrize("changes", [streaming.annotation_changes, streaming.class_total_deltas, streaming.mean_changes])
def test_streams_call_no_python_for_single_structures(spark, tmp_path, changes):
    plan = changes(spark.readStream.schema(HIT_FILES).parquet(str(tmp_path)))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "FlatMapGroups" not in plan


def test_current_version_table(spark, tmp_path):
    table = str(tmp_path / "table")
    versions = [(name, day, [day]) for name in "abcdefgh" for day in (1, 2, 3)]
    random.Random(5).shuffle(versions)

    def merge(merge_id, some):
        streaming.merge_search_outputs(spark.createDataFrame([_version(*v) for v in some], HIT_FILES), merge_id, table)
        return {r.structure_id: r.modification_time.day for r in streaming.read_search_outputs(spark, table).collect()}

    assert streaming.read_search_outputs(spark, table).count() == 0
    seen = {}
    for merge_id in range(4):
        some = versions[merge_id * 6:merge_id * 6 + 6]
        for name, day, _ in some:
            seen[name] = max(day, seen.get(name, 0))
        assert merge(merge_id, some) == seen
    assert merge(4, [("a", 1, [1])]) == seen
    assert merge(2, [("a", 9, [1])]) == seen, "a merge that already counts is not repeated"
    touched = [p for p in (tmp_path / "table" / "rows" / "merge=4").iterdir() if p.name.startswith("bucket=")]
    assert len(touched) == 1
