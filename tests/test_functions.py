"""Column functions against plain-Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldstats.functions import paths, text
from tests import brute

LINE_TEXT = st.text(alphabet=st.sampled_from(list("ab \t#:,\r\n\x0b\xa0")), max_size=30)


def _eval(spark, values, build, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(build(F.col("v"))).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(LINE_TEXT, min_size=1, max_size=20))
def test_split_lines(spark, values):
    assert _eval(spark, values, text.split_lines) == [brute.lines_of(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(LINE_TEXT, min_size=1, max_size=20))
def test_strip_and_first_token(spark, values):
    assert _eval(spark, values, text.py_strip) == [v.strip() for v in values]
    assert _eval(spark, values, text.first_token) == [v.split()[0] if v.split() else "" for v in values]


NUMBERS = ["1", "-2.5", "+3.", ".5", "1e5", "1E-5", "nan", "-NaN", "inf", "-Infinity", "INF",
           "1.5d", "0x10", "1_0", "", "e5", "1e", "--1", "abc", "1.2.3"]


def test_numbers(spark):
    got = _eval(spark, NUMBERS, lambda c: text.to_double(c))
    for value, parsed in zip(NUMBERS, got):
        want = brute.to_float(value)
        assert (parsed is None and want is None) or (parsed != parsed and want != want) or parsed == want, value


def test_structure_ids(spark):
    names = ["/d/output/1abc_search.tsv", "/d/output/test_search.tsv", "/d/output/model_5_best_search.tsv",
             "/d/output/x_search.tsv.bak", "/d/output/AF-P1-F1-model_v4_search.tsv"]
    exact = _eval(spark, names, paths.structure_id_of_hit_file)
    legacy = _eval(spark, names, paths.legacy_structure_id)
    assert exact == ["1abc", "test", "model_5_best", "x_search.tsv.bak", "AF-P1-F1-model_v4"]
    assert legacy == [n.rsplit("/", 1)[1].rstrip("_search.tsv") for n in names]
    assert _eval(spark, ["a.1.pdb", "b c.pdb", ".x.pdb"], paths.structure_id_of_structure) == ["a", "b c", ""]


def test_float_text_reads_back(spark):
    values = [70.0, 71.25, 1 / 3, 1e-7, 1e21, float("nan"), float("inf"), float("-inf")]
    rendered = _eval(spark, values, text.float_text, "double")
    assert rendered[-3:] == ["nan", "inf", "-inf"]
    for v, s in zip(values[:-3], rendered[:-3]):
        assert float(s) == v and re.search(r"[.eE]", s)
