"""Generated hit lines: the Spark parser agrees with Python's csv and json readers.

The fields below are made up for the test.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from foldstats.operators import hits
from tests import brute

SCORES = st.sampled_from(["70", " 71.5 ", "-1e2", "nan", "Infinity", "+inf", "1.5d", "abc", "", '"80.25"', "1_0"])
LABELS = st.sampled_from([
    '{"cath": "1.10.8.10"}', '{"cath": null}', '{"cath": [1]}', '{"cath": {"a": 1}}', "{}", '{"cath": 5}',
    '{"cath": "a", "cath": "b"}', "{'cath': 'x'}", '{"cath": " 3.40.1.10"}', '"{""cath"": ""2.60.40.10""}"',
    '{"cath": "x"} tail', ' {"cath": "y"} ', '{"cath": "\\u00e9"}', "not json",
])
OTHER = st.sampled_from(["x", "", "a b", '"q\tq"', "7"])


@st.composite
def hit_lines(draw):
    n_fields = draw(st.integers(min_value=14, max_value=18))
    fields = [draw(OTHER) for _ in range(n_fields)]
    if n_fields > 3:
        fields[3] = draw(SCORES)
    if n_fields > 15:
        fields[15] = draw(LABELS)
    return "\t".join(fields)


@settings(max_examples=25, deadline=None)
@given(st.lists(hit_lines(), min_size=1, max_size=12))
def test_generated_lines(spark, lines):
    content = "header\n" + "\n".join(lines) + "\n"
    files = spark.createDataFrame([("p", content)], "path string, content string")
    got = {}
    for row in hits.parse_hit_rows(hits.parse_hit_files(files)).collect():
        got[row.line_no] = None if row.error else (row.plddt, row.cath_id)
    for i, line in enumerate(lines, start=2):
        want = brute.parse_line(line)
        have = got[i]
        if want is None or have is None:
            assert want == have, (line, have, want)
        else:
            assert have[1] == want[1] and ((have[0] != have[0] and want[0] != want[0]) or have[0] == want[0]), line
