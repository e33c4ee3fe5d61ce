import datetime
import math
import os
import tempfile

import pytest

from foldstats.session import build_session

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="foldstats-tests",
        **{
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def tables(request):
    return os.path.join(DATA, request.param)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA, "sf0.001")


def _naive_utc(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def same_value(a, b, rel=1e-9):
    a, b = _naive_utc(a), _naive_utc(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_rows(actual: dict, expected: dict):
    missing = [k for k in expected if k not in actual]
    extra = [k for k in actual if k not in expected]
    assert not missing and not extra, f"missing={missing[:5]} extra={extra[:5]}"
    wrong = [
        (k, actual[k], expected[k]) for k in expected
        if not all(same_value(x, y) for x, y in zip(actual[k], expected[k]))
    ]
    assert not wrong, wrong[:5]
