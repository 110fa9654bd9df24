"""Order-dependent jobs equal a plain sequential loop over the same rows."""

import datetime as dt
import os
from decimal import Decimal

import pyspark.sql.functions as F
import pytest
from innkeep.sources.tables import Snapshot
from innkeep.streaming.logins import label_attempts


def utc(d):
    return d.replace(tzinfo=None) if d is not None else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snap(request, spark, data_root):
    return Snapshot(spark, os.path.join(data_root, request.param))


def test_late_and_many_failures_are_labelled():
    """Made-up attempts: a long guessing wave, then one that arrives after newer ones."""
    minute = 60_000_000
    labels, fails = label_attempts([k * 1_000_000 for k in range(40_000)], [False] * 40_000, range(40_000), [])
    assert labels[:6] == ["invalid"] * 5 + ["locked"] and labels.count("invalid") == len(fails) == 5 * 45
    assert label_attempts([10 * minute], [True], [1], [k * minute for k in (6, 7, 8, 9, 10, 11)])[0] == ["locked"]
    assert label_attempts([10 * minute], [True], [1], [k * minute for k in (7, 8, 9, 10, 11)])[0] == ["ok"]
