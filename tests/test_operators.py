"""Operators on small hand-built tables, including odd rows."""

import math
import os

import pytest
from pyspark.sql import types as T
from vetta.functions.columns import shape, to_date, to_double, to_int
from vetta.operators.engine import Rule
from vetta.operators.report import rule_verdicts
from vetta.operators.rules import current_rule_set, rule_set_validation


@pytest.fixture
def abn(spark):
    return spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "c string")


def test_default_thresholds():
    from vetta.operators.engine import Rule

    assert (Rule(1, "a", "unique", ("x",)).threshold, Rule(1, "a", "regex", ("x",)).threshold) == (0.0, 0.05)
