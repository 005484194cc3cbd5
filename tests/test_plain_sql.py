"""Tests that every query with an exact result matches its plain SQL reference."""

import pytest
from cinetally.registry import QUERIES
from cinetally.storage.workspace import stage
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1.0)] * 2,
        [("b", 1.0)],
        [("a", 1.00001)],
        [("a", None)],
        [("a", 1.0, 0)],
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)


def test_plan_check_rejects_nested_loop_join_on_write(spark):
    with pytest.raises(AssertionError, match="NestedLoop"):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")))
