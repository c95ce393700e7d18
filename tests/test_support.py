"""Verify that the row comparison used by other tests detects mismatches."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

ROWS = {"key": ["a", "b"], "value": [1.0, None]}


def test_ignores_row_order_and_floating_point_noise():
    assert_same_rows(
        pa.table({"key": ["b", "a"], "value": [None, 1.0 + 1e-13]}), pa.table(ROWS)
    )


@pytest.mark.parametrize(
    "changed",
    [
        {"value": [1.0001, None]},
        {"value": [1.0, 0.0]},
        {"value": [1.0, float("nan")]},
        {"value": [1, None]},
        {"key": ["a", "a"]},
        {"key": ["a"], "value": [1.0]},
        {"extra": [1, 2]},
    ],
)
def test_detects_data_and_schema_mismatches(changed):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS | changed), pa.table(ROWS))
