"""Tests that columnar files with conflicting schemas load fully in few jobs. All files, even corrupt ones, are synthetic."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from tests.support import day, collect_tuples
from tests.test_own_folders import collect_file_outcomes
from tickerloom.sources import footers


def make_pandas_parquet(*timestamps, timezone=None, unit="ns", **extra_columns):
    date_index = (
        pd.DatetimeIndex([*map(pd.Timestamp, timestamps)], name="Date")
        .as_unit(unit)
        .tz_localize(timezone)
    )
    return pd.DataFrame(
        dict(Open=1.0, High=1.0, Low=1.0, Close=1.0, Volume=5, **extra_columns),
        date_index,
    ).to_parquet()


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from("abcd"), st.sampled_from(["double", "int64", "binary"])
        )
    )
)
def test_assigns_each_file_to_one_group_and_merges_member_schemas(file_schemas):
    groups = footers.group_compatible_footers(dict(enumerate(file_schemas)))
    assert sorted(file for files, _ in groups for file in files) == [
        *range(len(file_schemas))
    ]
    for files, merged_schema in groups:
        assert {field for file in files for field in file_schemas[file].items()} == {
            *merged_schema.items()
        }
