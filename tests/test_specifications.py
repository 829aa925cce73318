"""Check that each query with a SQL specification matches its results and has a scalable plan."""

import re

import pytest

from shelfcast.cli import QUERIES
from shelfcast.queries.specification import (
    load_specification_sql,
    list_specified_queries,
)
from tests.support import assert_same_rows, physical_plan, run_sql

UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_specified_queries())
def test_query_matches_sql_specification(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, data_dir)
    plan = physical_plan(result_df)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert not UNPARTITIONED_WINDOW.search(plan)
    assert_same_rows(result_df, run_sql(data_dir, load_specification_sql(name)))
