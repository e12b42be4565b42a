"""Check that each catalogue query with a reference SQL statement returns the same rows as it."""

import pytest

from tapewright.catalogue import QUERIES
from tapewright.sql_specs import load_sql, find_sql_files
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import get_physical_plan

UNSCALABLE_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(load_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df.toArrow(), expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
