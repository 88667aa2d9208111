"""Test that each query with a DuckDB SQL equivalent returns the same rows as that SQL."""

import re

import pytest

from cabcarbon.queries.catalog import discover_queries, get_equivalent_sql
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_explain_output

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("dataset", ["awkward_folder", "sample_folder"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, name, dataset):
    query = QUERIES_WITH_SQL[name]
    folder = request.getfixturevalue(dataset)
    result_df = query(spark, folder)
    assert_same_rows(result_df, run_sql(get_equivalent_sql(query), folder))
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin", get_explain_output(result_df)
    )
