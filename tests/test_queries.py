"""Test every built-in query against its reference SQL on sample, adversarial and empty tables."""

from __future__ import annotations

import re

import pytest

from shoptrail.queries import all_queries
from tests.builders import write_tables
from tests.compare import assert_matches_sql, executed_plan, query_duckdb

QUERIES = all_queries()


@pytest.fixture(scope="module")
def folders(sample_folder, hostile_folder, tmp_path_factory):
    return {
        "sample": sample_folder,
        "hostile": hostile_folder,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def outcomes(spark, folders, start_cases):
    def check_query(name, tables):
        query = QUERIES[name]
        result_df = query.run(spark, folders[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
            executed_plan(result_df),
        )
        if query.sql:
            assert_matches_sql(result_df, query.sql, folders[tables])
        else:
            assert bool(result_df.collect()) == (tables != "empty")

    return start_cases(test_query_gives_the_stated_result, check_query)


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_stated_result(name, tables, outcomes, request):
    outcomes[request.node.callspec.id].result()


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_reference_sql_returns_rows_on_adversarial_tables(name, hostile_folder):
    assert query_duckdb(hostile_folder, QUERIES[name].sql)
