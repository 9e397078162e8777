"""Every query with reference SQL matches its result and uses a scalable physical plan."""

import re

import pytest

from cardsieve.queries import sql
from cardsieve.queries.catalog import all_queries
from tests.helpers import assert_matches_sql, get_physical_plan

FORBIDDEN_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    result = all_queries()[name](spark, data_dir)
    assert FORBIDDEN_OPERATORS.findall(get_physical_plan(result)) == []
    assert_matches_sql(result, sql.load_statement(name), data_dir)
