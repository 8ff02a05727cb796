"""Check each query that has a reference SQL statement against that statement's result."""

import pytest

from pairloom.queries.index import all_queries
from tests.comparison import assert_same_table, run_sql

QUERIES = {name: query for name, query in all_queries().items() if query.sql}


def get_tolerance(columns):
    """Return the tolerance for comparing a result with these columns.

    Some columns need a looser one: log-odds amplify a score's floating-point error by up to a
    factor of a million, and random walks stop at a convergence threshold.
    """
    loose_suffixes = (
        "sim_score",
        "_logit",
        "_z",
        "features",
        "loading",
        "relevance",
        "pagerank",
    )
    return 1e-7 if any(column.endswith(loose_suffixes) for column in columns) else 1e-9


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in QUERIES]
)
def test_query_matches_reference_sql(name, result, folder):
    assert_same_table(
        result, run_sql(QUERIES[name].sql, folder), get_tolerance(result.column_names)
    )
