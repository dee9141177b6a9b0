"""Every query with reference SQL equals that SQL run by DuckDB on the same tables."""

import pytest

from marquee.plans import queries
from marquee.plans.oracle import oracle_queries
from tests.oracle_compare import diff

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, small_dir, name):
    result = getattr(queries, name)(spark, small_dir)
    assert diff(result, small_dir, ORACLES[name]) is None
