"""Every query with reference SQL returns the same rows as DuckDB, at two sizes."""

import pytest

from tests.compare import assert_same, duck
from warta.operators import sql
from warta.plans import jobs

NAMES = [n for n in sql.names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    ours = getattr(jobs, name)(spark, tables_dir)
    assert_same(ours, duck(tables_dir), sql.statement(name))
