"""Each query with an SQL statement of its result must match it in DuckDB, on the sample and on odd data."""

import pytest

from martlake import catalog
from martlake.oracles import oracle_queries

from .compare import assert_same_rows, duck_connection

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(catalog, name)(spark, folder)
    con = duck_connection(folder)
    rel = con.execute(ORACLES[name])
    duck_rows, duck_cols = rel.fetchall(), [d[0] for d in rel.description]
    assert_same_rows(df.collect(), df.columns, duck_rows, duck_cols)
