"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from urbanlake.plans import queries, queries_sql

NAMES = sorted(queries_sql.ALL)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = rows_of_spark(getattr(queries, name)(spark, root))
    want = rows_of_duck(duck(root), queries_sql.ALL[name])
    assert got == want, diff(got, want)
