"""Every job with a DuckDB restatement returns the same rows as it."""

import pytest

from frames import diff
from svcmaturity.plans import equivalent_sql, queries

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(equivalent_sql)
    if n.endswith("_SQL") and getattr(equivalent_sql, n) and hasattr(queries, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    result = getattr(queries, name)(spark, tables_dir)
    only_spark, only_sql, cols = diff(result, getattr(equivalent_sql, name.upper() + "_SQL"), tables_dir)
    assert set(cols) == set(result.columns)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
