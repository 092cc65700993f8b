"""Every job with a DuckDB formulation returns exactly the same rows and columns."""

import pytest

from tests.compare import duck, rows_of, same_multiset
from tidepool.plans import duckdb_sql, jobs

NAMES = sorted(duckdb_sql.ALL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb(spark, data_dir, tables, name):
    tables_dir = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck(tables_dir, duckdb_sql.ALL[name])
    assert df.columns == cols
    ok, msg = same_multiset(rows_of(df), expected)
    assert ok, msg
