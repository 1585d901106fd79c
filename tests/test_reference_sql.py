"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import duckdb
import pytest

from farebox.plans import sql as reference_sql
from farebox.sources.tables import TABLES
from tests.helpers import assert_same_rows, find_job

# Replaying every pickup day is covered on small data in test_daily_fact.
NAMES = [n for n in reference_sql.available() if n != "replay_daily_loads"]


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables_dir, duck, name):
    df = find_job(name)(spark, tables_dir)
    result = duck.execute(reference_sql.load(name))
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows([tuple(r) for r in df.collect()], result.fetchall())
