"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from helpers import as_bag
from pagesync import jobs
from pagesync.plans import reference_sql

TABLES = ["api_accounts", "token_responses", "token_log", "page_fetches", "raw_pages",
          "invoice_target", "expense_target"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_matches_reference_sql(spark, data_dir, name, sample):
    folder = str(data_dir / sample)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder, reference_sql.load(name))
    assert as_bag(got) == as_bag(want)
