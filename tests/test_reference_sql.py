"""Each job against its DuckDB reference SQL, row for row (as multisets)."""

import collections
import decimal
import os

import duckdb
import pytest

from cardwatch.plans import jobs
from cardwatch.plans.sql import reference_sql, reference_sql_names
from tests.conftest import data_root

TABLES = [
    "bank_clients", "bank_accounts", "bank_cards", "transaction_feed",
    "terminal_feed", "blacklist_feed", "landing_files", "branch_landings",
]
SLOW = {"backfill_daily_loads"}


def _norm(v):
    return float(v) if isinstance(v, decimal.Decimal) else v


def _rows(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


CASES = [(n, "sf0.001") for n in reference_sql_names()] + [
    (n, "odd") for n in reference_sql_names() if n not in SLOW
]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_reference_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(_duck(folder).execute(reference_sql(name)).fetchall())
    assert got == want
