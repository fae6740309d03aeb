"""Reports against their reference SQL, run by DuckDB over the same snapshot."""

from __future__ import annotations

import os

import duckdb
import pytest

from scanlane.oracles import oracle_queries
from scanlane.plans import jobs, reports, streams
from scanlane.schemas import STORE_TABLES

from .conftest import assert_same_rows

ORACLES = oracle_queries()


def runner(name: str):
    for module in (reports, jobs, streams):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*STORE_TABLES, "api_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshot(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} snapshot")
    con = duck_over(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, snapshot, name):
    folder, duck = snapshot
    df = runner(name)(spark, folder)
    expected = duck.execute(ORACLES[name]).fetchall()
    expected_cols = [d[0] for d in duck.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected)
