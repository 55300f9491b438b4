"""Approximate profiles against brute-force answers over the same rows."""

from __future__ import annotations

import bisect

import pytest

from adlens import jobs
from adlens.sources import tables

from .conftest import tables as table_folder


def _campaigns(spark):
    return tables.campaigns(spark, table_folder("sf0.01"))


def test_exact_profile_holds_exact_quartiles(spark):
    import duckdb

    folder = table_folder("sf0.01")
    got = {r["column_name"]: r for r in jobs.exact_column_profile(spark, folder).collect()}
    for column in ("roi", "clicks", "engagement"):
        want = duckdb.sql(f"SELECT quantile_cont({column}::DOUBLE, [0.25, 0.5, 0.75]) FROM '{folder}/ad_campaigns.parquet'").fetchall()[0][0]
        assert [got[column][q] for q in ("q1", "median", "q3")] == pytest.approx(want)
    assert all(0 <= r["rank_error"] <= 0.01 for r in got.values())
