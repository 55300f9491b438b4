"""The summary as of every load month, kept up month by month, against exact figures over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens import jobs
from adlens.plans import profile_history

from .conftest import tables as table_folder

MEASURES = {"roi": "roi", "engagement": "engagement", "profit": "acquisition_cost * roi - acquisition_cost"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_month_covers_all_rows_up_to_it(spark, scale, scratch):
    campaigns = jobs._campaigns(spark, table_folder(scale)).withColumn("month", F.trunc("loaded_at", "month")).cache()
    got = {(r["load_month"], r["column_name"]): r for r in jobs.campaign_profile_history(spark, table_folder(scale), scratch).collect()}
    months = sorted({month for month, _ in got})
    assert len(got) == 8 * len(months) == 8 * campaigns.select("month").distinct().count()
    for month in (months[0], months[len(months) // 2], months[-1]):
        upto = campaigns.where(F.col("month") <= month)
        for name, expression in MEASURES.items():
            r, x = got[month, name], F.expr(expression)
            values = sorted(float(v) for v, in upto.select(x).where(x.isNotNull()).collect())
            assert (r["rows"], r["non_null"]) == (upto.count(), len(values))
            assert [r["mean"], r["min"], r["max"]] == pytest.approx([sum(values) / len(values), values[0], values[-1]])
            assert abs(r["distinct_est"] - len(set(values))) <= max(1, 0.05 * len(set(values)))
            for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                off = max(1, 0.01 * len(values))
                ranks = [i for i, v in enumerate(values, 1) if v == r[q]]
                assert ranks and ranks[0] - off <= p * len(values) <= ranks[-1] + off


def test_months_are_added_from_their_own_rows(spark, scratch):
    campaigns = jobs._campaigns(spark, table_folder("sf0.001"))
    cut = F.lit("2022-09-01").cast("timestamp_ntz")
    order = ["load_month", "column_name"]
    profile_history.add_months(campaigns.where(F.col("loaded_at") < cut), f"{scratch}/a")
    parts = profile_history.add_months(campaigns.where(F.col("loaded_at") >= cut), f"{scratch}/a")
    again = profile_history.add_months(campaigns, f"{scratch}/a")
    whole = profile_history.add_months(campaigns, f"{scratch}/b")
    exact = [*order, "rows", "non_null", "mean", "min", "max", "distinct_est"]
    tables = [profile_history.profile_history(t).select(exact).orderBy(order).collect() for t in (parts, again, whole)]
    assert tables[0] == tables[1] == tables[2]


def test_columns_without_values(spark, scratch):
    one = jobs._campaigns(spark, table_folder("sf0.001")).limit(1).withColumn("roi", F.lit(None).cast("decimal(12,6)"))
    rows = {r["column_name"]: r for r in profile_history.profile_history(profile_history.add_months(one, f"{scratch}/a")).collect()}
    assert [rows["roi"][c] for c in ("rows", "non_null", "distinct_est", "mean", "median", "max")] == [1, 0, 0, None, None, None]
    assert profile_history.profile_history(profile_history.add_months(one.limit(0), f"{scratch}/b")).count() == 0
