"""Report queries against their reference SQL, and the laws that tie them together."""

import pytest

from adlens import jobs
from tests.conftest import tables


def test_channel_rows_sum_to_table(spark):
    folder = tables("odd")
    ch = jobs.channel_performance(spark, folder).agg({"rows": "sum", "revenue": "sum"}).first()
    k = jobs.kpi_summary(spark, folder).first()
    assert ch["sum(rows)"] == k["rows"]
    assert abs(ch["sum(revenue)"] - k["revenue"]) < 1e-3


def test_cube_levels_sum_to_grand_total(spark):
    df = jobs.channel_segment_cube(spark, tables("odd")).toPandas()
    grand = df[df.level == "channel,segment,goal"].rows.iloc[0]
    for level, part in df.groupby("level"):
        assert part.rows.sum() == grand, level


def test_flagship_planted_loss(spark):
    rows = {r["channel"]: r for r in jobs.channel_performance(spark, tables("sf0.01")).collect()}
    assert rows["Pinterest"]["is_loss"] is True
    assert all(not rows[c]["is_loss"] for c in ("Instagram", "Facebook", "Twitter"))
