"""Performance reports: one grouped aggregation per dimension.

Every report is a single ``groupBy().agg()``: Spark aggregates partially in
each task before the shuffle, so a hot key (one company holding a tenth of
the rows) costs one partial row per task, not a skewed reducer.  Money is
summed exactly in decimals and cast to double once per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.measures import mean_of, pct_of, profit, revenue


def rows_measure() -> Column:
    return F.count(F.lit(1)).alias("rows")


def revenue_measure() -> Column:
    return F.sum(revenue()).cast("double").alias("revenue")


def profit_measure() -> Column:
    return F.sum(profit()).cast("double").alias("profit")


def mean_roi_measure() -> Column:
    return mean_of("roi").alias("mean_roi")


def profitable_pct_measure() -> Column:
    p = profit()
    return pct_of(F.count_if(p > 0), F.count(p)).alias("profitable_pct")


def mean_engagement_measure() -> Column:
    return mean_of("engagement").alias("mean_engagement")


def channel_table_measures() -> list[Column]:
    """Rows, revenue, profit, mean ROI, profitable share and mean engagement."""
    return [
        rows_measure(),
        revenue_measure(),
        profit_measure(),
        mean_roi_measure(),
        profitable_pct_measure(),
        mean_engagement_measure(),
    ]


def performance_by(df: DataFrame, dims, measures: list[Column] | None = None) -> DataFrame:
    """Group campaigns by ``dims`` exactly as stored (a NULL is its own group) and aggregate."""
    dims = [dims] if isinstance(dims, str) else list(dims)
    return df.groupBy(*dims).agg(*(measures or channel_table_measures()))


def with_loss_flag(summary: DataFrame) -> DataFrame:
    """Mark grouped rows whose total profit is negative."""
    return summary.withColumn("is_loss", F.col("profit") < 0)


def channel_performance(df: DataFrame) -> DataFrame:
    """Per channel: rows, revenue, profit, mean ROI, profitable share, mean engagement, loss flag."""
    return with_loss_flag(performance_by(df, "channel"))


def goal_performance(df: DataFrame) -> DataFrame:
    return performance_by(df, "goal")


def duration_performance(df: DataFrame) -> DataFrame:
    return performance_by(df, "duration_days")


def audience_performance(df: DataFrame) -> DataFrame:
    """Per (gender, age group) audience."""
    return performance_by(df, ["gender", "age_group"])


def segment_performance(df: DataFrame) -> DataFrame:
    return performance_by(
        df, "segment", [rows_measure(), revenue_measure(), mean_roi_measure(), mean_engagement_measure()]
    )


def gender_performance(df: DataFrame) -> DataFrame:
    return performance_by(df, "gender", [rows_measure(), revenue_measure(), profit_measure()])


def age_group_roi(df: DataFrame) -> DataFrame:
    return performance_by(
        df, "age_group", [rows_measure(), F.count("roi").alias("roi_rows"), mean_roi_measure()]
    )


def location_performance(df: DataFrame) -> DataFrame:
    return performance_by(df, "location", [rows_measure(), revenue_measure(), mean_roi_measure()])


def company_performance(df: DataFrame) -> DataFrame:
    """Per company: the channel-table measures, distinct campaigns and revenue rank."""
    grouped = performance_by(
        df, "company", channel_table_measures() + [F.count_distinct("campaign_id").alias("campaigns")]
    )
    # One row per company: the ranking window runs over grouped rows only.
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("company").asc_nulls_last())
    return grouped.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view named ad_campaigns.

_REV = "(acquisition_cost * roi)"
_PROFIT = "(acquisition_cost * roi - acquisition_cost)"

_SQL_MEASURES = {
    "rows": "CAST(count(*) AS BIGINT) AS rows",
    "revenue": f"CAST(sum({_REV}) AS DOUBLE) AS revenue",
    "profit": f"CAST(sum({_PROFIT}) AS DOUBLE) AS profit",
    "mean_roi": "CAST(sum(roi) AS DOUBLE) / nullif(count(roi), 0) AS mean_roi",
    "roi_rows": "CAST(count(roi) AS BIGINT) AS roi_rows",
    "profitable_pct": (
        f"100.0::DOUBLE * count(*) FILTER (WHERE {_PROFIT} > 0) / nullif(count({_PROFIT}), 0) AS profitable_pct"
    ),
    "mean_engagement": "CAST(avg(engagement) AS DOUBLE) AS mean_engagement",
    "campaigns": "CAST(count(DISTINCT campaign_id) AS BIGINT) AS campaigns",
}

_CHANNEL_TABLE = ["rows", "revenue", "profit", "mean_roi", "profitable_pct", "mean_engagement"]


def performance_sql(dims: list[str], measures: list[str]) -> str:
    cols = ", ".join(dims)
    body = ", ".join(_SQL_MEASURES[m] for m in measures)
    return f"SELECT {cols}, {body} FROM ad_campaigns GROUP BY {cols}"


CHANNEL_PERFORMANCE_SQL = (
    f"SELECT *, profit < 0 AS is_loss FROM ({performance_sql(['channel'], _CHANNEL_TABLE)})"
)
CHANNEL_SLICE_PERFORMANCE_SQL = f"SELECT * FROM ({CHANNEL_PERFORMANCE_SQL}) WHERE channel IS DISTINCT FROM 'Pinterest'"
GOAL_PERFORMANCE_SQL = performance_sql(["goal"], _CHANNEL_TABLE)
DURATION_PERFORMANCE_SQL = performance_sql(["duration_days"], _CHANNEL_TABLE)
AUDIENCE_PERFORMANCE_SQL = performance_sql(["gender", "age_group"], _CHANNEL_TABLE)
SEGMENT_PERFORMANCE_SQL = performance_sql(["segment"], ["rows", "revenue", "mean_roi", "mean_engagement"])
GENDER_PERFORMANCE_SQL = performance_sql(["gender"], ["rows", "revenue", "profit"])
AGE_GROUP_ROI_SQL = performance_sql(["age_group"], ["rows", "roi_rows", "mean_roi"])
LOCATION_PERFORMANCE_SQL = performance_sql(["location"], ["rows", "revenue", "mean_roi"])
COMPANY_PERFORMANCE_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, company ASC NULLS LAST) AS INTEGER)"
    f" AS rank FROM ({performance_sql(['company'], _CHANNEL_TABLE + ['campaigns'])})"
)
