"""Data-quality reports over the campaign table and the export feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import KNOWN_CHANNELS, month_start
from adlens.operators.cleaning import LINE_KEY, parse_fields, rejection_reason

# Columns compared when deciding that two rows of an id carry the same campaign.
CONTENT_COLUMNS = ("campaign_id", "campaign_name", "company", "campaign_date", "channel", "goal", "segment",
                   "gender", "age_group", "location", "duration_days", "acquisition_cost", "impressions",
                   "clicks", "engagement", "roi")


def repeated_campaign_ids(df: DataFrame) -> DataFrame:
    """Campaign ids on two or more rows, with how far their rows differ.

    ``identical_rows`` counts rows equal (NULLs matching) to an earlier-loaded
    row of the id in every column but ``row_id`` and ``loaded_at``.  Three
    aggregations, each combining map-side: rows by (content, load time), then
    by content, then by id; a hot id never gathers its raw rows in one task.
    """
    content = list(CONTENT_COLUMNS)
    by_load = df.groupBy(*content, "loaded_at").agg(F.count(F.lit(1)).alias("_c"))
    by_content = by_load.groupBy(*content).agg(
        F.sum("_c").alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
        F.min_by("_c", "loaded_at").alias("_at_first"),
    )
    per_id = by_content.groupBy("campaign_id").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("campaign_name").alias("names"),
        F.count_distinct("company").alias("companies"),
        F.min("campaign_date").alias("first_date"),
        F.max("campaign_date").alias("last_date"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
        F.sum(F.col("_n") - F.col("_at_first")).alias("identical_rows"),
    )
    return per_id.where(F.col("rows") >= 2).select(
        "campaign_id", F.col("rows").cast("bigint"), "names", "companies", "first_date", "last_date",
        "first_loaded", "last_loaded", F.col("identical_rows").cast("bigint"),
    )


def load_delay_days(loaded_at: str = "loaded_at", date: str = "campaign_date"):
    """Calendar days from the campaign date to the (UTC) date the row was loaded."""
    return F.datediff(F.to_date(F.col(loaded_at)), F.col(date))


def late_loaded_rows(df: DataFrame, limit_days: int = 30) -> DataFrame:
    """Per campaign month: rows, rows loaded more than ``limit_days`` late, largest and median delay."""
    delayed = df.select(month_start().alias("month"), load_delay_days().alias("delay_days"))
    # There are few different delays, so a month is summed up from their counts.
    counts = delayed.groupBy("month", "delay_days").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("month").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("delay_days") > limit_days, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.percentile("delay_days", 0.5, F.col("n")).alias("median_delay_days"),
    ).select(
        "month", "rows", "late_rows",
        F.try_divide(F.lit(100.0) * F.col("late_rows"), F.col("rows")).alias("late_pct"),
        "max_delay_days", "median_delay_days",
    )


def canonical_channel(channel: str = "channel"):
    """The known channel whose lower case equals the trimmed, lower-cased text, else NULL."""
    key = F.lower(F.btrim(F.col(channel), F.lit(" \t")))
    expr = None
    for name in KNOWN_CHANNELS:
        expr = (F.when(key == name.lower(), F.lit(name)) if expr is None
                else expr.when(key == name.lower(), F.lit(name)))
    return expr


def channel_spelling_report(df: DataFrame) -> DataFrame:
    """Each stored channel text, its rows, and the known channel it stands for."""
    g = df.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("canonical", canonical_channel()).withColumn(
        "is_exact", F.coalesce(F.col("channel") == F.col("canonical"), F.lit(False))
    )


def arrival_monitor(lines: DataFrame, limit_days: int = 30) -> DataFrame:
    """Per UTC arrival day: lines, passing and rejected lines, late passing lines and files.

    Each (file, line) counts once at its arrival time.
    """
    distinct = lines.dropDuplicates(list(LINE_KEY))
    parsed = parse_fields(distinct)
    checked = parsed.select(
        F.to_date("received_at").alias("day"), "source_file", "campaign_date",
        rejection_reason(parsed).isNull().alias("_ok"),
    )
    late = F.col("_ok") & (F.datediff(F.col("day"), F.col("campaign_date")) > limit_days)
    return checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_ok").alias("clean_lines"),
        F.count_if(~F.col("_ok")).alias("rejected_lines"),
        F.count_if(late).alias("late_lines"),
        F.count_distinct("source_file").alias("files"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

REPEATED_CAMPAIGN_IDS_SQL = f"""
WITH c AS (
  SELECT {', '.join(CONTENT_COLUMNS)}, count(*) AS n, min(loaded_at) AS first_l, max(loaded_at) AS last_l,
         arg_min(k, loaded_at) AS at_first
  FROM (SELECT {', '.join(CONTENT_COLUMNS)}, loaded_at, count(*) AS k FROM ad_campaigns
        GROUP BY {', '.join(CONTENT_COLUMNS)}, loaded_at) t
  GROUP BY {', '.join(CONTENT_COLUMNS)})
SELECT campaign_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(DISTINCT campaign_name) AS BIGINT) AS names,
       CAST(count(DISTINCT company) AS BIGINT) AS companies, min(campaign_date) AS first_date,
       max(campaign_date) AS last_date, min(first_l) AS first_loaded, max(last_l) AS last_loaded,
       CAST(sum(n - at_first) AS BIGINT) AS identical_rows
FROM c GROUP BY campaign_id HAVING sum(n) >= 2
"""

LATE_LOADED_ROWS_SQL = """
SELECT CAST(date_trunc('month', campaign_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d > 30) AS BIGINT) AS late_rows,
       100.0::DOUBLE * count(*) FILTER (WHERE d > 30) / count(*) AS late_pct,
       CAST(max(d) AS INTEGER) AS max_delay_days, CAST(median(d) AS DOUBLE) AS median_delay_days
FROM (SELECT campaign_date, CAST(loaded_at AS DATE) - campaign_date AS d FROM ad_campaigns)
GROUP BY 1
"""

CHANNEL_SPELLING_REPORT_SQL = """
SELECT channel, rows, canonical, coalesce(channel = canonical, false) AS is_exact FROM (
  SELECT channel, CAST(count(*) AS BIGINT) AS rows,
         CASE lower(trim(channel, ' \t')) WHEN 'instagram' THEN 'Instagram' WHEN 'facebook' THEN 'Facebook'
              WHEN 'twitter' THEN 'Twitter' WHEN 'pinterest' THEN 'Pinterest' END AS canonical
  FROM ad_campaigns GROUP BY channel)
"""
