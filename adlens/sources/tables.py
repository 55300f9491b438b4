"""Readers for the typed tables kept in a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only name the table; Catalyst prunes columns and pushes filters into
the Parquet scan, so callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAMPAIGNS = "ad_campaigns"
EXPORT = "ad_campaign_csv"
PLANS = "campaign_plans"
MODEL_RUNS = "model_runs"
RUN_IMPORTANCES = "run_importances"
MODEL_EVALS = "model_evals"

CAMPAIGN_COLUMNS = (
    "row_id", "campaign_id", "campaign_name", "company", "campaign_date", "channel", "goal",
    "segment", "gender", "age_group", "location", "duration_days", "acquisition_cost",
    "impressions", "clicks", "engagement", "roi", "loaded_at",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered campaigns, one row per ``row_id``."""
    return read_table(spark, folder, CAMPAIGNS)


def plans(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed campaigns submitted for scoring."""
    return read_table(spark, folder, PLANS)


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_RUNS)


def run_importances(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RUN_IMPORTANCES)


def model_evals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_EVALS)
