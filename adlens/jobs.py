"""Runnable jobs: each takes a session and a table folder and returns a DataFrame.

A table folder holds the campaign tables as ``<table>.parquet`` datasets.
Every job reads whole tables from it and leaves the plan to Catalyst; jobs
that must persist results write them under the session's shared checkpoint
folder (see :mod:`adlens.plans.storage`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import (
    adjustment,
    boosting,
    calibration,
    cleaning,
    comparison,
    display,
    evaluation,
    features,
    kpis,
    loss_groups,
    models,
    performance,
    precedents,
    prediction,
    profile,
    quality,
    reshape,
    scoring,
    stats,
    validation,
)
from adlens.plans import dashboard, profile_history, stages, storage
from adlens.plans.stages import clean_export
from adlens.sources import tables
from adlens.sources.export import read_export, read_export_csv
from adlens.streaming import jobs as streaming
from adlens.streaming.sources import stream_table


def _campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return tables.campaigns(spark, folder)


# --- performance reports --------------------------------------------------

def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: rows, revenue, profit, mean ROI, profitable share, engagement, loss flag."""
    return performance.channel_performance(_campaigns(spark, folder))


def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.segment_performance(_campaigns(spark, folder))


def gender_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.gender_performance(_campaigns(spark, folder))


def age_group_roi(spark: SparkSession, folder: str) -> DataFrame:
    return performance.age_group_roi(_campaigns(spark, folder))


def location_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.location_performance(_campaigns(spark, folder))


def goal_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.goal_performance(_campaigns(spark, folder))


def duration_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.duration_performance(_campaigns(spark, folder))


def audience_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.audience_performance(_campaigns(spark, folder))


def company_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.company_performance(_campaigns(spark, folder))


# --- headline figures and derived columns ----------------------------------

def campaign_financials(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.campaign_financials(_campaigns(spark, folder))


def campaign_rate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.campaign_rate_metrics(_campaigns(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_summary(_campaigns(spark, folder))


def kpi_without_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_without_channel(_campaigns(spark, folder))


def channel_slice_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance.channel_performance(kpis.channel_slice(_campaigns(spark, folder)))


def channel_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.channel_vs_rest(_campaigns(spark, folder))


def dataset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.dataset_coverage(_campaigns(spark, folder))


# --- time series, shares and rankings --------------------------------------

def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.monthly_trend(_campaigns(spark, folder))


def channel_month_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.channel_month_performance(_campaigns(spark, folder))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.cumulative_monthly_revenue(_campaigns(spark, folder))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.revenue_share(_campaigns(spark, folder), "gender")


def rank_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.rank_by_revenue(_campaigns(spark, folder), "segment")


def channel_segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.channel_segment_cube(_campaigns(spark, folder))


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    return display.format_channel_report(_campaigns(spark, folder))


# --- statistics ----------------------------------------------------------------

def chi2_channel_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return stats.chi2_channel_profitability(_campaigns(spark, folder))


def ttest_gender_roi(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ttest_gender_roi(_campaigns(spark, folder))


def anova_location_roi(spark: SparkSession, folder: str) -> DataFrame:
    return stats.anova_location_roi(_campaigns(spark, folder))


def anova_duration_roi(spark: SparkSession, folder: str) -> DataFrame:
    return stats.anova_duration_roi(_campaigns(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(_campaigns(spark, folder))


# --- profiles and sketches -------------------------------------------------------

def approx_distinct_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_distinct_campaigns(_campaigns(spark, folder))


def approx_roi_quartiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_roi_quartiles_by_channel(_campaigns(spark, folder))


# --- rule scoring ------------------------------------------------------------------

def score_campaign_plans(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_campaign_plans(tables.plans(spark, folder))


def unit_cost_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.unit_cost_estimates(tables.plans(spark, folder))


def plan_verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.plan_verdict_summary(tables.plans(spark, folder))


def verdict_outcome_table(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.verdict_outcome_table(_campaigns(spark, folder))


# --- evaluation and model runs -------------------------------------------------------

def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc_by_run(tables.model_evals(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(tables.model_evals(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(tables.model_evals(spark, folder))


def auc_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.auc_by_channel(tables.model_evals(spark, folder), _campaigns(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_comparison(tables.model_runs(spark, folder))


def best_model_per_target(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_model_per_target(tables.model_runs(spark, folder))


def model_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_run_history(tables.model_runs(spark, folder))


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.top_features(tables.run_importances(spark, folder), 8)


def compare_model_aucs(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.compare_model_aucs(tables.model_runs(spark, folder), tables.model_evals(spark, folder))


def calibrate_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and score level: the share of held-out campaigns that really were positive."""
    return calibration.calibrate_scores(tables.model_evals(spark, folder))


# --- decisions on money ---------------------------------------------------------------

def find_loss_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The ten groups of campaigns that lose the most, over up to three dimensions, none counted twice."""
    return loss_groups.find_loss_groups(_campaigns(spark, folder))


def adjusted_roi_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """ROI of every channel, audience, city and company with all other factors held equal."""
    return adjustment.adjusted_roi(_campaigns(spark, folder))


def plan_precedents(spark: SparkSession, folder: str) -> DataFrame:
    """For every plan and channel: what the most similar past campaigns earned."""
    return precedents.plan_precedents(tables.plans(spark, folder), _campaigns(spark, folder))


# --- cleaning the raw export --------------------------------------------------------

def _export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, tables.table_path(folder, tables.EXPORT))


def load_clean_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate the export, write clean and quarantine tables, return the clean table."""
    clean, _ = clean_export(spark, _export(spark, folder), storage.new_run_folder(spark, "load_clean_campaigns"))
    return clean


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine(_export(spark, folder))


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.raw_quality_report(_export(spark, folder))


def arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_monitor(_export(spark, folder))


# --- data quality of the campaign table ------------------------------------------------

def repeated_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_campaign_ids(_campaigns(spark, folder))


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_loaded_rows(_campaigns(spark, folder))


def channel_spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.channel_spelling_report(_campaigns(spark, folder))


# --- stage tables -------------------------------------------------------------------------

def _stage(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    return storage.write_stage(df, f"{storage.new_run_folder(spark, job)}/table")


def explore_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration summary, written as a stage table."""
    return _stage(spark, "explore_campaigns", profile.explore_campaigns(_campaigns(spark, folder)))


def business_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The long insights table, written as a stage table."""
    return _stage(spark, "business_insights", reshape.business_insights(_campaigns(spark, folder)))


def significance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four significance tests, written as a stage table."""
    return _stage(spark, "significance_report", stats.significance_report(_campaigns(spark, folder)))


def campaign_profile_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The exploration summary as of every load month; a later call reads only the months that have come since."""
    out = out or storage.job_folder(spark, "profile_history", tables.table_path(folder, tables.CAMPAIGNS))
    return profile_history.profile_history(profile_history.add_months(_campaigns(spark, folder), out))


# --- features and labels ----------------------------------------------------------------------

def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    enc = features.encode_categoricals(_campaigns(spark, folder))
    return enc.select("row_id", *[f"{c}_enc" for c in features.ENCODED_COLUMNS])


def target_labels(spark: SparkSession, folder: str) -> DataFrame:
    return features.target_labels(_campaigns(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.train_test_split(_campaigns(spark, folder).select("row_id"))


def leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    return features.leakage_check(_campaigns(spark, folder))


def _feature_stage(spark: SparkSession, folder: str, job: str, with_outcomes: bool = False) -> tuple[DataFrame, str]:
    run = storage.new_run_folder(spark, job)
    table = storage.write_stage(features.feature_table(_campaigns(spark, folder), with_outcomes=with_outcomes),
                                f"{run}/features")
    return table, run


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Features, labels and split for every usable campaign, written as the feature table."""
    table, _ = _feature_stage(spark, folder, "build_feature_table")
    return table


def leakage_comparison(spark: SparkSession, folder: str) -> DataFrame:
    table, run = _feature_stage(spark, folder, "leakage_comparison", with_outcomes=True)
    return storage.write_stage(models.leakage_comparison(table), f"{run}/results")


def train_clean_models(spark: SparkSession, folder: str) -> DataFrame:
    table, run = _feature_stage(spark, folder, "train_clean_models")
    results = models.train_and_evaluate(table, model_dir=f"{run}/models")
    return storage.write_stage(results, f"{run}/results")


def _train_one(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    table, run = _feature_stage(spark, folder, f"train_{kind}")
    return models.train_single_kind(table, kind, model_dir=f"{run}/models")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _train_one(spark, folder, "logistic_regression")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _train_one(spark, folder, "random_forest")


def train_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _train_one(spark, folder, "gradient_boosting")


def train_boosting_models(spark: SparkSession, folder: str) -> DataFrame:
    table, run = _feature_stage(spark, folder, "train_boosting_models")
    results = boosting.train_boosting(table, model_dir=f"{run}/models")
    return storage.write_stage(results, f"{run}/results")


def _boost_one(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    table, run = _feature_stage(spark, folder, f"train_{kind}")
    results = boosting.train_boosting(table, kinds=(kind,), model_dir=f"{run}/models")
    return results.select("target", "auc", "n_train", "n_test", "rounds")


def train_newton_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _boost_one(spark, folder, "newton_boosting")


def train_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    return _boost_one(spark, folder, "adaboost")


def consolidate_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one row per real campaign, from the campaign table and the clean export lines."""
    table = cleaning.consolidate_campaigns(_campaigns(spark, folder), _export(spark, folder))
    return storage.write_stage(table, storage.new_run_folder(spark, "consolidate_campaigns"))


def exact_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.exact_column_profile(_campaigns(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = _feature_stage(spark, folder, "feature_importance")
    return models.feature_importance(table)


def predict_plans(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Chances of every proposed campaign from models of past ones; fitted once for a campaign table and then loaded."""
    out = out or storage.job_folder(spark, "plan_models", tables.table_path(folder, tables.CAMPAIGNS), content=True)
    saved = storage.read_marker(spark, f"{out}/_fitted")
    if not saved:
        path = f"{out}/{storage.new_version()}"
        run = prediction.fit_plan_models(_campaigns(spark, folder), path)
        storage.write_marker(spark, f"{out}/_fitted", [("plan_models", path, run.n_train)])
        saved = storage.read_marker(spark, f"{out}/_fitted")
    return prediction.predict_plans(tables.plans(spark, folder), saved[0]["path"])


def tune_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated choice of a model for every target; the chosen ones are saved."""
    return validation.tune_models(_campaigns(spark, folder), storage.new_run_folder(spark, "tune_models"))


def backtest_models(spark: SparkSession, folder: str) -> DataFrame:
    return validation.backtest_models(_campaigns(spark, folder))


def rule_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rule_score_auc(_campaigns(spark, folder))


# --- streaming ------------------------------------------------------------------------------

def _stream_folder(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Where a stream over one table keeps its output and progress; a later call goes on from there."""
    return storage.job_folder(spark, job, tables.table_path(folder, table))


def ingest_new_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the export into clean and quarantine tables; return the clean table after the stream."""
    out = out or _stream_folder(spark, "ingest_new_exports", folder, tables.EXPORT)
    streaming.ingest_exports(streaming.export_stream(spark, folder), out)
    return streaming.ingested(spark, out)


def score_plans_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream plan submissions through the rule scores; return the scored table after the stream."""
    out = out or _stream_folder(spark, "score_plans_stream", folder, tables.PLANS)
    plans_schema = tables.plans(spark, folder).schema
    stream = stream_table(spark, folder, tables.PLANS, plans_schema)
    return spark.read.parquet(streaming.score_plans_stream(stream, out))


def streaming_channel_performance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain the channel table from the streaming export; return its final state."""
    out = out or _stream_folder(spark, "streaming_channel_performance", folder, tables.EXPORT)
    streaming.streaming_channel_performance(streaming.export_stream(spark, folder), out)
    return streaming.latest_channel_table(spark, out)


# --- multi-stage plans ------------------------------------------------------------------------

def run_all_stages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every stage from the raw export to the model results.

    Calls on unchanged export files share a run folder: finished stages are skipped and the rest goes on.
    """
    out = out or storage.job_folder(spark, "run_all_stages", tables.table_path(folder, tables.EXPORT), content=True)
    return stages.run_all_stages(spark, _export(spark, folder), out)


def run_all_stages_from_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every stage from CSV export files (one file or a folder of them), resumed like :func:`run_all_stages`."""
    out = out or storage.job_folder(spark, "run_all_stages", path, content=True)
    return stages.run_all_stages(spark, read_export_csv(spark, path), out, repeats=False)


def run_everything_from_csv(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """From CSV export files to every stage table, trained model and dashboard chart: ``kind, name, rows``.

    Calls on unchanged files share a folder, in which finished stages and published charts stay as they are.
    """
    out = out or storage.job_folder(spark, "run_everything", path, content=True)
    ran = run_all_stages_from_csv(spark, path, out)
    if not storage.read_marker(spark, f"{out}/charts/_manifests"):
        dashboard.refresh_dashboard_tables(spark, dashboard.charts_of_run(spark, out), f"{out}/charts")
    charts = [("chart", e["name"], e["rows"]) for e in storage.read_marker(spark, f"{out}/charts/_manifests")]
    return ran.select(F.lit("stage").alias("kind"), F.col("stage").alias("name"), "rows").union(spark.createDataFrame(charts, "kind string, name string, rows long"))


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish every chart table from the campaign and model tables."""
    builders = dashboard.chart_builders(
        _campaigns(spark, folder), tables.model_runs(spark, folder),
        tables.run_importances(spark, folder), tables.model_evals(spark, folder),
    )
    out = storage.job_folder(spark, "dashboard", folder)
    return dashboard.refresh_dashboard_tables(spark, builders, out)
