"""Rebuild every dashboard chart table and publish them together.

Each chart table is written to a fresh versioned folder; when all are
written, one manifest naming them is written.  Readers resolve a chart
through the newest manifest, so a refresh replaces the whole set at once and
the previous set stays readable until the new manifest exists.  A failed
refresh leaves no manifest and changes nothing readers see.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import evaluation, kpis, performance, reshape, stats
from adlens.operators.models import PipelineClassifier, ranked_importances
from adlens.plans import stages, storage
from adlens.plans.parallel import side_by_side


def chart_builders(campaigns: DataFrame, runs: DataFrame, importances: DataFrame,
                   evals: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Chart name to the query that builds its table."""
    return {
        "kpis": lambda: kpis.kpi_summary(campaigns),
        "channel": lambda: performance.channel_performance(campaigns),
        "pinterest": lambda: kpis.channel_vs_rest(campaigns, "Pinterest"),
        "monthly": lambda: reshape.monthly_trend(campaigns),
        "audience_share": lambda: reshape.revenue_share(campaigns, "gender"),
        "age": lambda: performance.age_group_roi(campaigns),
        "goal": lambda: performance.goal_performance(campaigns),
        "segment": lambda: performance.segment_performance(campaigns),
        "location": lambda: performance.location_performance(campaigns),
        "duration": lambda: performance.duration_performance(campaigns),
        "correlation": lambda: stats.correlation_matrix(campaigns),
        "models": lambda: evaluation.model_comparison(runs),
        "best_models": lambda: evaluation.best_model_per_target(runs),
        "importance": lambda: evaluation.top_features(importances, 8),
        "roc": lambda: evaluation.roc_curve(evals),
        "confusion": lambda: evaluation.confusion_matrix(evals),
    }


def refresh_dashboard_tables(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]],
                             out: str) -> DataFrame:
    """Write every chart table under ``out`` and publish a manifest; return ``(chart, rows)``."""
    version = storage.new_version()

    def write(chart: str) -> tuple[str, str, int]:
        path = f"{out}/{chart}/{version}"
        return chart, path, storage.write_stage(builders[chart](), path).count()

    entries = side_by_side(spark, [partial(write, chart) for chart in builders])
    storage.write_marker(spark, f"{out}/_manifests/{version}", entries)
    return spark.createDataFrame([(c, r) for c, _, r in entries], "chart string, rows bigint")


def charts_of_run(spark: SparkSession, run: str) -> dict[str, Callable[[], DataFrame]]:
    """Chart builders that read nothing but the results of a finished stage run.

    Every trained model counts as one run, numbered by its name and target.
    """
    folders = stages.model_folders(spark, run)
    trained = sorted((r["model"], r["target"], r["auc"], r["n_train"]) for stage in folders for r in stages.stage_table(spark, run, stage).collect())
    runs = spark.createDataFrame([(i, *r, "ok") for i, r in enumerate(trained, 1)], "run_id long, model string, target string, auc double, train_rows long, status string")
    runs = runs.withColumn("trained_at", F.lit(0).cast("timestamp"))
    train, boosted = (spark.read.parquet(f"{folder}/scores") for folder in folders.values())
    evals = train.union(boosted).join(runs.select("run_id", "model", "target"), ["model", "target"]).select("run_id", "row_id", "score", "label")
    forest = next(i for i, r in enumerate(trained, 1) if r[:2] == ("random_forest", "high_roi"))
    importances = ranked_importances(PipelineClassifier.load(f"{folders['train_clean_models']}/random_forest/high_roi"), runs)
    return chart_builders(stages.stage_table(spark, run, "load_clean_campaigns"), runs, importances.withColumn("run_id", F.lit(forest).cast("long")), evals)


def read_chart(spark: SparkSession, out: str, chart: str) -> DataFrame:
    """The chart table named by the newest complete manifest."""
    manifests = spark.read.schema(storage.MARKER_SCHEMA).option("recursiveFileLookup", True).json(
        f"{out}/_manifests")
    newest = manifests.where(F.col("name") == chart).orderBy(F.col("path").desc()).first()
    if newest is None:
        raise FileNotFoundError(f"no published table for chart {chart} in {out}")
    return spark.read.parquet(newest["path"])
