"""Resumable stage runs and streaming ingestion: reruns and replays write nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens import jobs
from adlens.sources import tables
from adlens.streaming import jobs as streaming

from .conftest import tables as table_folder

FIRST_STAGES = ("load_clean_campaigns", "explore_campaigns", "business_insights")


def test_replayed_ingestion_adds_no_duplicates(spark, scratch):
    out = os.path.join(scratch, "ingest")
    folder = table_folder("sf0.001")
    streaming.ingest_exports(streaming.export_stream(spark, folder), out)
    once = streaming.ingested(spark, out).count()
    # The same files replayed through the same checkpoint are not ingested again.
    streaming.ingest_exports(streaming.export_stream(spark, folder), out)
    table = streaming.ingested(spark, out)
    assert table.count() == once
    assert table.select("source_file", "line_no").distinct().count() == once
    assert once == jobs.load_clean_campaigns(spark, folder).count()


def test_streamed_plan_scores_equal_batch_scores(spark, scratch):
    folder = table_folder("sf0.001")
    streamed = jobs.score_plans_stream(spark, folder)
    batch = jobs.score_campaign_plans(spark, folder)
    cols = [c for c in streamed.columns if c in batch.columns]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert streamed.groupBy("plan_id").count().where(F.col("count") > 1).count() == 0
