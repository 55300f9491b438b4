"""Streaming jobs over the export feed and the plan submissions.

The file source logs which files each micro-batch read, and the state store is
versioned with each batch, so a stopped query restarted on the same checkpoint
folder resumes after its last committed batch.  A job with several results
writes those of a batch to new folders and records them in one commit; readers
take the newest commit of every batch, so a batch that was stopped half way or
ran twice counts once.

No watermark is used: export lines may arrive months after their campaign
and every one still counts.  Repeated lines are recognised by ranges of line
numbers (see :mod:`adlens.streaming.repeats`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.measures import pct_of, profit, revenue
from adlens.operators import cleaning, scoring
from adlens.operators.performance import with_loss_flag
from adlens.plans import storage
from adlens.sources.export import EXPORT_SCHEMA
from adlens.streaming.repeats import first_copies
from adlens.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, out: str, checkpoint: str, trigger: dict | None):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(out)


def _start_batches(df: DataFrame, out: str, write: Callable[[DataFrame, int], dict[str, DataFrame]], trigger: dict | None):
    """Run ``write`` on every micro-batch and commit the tables that it names, by name, under ``out``."""
    def publish(batch: DataFrame, epoch: int) -> None:
        spark, folder = batch.sparkSession, f"{out}/batches/{epoch:012d}-{storage.new_version()}"
        entries = []
        for name, table in write(batch, epoch).items():
            storage.write_table(table, f"{folder}/{name}")
            entries.append((name, f"{folder}/{name}", 0))
        storage.write_marker(spark, f"{out}/_commits/{epoch:012d}", entries)

    return (df.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(publish)
            .trigger(**(trigger or {"availableNow": True})).start())


def committed(spark: SparkSession, out: str, name: str, before: int | None = None) -> list[str]:
    """Folders of one table of a streaming job, in the order of its batches, up to the batch ``before``."""
    newest = {}
    for epoch, attempt, path in sorted(storage.read_attempts(spark, f"{out}/_commits", name)):
        if before is None or int(epoch) < before:
            newest[epoch] = path
    return list(newest.values())


def ingest_exports(lines: DataFrame, out: str, trigger: dict | None = None) -> None:
    """Stream export lines into a clean table and a quarantine table under ``out``; see :func:`ingested`.

    One query drops repeated lines, validates the rest exactly as the batch cleaning does, and writes
    both tables.  With the default trigger it processes what has arrived and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` to keep it running.
    """
    def write(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        validated = cleaning.judge(batch)
        return {"clean": cleaning.clean_rows(validated), "quarantine": cleaning.quarantine_rows(validated)}

    _run(_start_batches(first_copies(lines), out, write, trigger))


def ingested(spark: SparkSession, out: str, table: str = "clean") -> DataFrame:
    """The clean or the quarantine table of :func:`ingest_exports`, as far as it has come."""
    schema = getattr(cleaning, f"{table}_rows")(cleaning.judge(spark.createDataFrame([], EXPORT_SCHEMA))).schema
    paths = committed(spark, out, table)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def score_plans_stream(plans: DataFrame, out: str, trigger: dict | None = None) -> str:
    """Score plans as they are submitted; each plan's row is committed once to ``out/scored``."""
    scored = scoring.predict_campaigns(plans).select(
        "plan_id", "submitted_at", "high_roi_pct", "high_profit_pct", "success_pct", "verdict", "alert"
    )
    _run(_start(scored, f"{out}/scored", f"{out}/_checkpoints/scored", trigger))
    return f"{out}/scored"


def _channel_values() -> dict[str, Column]:
    """What the channel table is computed from; sums of two batches add up."""
    return {"rows": F.lit(1), "revenue": revenue(), "profit": profit(), "roi": F.col("roi"), "engagement": F.col("engagement"),
            "profitable": (profit() > 0).cast("int")}


def streaming_channel_performance(lines: DataFrame, out: str, trigger: dict | None = None) -> None:
    """Keep the channel table current while export lines stream in; see :func:`latest_channel_table`.

    Every micro-batch adds the sums of its clean new lines to those of the batch before, a few rows in all.
    """
    def write(batch: DataFrame, epoch: int) -> dict[str, DataFrame]:
        judged = cleaning.judge(batch)
        sums = judged.where("reason IS NULL").groupBy("channel").agg(*(F.sum(c).alias(name) for name, c in _channel_values().items()))
        for path in committed(batch.sparkSession, out, "sums", before=epoch)[-1:]:
            sums = sums.union(batch.sparkSession.read.parquet(path))
        types = {f.name: f.dataType for f in sums.schema}
        return {"sums": sums.groupBy("channel").agg(*(F.sum(name).cast(types[name]).alias(name) for name in _channel_values())).coalesce(1)}

    _run(_start_batches(first_copies(lines), out, write, trigger))


def latest_channel_table(spark: SparkSession, out: str) -> DataFrame:
    """The channel table after the newest batch of :func:`streaming_channel_performance`."""
    paths = committed(spark, out, "sums")
    if not paths:
        return spark.createDataFrame([], "channel string, rows bigint, revenue double, profit double, "
                                         "mean_roi double, profitable_pct double, mean_engagement double, "
                                         "is_loss boolean")
    # Clean lines have every value, so all means are over all rows.
    rows = F.col("rows")
    return with_loss_flag(spark.read.parquet(paths[-1]).select(
        "channel", "rows", F.col("revenue").cast("double").alias("revenue"), F.col("profit").cast("double").alias("profit"),
        (F.col("roi").cast("double") / rows).alias("mean_roi"), pct_of(F.col("profitable"), rows).alias("profitable_pct"),
        (F.col("engagement").cast("double") / rows).alias("mean_engagement")))


def export_stream(spark: SparkSession, folder: str, name: str = "ad_campaign_csv",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, name, EXPORT_SCHEMA, max_files_per_trigger)
