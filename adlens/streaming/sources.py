"""Streaming readers for tables kept in a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` (a single file or a folder of files).

    New files dropped next to or inside the table are picked up by later
    micro-batches; the source's own log makes replays after a restart exact.
    """
    reader = spark.readStream.schema(schema).option("basePath", folder.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")
