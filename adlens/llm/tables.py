"""Readers and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.plans.storage import ensure_checkpoint_dir
from adlens.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, folder, "documents")


def utf8(text: str | Column = "text") -> Column:
    """A text as its UTF-8 bytes, empty when null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The named columns of a batch as Python values, row by row."""
    return zip(*(batch.column(name).to_pylist() for name in names), strict=True)
