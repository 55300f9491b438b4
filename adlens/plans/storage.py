"""Where jobs write, and how written tables become visible.

Jobs write under the session's shared checkpoint folder (``spark.checkpoint.dir``),
the one location every executor of a cluster can reach.  On a local master
with no folder configured a temporary one is created; on a cluster the
setting is required.

Tables are written to fresh versioned folders and made visible afterwards
(by a marker or manifest written last), so a reader never sees a partial
table and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (created locally when unset on a local master)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_version() -> str:
    """A version name that sorts by creation time."""
    return f"v{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/adlens/{job}/{new_version()}"


def job_folder(spark: SparkSession, job: str, source: str, *, content: bool = False) -> str:
    """The folder in which ``job`` keeps its progress on the files under ``source``.

    It is the same for every call, so a job that was stopped goes on where it was.  With ``content`` the names,
    sizes and times of the files count too, and changed input starts afresh.
    """
    key = [source.rstrip("/")]
    if content:
        files = spark.read.format("binaryFile").load(source).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
        key += map(str, files.agg(F.count("*"), F.bit_xor("file")).first())
    return f"{shared_root(spark)}/adlens/{job}/{hashlib.sha256(' '.join(key).encode()).hexdigest()[:20]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder; Spark's commit protocol publishes the files at job end."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a stage table and return it read back from storage (lineage cut)."""
    write_table(df, path, fmt)
    return read_table(df.sparkSession, path, fmt, df.schema)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    return reader.load(path)


MARKER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written_at", T.StringType()),
])


def write_marker(spark: SparkSession, path: str, entries: list[tuple[str, str, int]]) -> None:
    """Record completed tables ``(name, path, rows)``; written after the tables themselves.

    Every attempt has a folder of its own under ``path``, so one that was stopped blocks no later one.
    """
    stamp = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = [(n, p, int(r), stamp) for n, p, r in entries]
    spark.createDataFrame(rows, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{path}/{new_version()}")


def read_marker(spark: SparkSession, path: str) -> list:
    """Entries of the newest complete marker, or an empty list when there is none."""
    try:
        found = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", True).json(path)
        rows = found.select("*", F.input_file_name().alias("file")).collect()
    except AnalysisException:
        return []
    return [r for r in rows if r["file"] == max(x["file"] for x in rows)]


def read_attempts(spark: SparkSession, path: str, name: str) -> list[tuple[str, str, str]]:
    """``(folder, attempt, table path)`` of every marker in the folders under ``path`` that names the table."""
    try:
        found = spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", True).json(path)
        rows = found.where(F.col("name") == name).select(F.slice(F.split(F.input_file_name(), "/"), -3, 2).alias("at"), "path").collect()
    except AnalysisException:
        return []
    return [(*r["at"], r["path"]) for r in rows]
