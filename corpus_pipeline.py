"""A training corpus from raw documents: filter, remove copies, cut repeated passages, mix and pack.

Every stage takes (spark, docs, folder) and works on all that the one before kept.  Between stages the
documents are written as Parquet; a run that is given the folder of one that stopped goes on from its last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.mixing import mix_to_weights
from adlens.llm.near_duplicates import near_duplicates
from adlens.llm.packing import pack
from adlens.llm.quality import quality
from adlens.llm.repeated_text import remove_repeated_text
from adlens.llm.tables import documents
from adlens.plans.storage import new_run_folder, new_version, read_marker, write_marker, write_stage
from adlens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.  A null or short text does not."""
    return quality(docs).where("kept").select("_row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies, once; a row without a doc_id goes."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus; those with nothing left go.

    A cut can split a character of several bytes; what is left of it goes too.
    """
    cut = remove_repeated_text(docs).withColumn("text", F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.where("n_removed = 0 OR text <> ''").select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_without_toxic_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn at the rates that leave no words of the toxic domain; none is used more than once."""
    labelled = read_table(spark, folder, "labels").select("doc_id", F.expr("CASE toxic WHEN 1 THEN 'toxic' WHEN 0 THEN 'clean' END").alias("domain"))
    drawn = mix_to_weights(docs, labelled, {"clean": 1.0}, max_rate=1.0).where("copies > 0").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("training mix", mix_without_toxic_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply every stage to the documents of a table folder and return the packed sequences.

    Tables are written under ``out``, by default a new folder.  Stages that a run has completed there are not run again.
    """
    docs, out = documents(spark, folder), out or new_run_folder(spark, "corpus_pipeline")
    for i, (name, stage) in enumerate(STAGES):
        marker = f"{out}/_done/stage_{i}"
        if done := read_marker(spark, marker):
            docs = spark.read.parquet(done[0]["path"])
            continue
        path = f"{out}/stage_{i}/{new_version()}"
        docs = write_stage(stage(spark, docs, folder), path)
        write_marker(spark, marker, [(name, path, 0)])
    return docs
