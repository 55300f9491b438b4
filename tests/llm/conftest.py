import pytest
from pyspark.sql import functions as F

#: Texts made up for the tests: null, empty, blank, repeated, spaceless and long ones.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "one two"), (6, "x" * 5000), (7, "é中\U0001f600 " * 40), (8, "the of and " * 3000), (None, "one two"), (4, "one two")]


@pytest.fixture()
def odd(spark):
    """Odd rows in the columns of documents, with extra columns named like those the operators make."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
                       F.lit(1).alias("key"), F.lit("a").alias("kept"), F.lit(2).alias("n_words"), F.lit(3).alias("part"), F.lit(4).alias("label"))


@pytest.fixture()
def empty(odd):
    return odd.limit(0)
