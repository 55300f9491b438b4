"""The groups of campaigns that lose the most money, none of them counted twice."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.measures import DIMENSIONS, profit
from adlens.plans import storage


def find_loss_groups(df: DataFrame, k: int = 10, dimensions: tuple[str, ...] = DIMENSIONS, most: int = 3) -> DataFrame:
    """Up to ``k`` groups, each the one with the lowest total profit among the rows that earlier ones left.

    A group is all rows that share given values in one to ``most`` dimensions; a null matches no value.  Of equal
    groups the one with fewer dimensions comes first, then the one with the smaller value in the first dimension that
    differs, unset last.  Returns ``round``, the dimensions (null where unset), ``rows, profit, profitable_pct``.

    Rows are first added up by all dimensions at once.  Every round reads only this table, whose size depends on the
    number of different values and not on the rows, and passes one group to the next.
    """
    spark = df.sparkSession
    cells = df.select(*dimensions, profit().alias("profit")).where("profit IS NOT NULL").groupBy(*dimensions).agg(
        F.count("*").alias("rows"), F.sum("profit").alias("profit"), F.count_if(F.col("profit") > 0).alias("won"))
    cells = storage.write_stage(cells, storage.new_run_folder(spark, "loss_groups"))
    left = cells.repartition(spark.sparkContext.defaultParallelism)
    sets = [list(c) for n in range(1, most + 1) for c in combinations(dimensions, n)]
    unset = {c: F.grouping(c).alias(f"_{c}") for c in dimensions}
    found = []
    while len(found) < k:
        groups = left.groupingSets(sets, *dimensions).agg(F.sum("rows").alias("rows"), F.sum("profit").alias("profit"), F.sum("won").alias("won"), *unset.values())
        whole = reduce(lambda a, b: a & b, (F.col(c).isNotNull() | (F.col(f"_{c}") == 1) for c in dimensions))
        worst = (groups.where(whole & (F.col("profit") < 0))
                 .orderBy("profit", F.desc(sum((F.col(f"_{c}") for c in dimensions), F.lit(0))), *(F.asc_nulls_last(c) for c in dimensions)).first())
        if worst is None:
            break
        found.append((len(found) + 1, *(worst[c] for c in dimensions), worst["rows"], float(worst["profit"]), 100.0 * worst["won"] / worst["rows"]))
        inside = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(worst[c]) for c in dimensions if worst[c] is not None))
        left = left.where(~inside)
    types = dict(cells.dtypes)
    return spark.createDataFrame(found, ", ".join(["round int", *(f"`{c}` {types[c]}" for c in dimensions), "rows long, profit double, profitable_pct double"]))
