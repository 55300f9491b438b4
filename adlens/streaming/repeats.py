"""Dropping repeated export lines from a stream, with a memory that grows with gaps, not with lines.

Lines are numbered within their file, and sooner or later nearly every number arrives.  What has been seen of a file
is therefore kept as ranges of line numbers; neighbouring ranges grow together, so a complete file is one range per
block of lines.  Nothing is forgotten by age: a line may come again, or come late, after any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Line numbers of one file that are remembered together.  Blocks of a large file are spread over the executors.
BLOCK_LINES = 1 << 17


def add_numbers(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges ``starts[i] <= n < ends[i]``, apart from each other and in order, with further numbers taken in."""
    starts, ends = np.sort(np.r_[starts, numbers]), np.sort(np.r_[ends, numbers + 1])
    apart = starts[1:] > ends[:-1]
    return starts[np.r_[True, apart][:len(starts)]], ends[np.r_[apart, True][:len(ends)]]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in batches:
        number = rows["line_no"].to_numpy()
        known = np.searchsorted(starts, number, side="right") > np.searchsorted(ends, number, side="right")
        fresh = rows[~known].drop_duplicates("line_no")
        starts, ends = add_numbers(starts, ends, fresh["line_no"].to_numpy())
        yield fresh.drop(columns="_block")
    state.update((starts.tolist(), ends.tolist()))


def first_copies(lines: DataFrame) -> DataFrame:
    """The streamed export ``lines`` without those whose file and line number came before."""
    blocks = lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    return blocks.groupBy("source_file", "_block").applyInPandasWithState(
        _unseen, lines.schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
