"""Independent Spark jobs, submitted side by side.

Many small jobs in a row, as iterative model fits are, leave most of a cluster idle between them.  Each task here runs
in a thread of its own and in a scheduler pool of its own, so that with ``spark.scheduler.mode=FAIR`` they share the
executors evenly; without it, later jobs fill what the first leave free.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def side_by_side(spark: SparkSession, tasks: Iterable[Callable[[], Result]], at_once: int = 8) -> list[Result]:
    """The results of all tasks, in their order.  The first error is raised once the tasks under way have ended."""
    def run(pool: str, task: Callable[[], Result]) -> Result:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        return task()

    with ThreadPoolExecutor(at_once) as threads:
        submitted = [threads.submit(inheritable_thread_target(spark)(run), f"side_{i % at_once}", task) for i, task in enumerate(tasks)]
        try:
            return [s.result() for s in submitted]
        finally:
            for s in submitted:
                s.cancel()
