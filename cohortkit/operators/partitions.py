"""Dealing rows to tasks whose size does not grow with the table.

After a plain shuffle Spark joins small partitions until each fills a task, and an
aggregation or a sort then holds all their rows in memory.  A stated number of
partitions is left as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that one task gets, about 50 MB in an aggregation.
ROWS_PER_TASK = 400_000


def spread(df: DataFrame, n_rows: int, *keys: str, rows_per_task: int | None = None) -> DataFrame:
    """``df``, which has at most ``n_rows`` rows, dealt by ``keys`` (or evenly) to at least one
    task for each core, and to more when one would get over ``rows_per_task`` rows."""
    tasks = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
