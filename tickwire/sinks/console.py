"""Console sink: print every message of a micro-batch, untruncated.

Each task prints its own rows to its standard output, as a stream
processor's print sink does, so no batch is pulled to the Spark driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The printer runs in executor Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _print_rows(rows) -> None:
    for row in rows:  # tasks share one output: written at once with their line end, short messages aren't mixed with those of other tasks
        print(f"{row[0]}\n", end="", flush=True)


def print_batch(df: DataFrame, column: str = "value") -> None:
    df.select(column).foreachPartition(_print_rows)
