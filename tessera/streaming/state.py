"""Tables that a stream keeps current: a snapshot, and the changes after it.

Each micro-batch writes its changes to a folder of its own, which a replay of
the batch replaces.  From time to time they are merged into a new snapshot.  A
snapshot counts only once it is complete, so a reader, or a restart after a
crash, finds either the old one with its changes or the new one.  Nothing is
deleted; what lies before the newest snapshot is no longer read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import exists, folder_names

BATCHES_PER_SNAPSHOT = 16


class StateTable:
    """The table at ``folder``, with ``columns`` (as DDL).

    ``merge`` reduces all rows to those that still count; rows also carry the
    ``batch_id`` that wrote them.  It must give the same when applied to a
    merged part and the rest."""

    def __init__(self, spark: SparkSession, folder: str, columns: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.folder, self.merge = spark, folder, merge
        self.schema = columns + ", batch_id long"

    def _complete(self, kind: str) -> list[int]:
        """Numbers of the complete folders of a kind, in order."""
        names = [n for n in folder_names(self.spark, self.folder) if n.startswith(f"{kind}=")]
        return sorted(int(n.split("=")[1]) for n in names if exists(self.spark, os.path.join(self.folder, n, "_SUCCESS")))

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.folder, name))

    def start(self, rows: Callable[[], DataFrame]) -> None:
        """Give a new table its first rows, as if from before the first batch."""
        if not self._complete("through"):
            self._write(rows().withColumn("batch_id", F.lit(-1).cast("long")), "through=-1")

    def append(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's changes and return them as stored."""
        self._write(changes.withColumn("batch_id", F.lit(batch_id).cast("long")), f"changes={batch_id}")
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.folder, f"changes={batch_id}"))

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or what it was before a batch."""
        through = [n for n in self._complete("through") if before is None or n < before]
        after = [n for n in self._complete("changes") if (not through or n > through[-1]) and (before is None or n < before)]
        paths = [f"through={n}" for n in through[-1:]] + [f"changes={n}" for n in after]
        if not paths:
            return self.merge(self.spark.createDataFrame([], self.schema))
        return self.merge(self.spark.read.schema(self.schema).parquet(*[os.path.join(self.folder, p) for p in paths]))

    def next_batch(self) -> int:
        """The number after that of the last stored batch."""
        return max(self._complete("changes"), default=-1) + 1

    def compact(self, batch_id: int, every: int = BATCHES_PER_SNAPSHOT) -> None:
        """Merge all changes before ``batch_id`` into a new snapshot, if ``every``
        batches or more came since the last one."""
        through = [-1, *self._complete("through")][-1]
        if batch_id - 1 - through >= every:
            self._write(self.read(before=batch_id), f"through={batch_id - 1}")
