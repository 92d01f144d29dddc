"""Readers for the input tables: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.  Column pruning and filters
    reach the Parquet scan because nothing here forces a projection."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it, so
    that later steps start from the stored rows instead of recomputing."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The stored schema is given back explicitly so that partition columns keep
    # their types instead of being inferred from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
