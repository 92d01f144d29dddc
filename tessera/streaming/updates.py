"""Structured Streaming jobs over the cell-update stream.

Every job reads the updates with the file stream source, keeps its state in
the streaming checkpoint and writes through a sink that is exactly-once on
restart: the Parquet file sink (its commit log decides which files belong to
the table) or ``foreachBatch`` writing each micro-batch to a folder of its
own in a ``StateTable``, which a replay replaces.  Stopping
a job and starting it again from the same checkpoint resumes where it
stopped; the result equals one uninterrupted run.

* ``ingest_updates``: appends each update once, dropping redelivered
  update ids however late (the de-duplication state keeps every id).
* ``latest_inputs``: the update with the highest seq per (sheet, name), as
  a keyed streaming aggregate whose changed keys are appended per batch.
* ``value_changes``: per cell, updates that are not stale and change the
  value, found by windows over a batch and the last accepted update of each cell.
* ``sheet_values``: after each batch, re-evaluates only the cells that its
  edits reach, with every edited cell turned into a literal.
* ``compact_updates``: the update log without old updates that were replaced.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.dependents import evaluate_edited
from ..plans.sheets import evaluate
from ..session import is_directory, run_folder
from ..sources.tables import read_table, table_path
from .state import StateTable

KEY = ["sheet_id", "name"]
LATEST = ["seq", "value", "event_ts"]
UPDATE = ["update_id", "sheet_id", "name", "seq", "value", "event_ts", "ingest_ts"]
KEEP = "7 DAYS"
CHANGE_SCHEMA = "sheet_id long, name string, seq long, value double, event_ts timestamp"


def update_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The updates under ``source`` (a Parquet file or folder) as a stream;
    new files in the folder arrive as new micro-batches."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, source):
        # The stream source watches folders: watch the file's folder for it alone.
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _drain(writer, checkpoint: str) -> None:
    """Run a stream until the input present now is processed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_updates(spark: SparkSession, source: str, target: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append every update once to the table at ``target`` and return it."""
    stream = update_stream(spark, source, files_per_batch)
    _drain(stream.dropDuplicates(["update_id"]).writeStream.format("parquet").option("path", target)
           .outputMode("append"), checkpoint)
    return spark.read.schema(stream.schema).parquet(target).select(*UPDATE)


def _latest_per_key(updates: DataFrame) -> DataFrame:
    return updates.groupBy(*KEY).agg(F.max(F.struct(*LATEST)).alias("l"))


def latest_table(spark: SparkSession, folder: str) -> StateTable:
    """The latest input per cell, kept under ``folder``."""
    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*KEY).agg(F.max(F.struct(*LATEST, "batch_id")).alias("l")).select(*KEY, *[f"l.{c}" for c in [*LATEST, "batch_id"]])

    return StateTable(spark, folder, "sheet_id long, name string, seq long, value double, event_ts timestamp", newest)


def latest_inputs(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep the highest-seq update per (sheet, name) and return the table."""
    table = latest_table(spark, target)

    def keep(changes: DataFrame, batch_id: int) -> None:
        table.append(changes, batch_id)
        table.compact(batch_id)

    agg = _latest_per_key(update_stream(spark, source, files_per_batch)).select(*KEY, *[f"l.{c}" for c in LATEST])
    _drain(agg.writeStream.outputMode("update").foreachBatch(keep), checkpoint)
    return table.read().select(*KEY, *LATEST)


def accepted_updates(updates: DataFrame, known: DataFrame) -> DataFrame:
    """Updates that are not stale (seq above all that came before for the cell),
    in arrival order.  ``changed``: the value differs from the one accepted before
    (null equals null), or there is none; ``last``: no later one was accepted.

    ``known`` has what was accepted last for each cell before these updates."""
    arrival = Window.partitionBy(*KEY).orderBy(F.col("ingest_ts").asc_nulls_first(), "update_id")
    columns = [*KEY, "seq", F.nanvl("value", F.lit(None).cast("double")).alias("value"), "event_ts"]
    # What is known counts as the first arrival.
    first = known.select(*columns, F.lit(None).cast("timestamp").alias("ingest_ts"), F.lit(None).cast("long").alias("update_id"), F.lit(True).alias("old"))
    rows = first.unionByName(updates.select(*columns, "ingest_ts", "update_id", F.lit(False).alias("old")))
    highest = F.max("seq").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    accepted = rows.withColumn("highest", highest).filter("highest IS NULL OR seq > highest")
    changed = F.col("highest").isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(arrival))
    return accepted.select(*KEY, *LATEST, "old", changed.alias("changed"), F.lead("seq").over(arrival).isNull().alias("last")).filter("NOT old").drop("old")


def value_changes(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Append the accepted value changes to the table at ``target`` and return them."""
    known = latest_table(spark, os.path.join(target, "accepted"))
    changes = StateTable(spark, os.path.join(target, "changes"), CHANGE_SCHEMA, lambda rows: rows)

    def keep(updates: DataFrame, batch_id: int) -> None:
        accepted = accepted_updates(updates, known.read(before=batch_id)).persist(StorageLevel.DISK_ONLY)
        changes.append(accepted.filter("changed").select(*KEY, *LATEST), batch_id)
        known.append(accepted.filter("last").select(*KEY, *LATEST), batch_id)
        accepted.unpersist()
        known.compact(batch_id)

    _drain(update_stream(spark, source, files_per_batch).writeStream.foreachBatch(keep), checkpoint)
    return changes.read().select(*KEY, *LATEST)


def sheet_values(spark: SparkSession, formulas: DataFrame, source: str, target: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Keep the sheet value table at ``target`` current and return it.  A batch
    computes only the cells that its edits reach; all others keep their values."""
    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("formula_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "formula_id"]), "batch_id").alias("v")).select("formula_id", "v.*")

    inputs = latest_table(spark, os.path.join(target, "latest"))
    values = StateTable(spark, os.path.join(target, "values"), "formula_id long, sheet_id long, name string, value double, status string", newest)
    values.start(lambda: evaluate(formulas))

    def refresh(changes: DataFrame, batch_id: int) -> None:
        # Used as stored: reading ``changes`` again would run the stateful aggregation again.
        edited = inputs.append(changes, batch_id)
        values.append(evaluate_edited(formulas, edited, inputs.read(), values.read(before=batch_id)), batch_id)
        for table in (inputs, values):
            table.compact(batch_id)

    agg = _latest_per_key(update_stream(spark, source, files_per_batch)).select(*KEY, *[f"l.{c}" for c in LATEST])
    _drain(agg.writeStream.outputMode("update").foreachBatch(refresh), checkpoint)
    return values.read().drop("batch_id")


def compact_updates(spark: SparkSession, source: str, target: str, checkpoint: str, keep: str = KEEP,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep a compacted copy of the update log at ``target`` and return it.

    Updates received more than ``keep`` before the last one only serve to know
    the latest inputs of that time, so just the newest of each cell stays
    (``snapshot``).  All later ones stay."""
    def needed(rows: DataFrame) -> DataFrame:
        cut = F.expr(f"max(ingest_ts) - INTERVAL {keep}")
        rows = rows.withColumn("snapshot", F.col("ingest_ts") <= F.lit(rows.agg(cut).first()[0]))
        old = rows.filter("snapshot").groupBy(*KEY).agg(F.max(F.struct("seq", "update_id", *[c for c in rows.columns if c not in (*KEY, "seq", "update_id")])).alias("u"))
        return old.select(*KEY, "u.*").select(*rows.columns).unionByName(rows.filter("NOT snapshot"))

    stream = update_stream(spark, source, files_per_batch).select(*UPDATE)
    table = StateTable(spark, target, "update_id long, sheet_id long, name string, seq long, value double, event_ts timestamp, ingest_ts timestamp, snapshot boolean", needed)

    def store(changes: DataFrame, batch_id: int) -> None:
        table.append(changes.withColumn("snapshot", F.lit(False)), batch_id)
        table.compact(batch_id)

    _drain(stream.dropDuplicates(["update_id"]).writeStream.foreachBatch(store), checkpoint)
    table.compact(table.next_batch(), every=1)
    return table.read().select(*UPDATE, "snapshot")


# Registered jobs: each run replays the whole update table into fresh folders.

def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    run = run_folder(spark, job)
    return os.path.join(run, "table"), os.path.join(run, "checkpoint")


def ingest_cell_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_updates(spark, table_path(tables_dir, "cell_updates"), *_run(spark, "ingest_cell_updates"))


def stream_latest_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_inputs(spark, table_path(tables_dir, "cell_updates"), *_run(spark, "stream_latest_inputs"))


def stream_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_changes(spark, table_path(tables_dir, "cell_updates"), *_run(spark, "stream_value_changes"))


def stream_sheet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_values(spark, read_table(spark, tables_dir, "formulas"), table_path(tables_dir, "cell_updates"),
                        *_run(spark, "stream_sheet_values"))


def compact_cell_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_updates(spark, table_path(tables_dir, "cell_updates"), *_run(spark, "compact_cell_updates"))
