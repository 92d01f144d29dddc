import math
import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tessera.streaming import updates as U
from tessera.streaming.state import StateTable


def _arrivals(odd_dir, parts=3):
    """The update table in arrival order, cut into ``parts`` files."""
    df = pd.read_parquet(f"{odd_dir}/cell_updates.parquet").sort_values(["ingest_ts", "update_id"], kind="stable")
    size = math.ceil(len(df) / parts)
    return df, [df.iloc[i * size:(i + 1) * size] for i in range(parts)]


def _drop(folder, chunk, i):
    path = os.path.join(folder, f"part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))


def _run_in_two_steps(spark, odd_dir, job, **kw):
    """Run ``job`` on the first file, then on all files from the same checkpoint."""
    df, chunks = _arrivals(odd_dir)
    root = tempfile.mkdtemp(prefix="stream-")
    src, target, ck = (os.path.join(root, d) for d in ("in", "table", "ck"))
    os.makedirs(src)
    _drop(src, chunks[0], 0)
    job(spark, source=src, target=target, checkpoint=ck, files_per_batch=1, **kw)
    for i, c in enumerate(chunks[1:], 1):
        _drop(src, c, i)
    return df, job(spark, source=src, target=target, checkpoint=ck, files_per_batch=1, **kw)


def _latest(df):
    d = df.drop_duplicates("update_id").sort_values("seq").groupby(["sheet_id", "name"]).tail(1)
    return {(r.sheet_id, r.name): (r.seq, None if pd.isna(r.value) else r.value) for r in d.itertuples()}


def test_ingest_resumes_without_loss_or_duplicates(spark, odd_dir):
    df, got = _run_in_two_steps(spark, odd_dir, U.ingest_updates)
    rows = got.collect()
    assert len(rows) == df["update_id"].nunique() == len({r.update_id for r in rows})


def test_latest_inputs(spark, odd_dir):
    df, got = _run_in_two_steps(spark, odd_dir, U.latest_inputs)
    assert {(r.sheet_id, r.name): (r.seq, r.value) for r in got.collect()} == _latest(df)


def test_value_changes(spark, odd_dir):
    df, got = _run_in_two_steps(spark, odd_dir, U.value_changes)
    want, state = set(), {}
    for r in df.drop_duplicates("update_id").itertuples():
        key, v = (r.sheet_id, r.name), (None if pd.isna(r.value) else r.value)
        if key in state and r.seq <= state[key][0]:
            continue
        if key not in state or state[key][1] != v:
            want.add((r.sheet_id, r.name, r.seq, v))
        state[key] = (r.seq, v)
    assert {(r.sheet_id, r.name, r.seq, r.value) for r in got.collect()} == want


def test_value_changes_hand_case(spark):
    # Made-up updates of one cell: values 1, 1, 2, 2, 1 and a stale late update.
    rows = [(i, 1, "x", 10 * i, v, pd.Timestamp("2026-01-01", tz="UTC"), pd.Timestamp("2026-01-01", tz="UTC") + pd.Timedelta(seconds=i))
            for i, v in enumerate([1.0, 1.0, 2.0, 2.0, 1.0], 1)]
    rows.append((9, 1, "x", 5, 7.0, rows[0][5], rows[-1][6] + pd.Timedelta(seconds=1)))
    pdf = pd.DataFrame(rows, columns=["update_id", "sheet_id", "name", "seq", "value", "event_ts", "ingest_ts"])
    root = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(os.path.join(root, "in"))
    _drop(os.path.join(root, "in"), pdf, 0)
    got = U.value_changes(spark, os.path.join(root, "in"), os.path.join(root, "t"), os.path.join(root, "c"))
    assert sorted((r.seq, r.value) for r in got.collect()) == [(10, 1.0), (30, 2.0), (50, 1.0)]


def _compacted(df, keep="7D"):
    rows = df.drop_duplicates("update_id")
    old = rows["ingest_ts"] <= rows["ingest_ts"].max() - pd.Timedelta(keep)
    kept = rows[old].sort_values(["seq", "update_id"]).groupby(["sheet_id", "name"]).tail(1)
    return {(i, True) for i in kept["update_id"]} | {(i, False) for i in rows[~old]["update_id"]}


def test_compacted_updates(spark, odd_dir):
    df, got = _run_in_two_steps(spark, odd_dir, U.compact_updates)
    rows = got.collect()
    assert len(rows) == len({r.update_id for r in rows}) and {(r.update_id, r.snapshot) for r in rows} == _compacted(df)
    by_id = {r.update_id: r for r in df.itertuples()}
    assert all((r.sheet_id, r.name, r.seq) == (by_id[r.update_id].sheet_id, by_id[r.update_id].name, by_id[r.update_id].seq) for r in rows)


def test_broken_snapshots_and_replays(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    newest = lambda rows: rows.groupBy("k").agg(F.max_by(F.struct("v", "batch_id"), "batch_id").alias("s")).select("k", "s.*")
    table = StateTable(spark, folder, "k string, v long", newest)
    state = lambda: {r.k: r.v for r in table.read().collect()}
    assert state() == {}
    for batch in range(4):
        table.append(spark.createDataFrame([("a", batch), (f"b{batch}", 1)], "k string, v long"), batch)
        table.compact(batch, every=2)
    expect = {"a": 3, "b0": 1, "b1": 1, "b2": 1, "b3": 1}
    assert state() == expect and {n for n in os.listdir(folder) if n.startswith("through")} == {"through=1"}
    # Only the snapshot and newer changes are read.
    assert {os.path.basename(os.path.dirname(f)) for f in table.read().inputFiles()} == {"through=1", "changes=2", "changes=3"}
    # Made-up remains of attempts that broke off: data files without _SUCCESS.
    for name in ("through=3", "changes=4"):
        os.makedirs(os.path.join(folder, name))
        pq.write_table(pa.table({"k": ["a"], "v": [99], "batch_id": [4]}), os.path.join(folder, name, "part-00000.parquet"))
    assert state() == expect
    for _ in range(2):
        table.append(spark.createDataFrame([("a", 7)], "k string, v long"), 4)
        table.compact(5, every=1)
        assert state() == expect | {"a": 7}


def test_changes_follow_what_was_accepted_before(spark):
    # Made-up updates of two cells; "x" was last accepted with seq 10 and no value.
    known = spark.createDataFrame([(1, "x", 10, None, None)], "sheet_id long, name string, seq long, value double, event_ts timestamp")
    at = datetime(2026, 1, 1)
    rows = [(i, 1, name, seq, value, at, at + timedelta(seconds=i)) for i, (name, seq, value) in enumerate(
        [("x", 9, 5.0), ("x", 11, None), ("y", 1, None), ("x", 12, 2.0), ("x", 12, 3.0), ("y", 2, None)])]
    updates = spark.createDataFrame(rows, "update_id long, sheet_id long, name string, seq long, value double, event_ts timestamp, ingest_ts timestamp")
    got = {(r.name, r.seq, r.value, r.changed, r.last) for r in U.accepted_updates(updates, known).collect()}
    assert got == {("x", 11, None, False, False), ("x", 12, 2.0, True, True), ("y", 1, None, True, False), ("y", 2, None, False, True)}
