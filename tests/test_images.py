import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.pixels import pack
from tessera.operators import kmeans as K
from tessera.operators.positions import rows_at
from tessera.plans import images

from .oracle import assert_same_rows, duck_rows

CASES = [
    (images.unpack_pixels, images.UNPACK_PIXELS_SQL),
    (images.box_blur, images.BOX_BLUR_SQL),
    (images.sample_pixels_systematic, images.SAMPLE_PIXELS_SYSTEMATIC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)


def _img(spark, rows):
    data = [(1, x, y, v) for y, row in enumerate(rows) for x, v in enumerate(row)]
    return spark.createDataFrame(data, "image_id long, x int, y int, v int").select(
        "image_id", "x", "y", F.lit(0).alias("a"), F.col("v").alias("r"), F.lit(0).alias("g"), F.lit(0).alias("b"))


def _grid(df):
    got = {(r.x, r.y): r.r for r in df.collect()}
    w = max(x for x, _ in got) + 1
    h = max(y for _, y in got) + 1
    return [[got[(x, y)] for x in range(w)] for y in range(h)]


def test_blur_hand_cases(spark):
    g = _grid(images.blur(_img(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8], [50, 11, 16]]), 1))
    assert g[2][1] == 12
    g = _grid(images.blur(_img(spark, [[0, 1, 2], [3, 4, 5], [6, 7, 8]]), 1))
    assert g[0] == [2, 2, 3] and g[1] == [3, 4, 4]
    g = _grid(images.blur(_img(spark, [[0, 1, 2, 9], [3, 4, 5, 10], [6, 7, 8, 11]]), 2))
    assert all(row == [4, 5, 5, 6] for row in g)
    src = _img(spark, [[0, 1, 2], [3, 4, 5]])
    assert _grid(images.blur(src, 0)) == [[0, 1, 2], [3, 4, 5]]


def test_pack_round_trip(spark, odd_dir):
    px = spark.read.parquet(f"{odd_dir}/pixels.parquet")
    ch = images.channels(px).join(px, ["image_id", "x", "y"])
    assert ch.filter(pack(F.col("a"), F.col("r"), F.col("g"), F.col("b")) != F.col("argb")).count() == 0


def _points(d):
    _, rows = duck_rows(d, images.UNPACK_PIXELS_SQL)
    df = pd.DataFrame(rows, columns=["image_id", "x", "y", "a", "r", "g", "b"]).sort_values(["image_id", "x", "y"])
    return df


def _brute_fit(xyz, starts, eta=0.01, rounds=100):
    c = starts.copy()
    for n in range(1, rounds + 1):
        lab = np.argmin(((xyz[:, None] - c[None]) ** 2).sum(2), axis=1)
        new = np.array([xyz[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(len(c))])
        done = np.all(((new - c) ** 2).sum(1) <= eta)
        c = new
        if done:
            return c, n
    return c, rounds


def test_kmeans_points_brute_force(spark, sf_mid):
    df = _points(sf_mid)
    xyz = df[["r", "g", "b"]].to_numpy(float) / 256
    n = len(xyz)
    starts = xyz[[i * (n // 32) for i in range(32)]]
    want, rounds = _brute_fit(xyz, starts)
    got = images.kmeans_points(spark, sf_mid).orderBy("cluster").toPandas()
    assert int(got.rounds[0]) == rounds
    assert np.allclose(got[["r", "g", "b"]].to_numpy(), want, atol=1e-9)
    lab = np.argmin(((xyz[:, None] - want[None]) ** 2).sum(2), axis=1)
    assert list(got["size"]) == [int((lab == j).sum()) for j in range(32)]
    snr = images.clustering_snr(spark, sf_mid).collect()[0]
    d = np.sqrt(((xyz - want[lab]) ** 2).sum(1)).sum()
    assert snr.n_points == n and abs(snr.snr - np.sqrt((xyz ** 2).sum(1)).sum() / d) < 1e-6


def test_density_sample_brute_force(spark, odd_dir):
    df = _points(odd_dir).reset_index(drop=True)
    n, k = len(df), 32
    df["cell"] = list(zip(df.r // 32, df.g // 32, df.b // 32))
    taken = []
    for cell in sorted(set(df.cell)):
        g = df[df.cell == cell]
        c = len(g)
        q = min(c, 3 * k * c // n)
        taken += [g.iloc[j * (c // q)] for j in range(q)] if q >= 1 else []
    s = len(taken)
    want = {i: (int(taken[i * s // k].image_id), int(taken[i * s // k].x), int(taken[i * s // k].y)) for i in range(k)}
    got = {r.i: (r.image_id, r.x, r.y) for r in images.sample_colours_by_density(spark, odd_dir).collect()}
    assert got == want


def test_large_image_is_written_by_several_tasks(spark, odd_dir):
    # Small limits, so that a small image counts as large and arrives from several tasks.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        files = images.quantize_palette(spark, odd_dir).inputFiles()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(files) > len({os.path.dirname(f) for f in files})


def test_quantize_palette(spark, odd_dir):
    assert np.allclose(images.lattice_seeds(16)[:3] * 256, [[0, 0, 0], [0, 85, 0], [0, 170, 0]])
    px = spark.read.parquet(f"{odd_dir}/pixels.parquet")
    out = images.quantize_palette(spark, odd_dir)
    assert out.count() == px.count()
    assert out.filter(F.shiftrightunsigned("argb", 24) != 255).count() == 0
    per_image = out.groupBy("image_id").agg(F.countDistinct("argb").alias("c")).collect()
    assert all(r.c <= 16 for r in per_image)
    # One image checked against an in-memory fit over its raw pixels.
    df = _points(odd_dir)
    img = df.image_id.iloc[0]
    one = df[df.image_id == img]
    xyz = one[["r", "g", "b"]].to_numpy(float) / 256
    cent, _ = _brute_fit(xyz, images.lattice_seeds(16))
    lab = np.argmin(((xyz[:, None] - cent[None]) ** 2).sum(2), axis=1)
    q = np.clip(np.floor(cent[lab] * 256), 0, 255).astype(int)
    want = {(x, y): tuple(v) for x, y, v in zip(one.x, one.y, q)}
    got = {(r.x, r.y): ((r.argb >> 16) & 255, (r.argb >> 8) & 255, r.argb & 255)
           for r in out.filter(F.col("image_id") == int(img)).collect()}
    assert got == want


def test_draws_with_replacement(spark, scratch):
    folder = f"{scratch}/four-pixels"
    rows = [(1, x, 0, 100 + x) for x in range(4)]
    spark.createDataFrame(rows, "image_id long, x int, y int, argb int").write.parquet(f"{folder}/pixels.parquet")
    got = [tuple(r) for r in images.sample_with_replacement(spark, folder, k=400).collect()]
    assert [r[0] for r in got] == list(range(400)) and {r[1:] for r in got} == set(rows)
    assert all(60 <= sum(r[2] == x for r in got) <= 140 for x in range(4))
    spark.createDataFrame([], "image_id long, x int, y int, argb int").write.parquet(f"{folder}/none/pixels.parquet")
    assert images.sample_with_replacement(spark, f"{folder}/none").count() == 0


def test_rows_at_positions(spark):
    # Groups of very different sizes, some between two wanted positions.
    rows = [(g, h, i) for g, h, n in [(0, 0, 3), (0, 1, 1), (1, 0, 500), (2, 0, 2), (2, 5, 40), (9, 9, 1)] for i in range(n)]
    df = spark.createDataFrame(rows[::-1], "g int, h int, i int")
    wanted = [0, 3, 4, 300, 505, 506, 546, 547, 2000]
    for block in (1, 2):
        got = rows_at(df, ["g", "h", "i"], wanted, block=block).collect()
        assert {r.pos: (r.g, r.h, r.i) for r in got} == {p: rows[p] for p in wanted if p < len(rows)}
    assert rows_at(df, ["g", "h", "i"], []).count() == 0 and rows_at(df.limit(0), ["g", "h", "i"], [0, 1]).count() == 0
