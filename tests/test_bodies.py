import pytest
from pyspark.sql import functions as F

from tessera.plans import bodies

from .oracle import assert_same_rows

CASES = [
    (bodies.bounding_box, bodies.BOUNDING_BOX_SQL),
    (bodies.sector_counts, bodies.SECTOR_COUNTS_SQL),
    (bodies.sector_centroids, bodies.SECTOR_CENTROIDS_SQL),
    (bodies.density_raster, bodies.DENSITY_RASTER_SQL),
    (bodies.escaping_bodies, bodies.ESCAPING_BODIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, sf_mid, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)
    assert_same_rows(fn(spark, sf_mid), sf_mid, sql)


def test_quad_summary_laws(spark, odd_dir):
    q = bodies.quad_summary(spark, odd_dir).toPandas()
    assert len(q) == 1 + 4 + 16 + 64
    total = spark.read.parquet(f"{odd_dir}/bodies.parquet").agg(F.count("*"), F.sum("mass")).collect()[0]
    top = q[q.level == 0].iloc[0]
    assert top.n == total[0] and abs(top.mass - total[1]) < 1e-6 * abs(total[1])
    for lv in range(3):
        for _, p in q[q.level == lv].iterrows():
            kids = q[(q.level == lv + 1) & (q.cell_x // 2 == p.cell_x) & (q.cell_y // 2 == p.cell_y)]
            assert kids.n.sum() == p.n and abs(kids.mass.sum() - p.mass) <= 1e-6 * max(1.0, abs(p.mass))


def test_hand_cells(spark):
    box = {"min_x": 1.0, "min_y": 1.0, "size": 96.0}
    df = spark.createDataFrame([(25.0, 47.0)], "x double, y double")
    r = bodies.with_cells(df, box).collect()[0]
    assert (r.cell_x, r.cell_y) == (2, 3)
