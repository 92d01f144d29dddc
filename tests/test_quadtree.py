import math
import os

import pytest

from tessera.plans import bodies, quadtree


def tree_by_hand(rows, least=0.00001):
    """Split cells one by one; a cell is (level, x, y) and its bodies."""
    if not rows:
        return {}
    min_x, min_y = min(r[1] for r in rows), min(r[2] for r in rows)
    size = max(max(r[1] for r in rows) - min_x, max(r[2] for r in rows) - min_y)
    out, todo = {}, [((0, 0, 0), rows)]
    while todo:
        (level, cx, cy), held = todo.pop()
        side = size / 2 ** level
        split = len(held) > 1 and side > least and level < 62
        mass = sum(r[0] for r in held)
        centre = (sum(r[0] * r[1] for r in held) / mass, sum(r[0] * r[2] for r in held) / mass) if mass else (min_x + (cx + 0.5) * side, min_y + (cy + 0.5) * side)
        out[level, cx, cy] = (side, len(held), mass, *centre, not split)
        if split:
            quarters, most = {}, 2 ** (level + 1) - 1
            for r in held:
                at = [min(math.floor((v - low) / (side / 2)), most) for v, low in ((r[1], min_x), (r[2], min_y))]
                quarters.setdefault((level + 1, *at), []).append(r)
            todo += quarters.items()
    return out


def check(df, rows):
    got = {(r.level, r.cell_x, r.cell_y): tuple(r)[3:] for r in df.collect()}
    expect = tree_by_hand(rows)
    assert set(got) == set(expect)
    for cell, values in expect.items():
        assert got[cell][1] == values[1] and got[cell][5] == values[5] and got[cell] == pytest.approx(values, rel=1e-9, abs=1e-9)


SCHEMA = "mass double, x double, y double"
CASES = [[], [(2.0, 3.0, 4.0)], [(1.0, 1.0, 1.0)] * 3, [(0.0, 0.0, 0.0), (0.0, 1.0, 1.0), (0.0, 1.0, 1.0)],
         [(1.0, 0.0, 0.0), (2.0, 8.0, 8.0), (3.0, 4.0, 4.0), (1.0, 3.999999, 4.0), (1.0, 4.0, 8.0)]]


@pytest.mark.parametrize("rows", CASES)
def test_small_trees(spark, rows):
    check(quadtree.tree_cells(spark.createDataFrame(rows, SCHEMA), levels_per_round=3), rows)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = [(r.mass, r.x, r.y) for r in spark.read.parquet(f"{folder}/bodies.parquet").collect()]
    tree = quadtree.quad_tree(spark, folder)
    check(tree, rows)
    assert sum(r.n for r in tree.filter("leaf").collect()) == len(rows)


def test_summaries_without_bodies(spark, scratch):
    folder = f"{scratch}/no-bodies"
    spark.createDataFrame([], "body_id long, mass double, x double, y double, vx double, vy double").write.parquet(f"{folder}/bodies.parquet")
    assert [r.n for r in bodies.sector_counts(spark, folder).collect()] == [0] * 64
    assert bodies.sector_centroids(spark, folder).count() == 64 and bodies.quad_summary(spark, folder).count() == 85
    assert bodies.density_raster(spark, folder).count() == bodies.escaping_bodies(spark, folder).count() == 0
