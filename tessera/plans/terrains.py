"""The block-rolling puzzle: terrain masks, the move graph, reachability and
shortest solutions.

A terrain is a text mask (``-`` closed, anything else open, ``S`` start,
``T`` goal).  A block covers one cell standing or two neighbouring cells
lying.  Every job here is a set of joins keyed on (terrain, cells): the
legal states come from self-joins of the open cells, the moves from
candidate positions checked against the legal states.  Searches run in groups
of terrains (``operators.graph``).  Each move has its inverse (Left/Right,
Up/Down), so the move graph is undirected.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_points
from ..operators.graph import bfs_distances, smallest_shortest_walks
from ..session import checkpoint_dir, run_folder
from ..sources.tables import read_table, write_parquet

STATE = ["r1", "c1", "r2", "c2"]
# Move names in the order used to pick among shortest solutions.
MOVES = ["Left", "Right", "Up", "Down"]


def mask_lines(mask: Column) -> Column:
    """Lines of ``mask`` split at newlines; a carriage return right before a
    newline is dropped, and an empty last line is ignored."""
    parts = F.split(mask, "\n", -1)
    n = F.size(parts)
    lines = F.transform(parts, lambda line, i: F.when(
        (i < n - 1) & line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line))
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, n - 1)).otherwise(lines)


def cells(terrains: DataFrame) -> DataFrame:
    """``grid_id, row, col, symbol, open``, one row per character of a mask."""
    rows = terrains.select("grid_id", F.posexplode(mask_lines(F.col("mask"))).alias("row", "line"))
    chars = rows.select("grid_id", "row", F.posexplode(code_points(F.col("line"))).alias("col", "symbol"))
    return chars.select("grid_id", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"),
                        "symbol", (F.col("symbol") != "-").alias("open"))


def parse_terrain_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells(read_table(spark, tables_dir, "terrains"))


def legal_states(open_cells: DataFrame) -> DataFrame:
    """``grid_id, r1, c1, r2, c2``: standing on an open cell, or lying on two
    open cells side by side (to the right) or one above the other (below)."""
    a = open_cells.select("grid_id", F.col("row").alias("r1"), F.col("col").alias("c1"))
    b = open_cells.select("grid_id", F.col("row").alias("r2"), F.col("col").alias("c2"))
    standing = a.select("grid_id", "r1", "c1", F.col("r1").alias("r2"), F.col("c1").alias("c2"))
    # Cell tables come from exploded masks, far larger than their estimates:
    # join them by sort-merge, never by broadcast.
    b = b.hint("merge")
    right = a.join(b, (a.grid_id == b.grid_id) & (b.r2 == a.r1) & (b.c2 == a.c1 + 1)).select(a.grid_id, "r1", "c1", "r2", "c2")
    below = a.join(b, (a.grid_id == b.grid_id) & (b.r2 == a.r1 + 1) & (b.c2 == a.c1)).select(a.grid_id, "r1", "c1", "r2", "c2")
    return standing.unionByName(right).unionByName(below)


def _move_targets() -> Column:
    """Array of ``struct(rank, move, r1, c1, r2, c2)``: the four positions one
    roll away from the state in columns r1, c1, r2, c2."""
    r1, c1, r2, c2 = (F.col(s) for s in STATE)
    standing = (r1 == r2) & (c1 == c2)
    lying_row = (r1 == r2) & (c1 != c2)

    def pos(rank, a, b, c, d):
        return F.struct(F.lit(rank).alias("rank"), F.lit(MOVES[rank]).alias("move"),
                        a.alias("r1"), b.alias("c1"), c.alias("r2"), d.alias("c2"))

    def pick(on_stand, on_row, on_col):
        return F.when(standing, on_stand).when(lying_row, on_row).otherwise(on_col)

    return F.array(
        pick(pos(0, r1, c1 - 2, r1, c1 - 1), pos(0, r1, c1 - 1, r1, c1 - 1), pos(0, r1, c1 - 1, r2, c2 - 1)),
        pick(pos(1, r1, c1 + 1, r1, c1 + 2), pos(1, r1, c2 + 1, r1, c2 + 1), pos(1, r1, c1 + 1, r2, c2 + 1)),
        pick(pos(2, r1 - 2, c1, r1 - 1, c1), pos(2, r1 - 1, c1, r2 - 1, c2), pos(2, r1 - 1, c1, r1 - 1, c1)),
        pick(pos(3, r1 + 1, c1, r1 + 2, c1), pos(3, r1 + 1, c1, r2 + 1, c2), pos(3, r2 + 1, c1, r2 + 1, c1)),
    )


def transitions(legal: DataFrame) -> DataFrame:
    """Legal state, move and legal result, with the move's rank."""
    cand = legal.select("grid_id", *STATE, F.explode(_move_targets()).alias("m")).select(
        "grid_id", *[F.col(s).alias(f"from_{s}") for s in STATE], F.col("m.move").alias("move"),
        F.col("m.rank").alias("rank"), *[F.col(f"m.{s}").alias(f"to_{s}") for s in STATE])
    targets = legal.select("grid_id", *[F.col(s).alias(f"to_{s}") for s in STATE]).hint("merge")
    return cand.join(targets, ["grid_id", *[f"to_{s}" for s in STATE]], "left_semi")


def move_graph(terrains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cell table, parsed once and stored, and the transition table of
    ``terrains``."""
    checkpoint_dir(terrains.sparkSession)
    c = cells(terrains).checkpoint(eager=True)
    legal = legal_states(c.filter("open")).checkpoint(eager=True)
    return c, transitions(legal)


def first_symbol(c: DataFrame, symbol: str) -> DataFrame:
    """``grid_id, r1, c1, r2, c2``: standing on the first ``symbol`` in
    row-major order, per terrain that has one."""
    first = c.filter(F.col("symbol") == symbol).groupBy("grid_id").agg(F.min(F.struct("row", "col")).alias("p"))
    return first.select("grid_id", F.col("p.row").alias("r1"), F.col("p.col").alias("c1"),
                        F.col("p.row").alias("r2"), F.col("p.col").alias("c2"))


def block_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, moves = move_graph(read_table(spark, tables_dir, "terrains"))
    return moves.select("grid_id", *[f"from_{s}" for s in STATE], "move", *[f"to_{s}" for s in STATE])


def stored_moves(moves: DataFrame) -> DataFrame:
    """``moves`` as Parquet under the checkpoint folder, for searches that read them more than once."""
    return write_parquet(moves, f"{checkpoint_dir(moves.sparkSession).rstrip('/')}/moves-{uuid.uuid4().hex}")


def reachable_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state reachable from the start and its fewest moves."""
    c, moves = move_graph(read_table(spark, tables_dir, "terrains"))
    return bfs_distances(stored_moves(moves), first_symbol(c, "S"), "grid_id", STATE)


def solutions(terrains: DataFrame) -> DataFrame:
    """``grid_id, solved, n_moves, moves`` for every terrain."""
    c, moves = move_graph(terrains)
    moves = stored_moves(moves)
    starts, goals = first_symbol(c, "S"), first_symbol(c, "T")
    # Distances to the goal: a search from the goal, the graph being undirected.
    to_goal = bfs_distances(moves, goals, "grid_id", STATE)
    walks = smallest_shortest_walks(moves, starts, to_goal, "grid_id", STATE, "move", "rank")
    out = terrains.select("grid_id").join(walks, "grid_id", "left")
    return out.select(
        "grid_id", F.col("path").isNotNull().alias("solved"), F.size("path").cast("int").alias("n_moves"),
        F.array_join("path", ",").alias("moves"),
    ).withColumn("n_moves", F.when(F.col("solved"), F.col("n_moves")))


def terrain_solutions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shortest smallest solutions, stored as the solution table."""
    run = run_folder(spark, "terrain_solutions", out_dir)
    return write_parquet(solutions(read_table(spark, tables_dir, "terrains")), os.path.join(run, "solutions"))


# Reference SQL (DuckDB) over the raw ``terrains`` table.
_LINES_SQL = """
WITH s AS (SELECT grid_id, string_split(mask, chr(10)) AS parts FROM terrains),
l AS (SELECT grid_id, list_transform(parts, lambda x, i: CASE WHEN i < len(parts) AND suffix(x, chr(13))
                                                       THEN x[1:length(x) - 1] ELSE x END) AS ls FROM s),
m AS (SELECT grid_id, CASE WHEN ls[len(ls)] = '' THEN ls[1:len(ls) - 1] ELSE ls END AS ls FROM l),
r AS (SELECT grid_id, CAST(generate_subscripts(ls, 1) - 1 AS INTEGER) AS row, unnest(ls) AS line FROM m)
"""
PARSE_TERRAIN_MASKS_SQL = _LINES_SQL + """
, ch AS (SELECT grid_id, row, string_split(line, '') AS cs FROM r WHERE length(line) > 0)
SELECT grid_id, row, CAST(generate_subscripts(cs, 1) - 1 AS INTEGER) AS col, unnest(cs) AS symbol
     , unnest(cs) <> '-' AS open FROM ch
"""
BLOCK_TRANSITIONS_SQL = f"""
WITH c AS ({PARSE_TERRAIN_MASKS_SQL}),
o AS (SELECT grid_id, row, col FROM c WHERE open),
st AS (SELECT grid_id, row AS r1, col AS c1, row AS r2, col AS c2 FROM o
       UNION ALL SELECT a.grid_id, a.row, a.col, b.row, b.col FROM o a JOIN o b ON a.grid_id = b.grid_id AND b.row = a.row AND b.col = a.col + 1
       UNION ALL SELECT a.grid_id, a.row, a.col, b.row, b.col FROM o a JOIN o b ON a.grid_id = b.grid_id AND b.row = a.row + 1 AND b.col = a.col),
mv AS (
  SELECT grid_id, r1 AS from_r1, c1 AS from_c1, r2 AS from_r2, c2 AS from_c2, m.*
  FROM st, LATERAL (SELECT * FROM (VALUES
    ('Left',  CASE WHEN r1 = r2 AND c1 = c2 THEN r1 WHEN r1 = r2 THEN r1 ELSE r1 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 - 2 WHEN r1 = r2 THEN c1 - 1 ELSE c1 - 1 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN r1 WHEN r1 = r2 THEN r1 ELSE r2 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 - 1 WHEN r1 = r2 THEN c1 - 1 ELSE c2 - 1 END),
    ('Right', r1,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 + 1 WHEN r1 = r2 THEN c2 + 1 ELSE c1 + 1 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN r1 WHEN r1 = r2 THEN r1 ELSE r2 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 + 2 WHEN r1 = r2 THEN c2 + 1 ELSE c2 + 1 END),
    ('Up',    CASE WHEN r1 = r2 AND c1 = c2 THEN r1 - 2 ELSE r1 - 1 END, c1,
              CASE WHEN r1 = r2 AND c1 = c2 THEN r1 - 1 WHEN r1 = r2 THEN r2 - 1 ELSE r1 - 1 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 WHEN r1 = r2 THEN c2 ELSE c1 END),
    ('Down',  CASE WHEN r1 = r2 AND c1 = c2 THEN r1 + 1 WHEN r1 = r2 THEN r1 + 1 ELSE r2 + 1 END, c1,
              CASE WHEN r1 = r2 AND c1 = c2 THEN r1 + 2 WHEN r1 = r2 THEN r2 + 1 ELSE r2 + 1 END,
              CASE WHEN r1 = r2 AND c1 = c2 THEN c1 WHEN r1 = r2 THEN c2 ELSE c1 END)
  ) v(move, to_r1, to_c1, to_r2, to_c2)) m
)
SELECT mv.grid_id, from_r1, from_c1, from_r2, from_c2, move,
       CAST(to_r1 AS INTEGER) AS to_r1, CAST(to_c1 AS INTEGER) AS to_c1, CAST(to_r2 AS INTEGER) AS to_r2, CAST(to_c2 AS INTEGER) AS to_c2
FROM mv JOIN st ON st.grid_id = mv.grid_id AND st.r1 = mv.to_r1 AND st.c1 = mv.to_c1 AND st.r2 = mv.to_r2 AND st.c2 = mv.to_c2
"""
