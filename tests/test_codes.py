import heapq

from pyspark.sql import functions as F

from tessera.plans import codes

from .oracle import assert_same_rows


def _optimal_cost(weights):
    heap = list(weights)
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        cost += a + b
        heapq.heappush(heap, a + b)
    return cost


def test_hand_code():
    assert codes.huffman_codes({"a": 2, "b": 1}) == {"b": "0", "a": "1"}
    assert codes.huffman_codes({"z": 5}) == {"z": "0"}
    assert codes.huffman_codes({}) == {}


def test_symbol_counts_match_sql(spark, odd_dir):
    assert_same_rows(codes.symbol_counts(spark, odd_dir), odd_dir, codes.SYMBOL_COUNTS_SQL)


def test_code_tables_are_prefix_free_and_optimal(spark, odd_dir):
    table = codes.prefix_code_tables(spark, odd_dir).toPandas()
    for feed, g in table.groupby("feed"):
        cs = sorted(g["code"])
        assert all(not b.startswith(a) for a, b in zip(cs, cs[1:])), feed
        if len(g) > 1:
            got = int((g["weight"] * g["code"].str.len()).sum())
            assert got == _optimal_cost(list(g["weight"])), feed


def test_coded_sizes_add_up(spark, odd_dir):
    table = codes.prefix_code_tables(spark, odd_dir)
    per_feed = table.groupBy("feed").agg(F.sum(F.col("weight") * F.length("code")).alias("t"))
    sizes = codes.coded_sizes(spark, odd_dir).groupBy("feed").agg(F.sum("bits").alias("t"))
    assert sorted(per_feed.collect()) == sorted(sizes.collect())
    empty = codes.coded_sizes(spark, odd_dir).filter("symbols = 0").collect()
    assert all(r.bits_per_symbol is None and r.bits == 0 for r in empty)
