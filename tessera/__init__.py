"""tessera: batch and streaming table jobs on Spark SQL.

The library is a set of DataFrame jobs grouped by domain:

* ``plans.ranking``     term ranking and inverted indexes over an article dump
* ``plans.threads``     question/answer postings, scores and samples
* ``plans.clusters``    integer k-means over posting vectors and its report
* ``plans.survey``      time-use survey cohorts
* ``plans.climate``     station readings, interpolated grids, normals, maps
* ``plans.feeds``       message feeds: loading, dedup, upserts, trending
* ``plans.codes``       per-feed symbol statistics and prefix codes
* ``plans.vocabulary``  word lists, letter signatures and anagram joins
* ``plans.images``      pixel tables: channels, blur, seeds, colour k-means
* ``plans.bodies``      spatial summaries of point masses
* ``plans.terrain``     block-puzzle maps as graphs, reachability, solutions
* ``plans.sheets``      dependent formula evaluation
* ``streaming.updates`` cell-update streams: ingest, latest values, changes

Every job takes a SparkSession and the folder holding the input Parquet
tables, and returns a DataFrame.
"""

__all__ = ["session"]
