"""Time-use survey: activity families per respondent and cohort averages.

The survey is a wide table: a string respondent id, then numeric columns.
Activity columns ``tNNNNNN`` hold minutes; they are summed into three
families by name prefix and turned into hours.  Everything is one
``select`` per row followed by a 12-group aggregate, so the only shuffle
carries one partial aggregate row per cohort per task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder
from ..sources.tables import read_table, write_parquet

# Activity families by column-name prefix, checked in this order.
PRIMARY_PREFIXES = ["t01", "t03", "t11", "t1801", "t1803"]
WORK_PREFIXES = ["t05", "t1805"]
OTHER_PREFIXES = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("tucaseid", T.StringType()),
    T.StructField("working", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("primary_needs", T.DoubleType()),
    T.StructField("work", T.DoubleType()),
    T.StructField("other", T.DoubleType()),
])


def wide_schema(header: list[str]) -> T.StructType:
    """Schema from a header: the first column a string, all others doubles."""
    return T.StructType(
        [T.StructField(header[0], T.StringType(), False)]
        + [T.StructField(name, T.DoubleType(), False) for name in header[1:]]
    )


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV with a header; a non-numeric measure fails the job."""
    header = spark.read.text(path).limit(1).collect()[0][0].split(",")
    return spark.read.csv(path, schema=wide_schema(header), header=True, mode="FAILFAST")


def typed_wide(df: DataFrame) -> DataFrame:
    """Apply the header-derived schema to an already loaded wide table.
    Casts run in ANSI mode, so a value that is not a number fails the job."""
    schema = wide_schema(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def classify_columns(names: list[str], match: str = "prefix") -> tuple[list[str], list[str], list[str]]:
    """Split activity columns into (primary, work, other) families.

    ``match="prefix"`` compares name prefixes; ``"contains"`` looks for the
    family code anywhere in the name.  A column joins the first family that
    claims it; columns no family claims belong to none."""
    def hit(name: str, codes: list[str]) -> bool:
        if match == "prefix":
            return any(name.startswith(c) for c in codes)
        return any(c in name for c in codes)

    primary, work, other = [], [], []
    for name in names:
        if hit(name, PRIMARY_PREFIXES):
            primary.append(name)
        elif hit(name, WORK_PREFIXES):
            work.append(name)
        elif hit(name, OTHER_PREFIXES):
            other.append(name)
    return primary, work, other


def _balanced_sum(cols: list[Column]) -> Column:
    """Sum as a balanced tree of ``+`` so deep column lists stay shallow."""
    if not cols:
        return F.lit(0.0)
    while len(cols) > 1:
        cols = [cols[i] + cols[i + 1] if i + 1 < len(cols) else cols[i] for i in range(0, len(cols), 2)]
    return cols[0]


def hours(names: list[str]) -> Column:
    return _balanced_sum([F.col(n) for n in names]) / 60.0


def working_label(telfs: Column) -> Column:
    return F.when((telfs >= 1) & (telfs < 3), "working").otherwise("not working")


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, "male").otherwise("female")


def age_label(teage: Column) -> Column:
    return (F.when(teage.between(15, 22), "young")
            .when(teage.between(23, 55), "active")
            .otherwise("elder"))


def summarize(survey: DataFrame, match: str = "prefix") -> DataFrame:
    """Hours per family and cohort labels for respondents with telfs <= 4."""
    wide = typed_wide(survey)
    primary, work, other = classify_columns(wide.columns[1:], match)
    return wide.filter(F.col("telfs") <= 4).select(
        F.col(wide.columns[0]).alias("tucaseid"),
        working_label(F.col("telfs")).alias("working"),
        sex_label(F.col("tesex")).alias("sex"),
        age_label(F.col("teage")).alias("age"),
        hours(primary).alias("primary_needs"),
        hours(work).alias("work"),
        hours(other).alias("other"),
    )


def survey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept respondent's hours of primary needs, work and other
    activities, with working, sex and age labels."""
    return summarize(read_table(spark, tables_dir, "survey"))


MEASURES = ["primary_needs", "work", "other"]
KEYS = ["working", "sex", "age"]


def cohort_averages(summary: DataFrame) -> DataFrame:
    """Mean hours per cohort, rounded to one decimal, halves away from zero."""
    return (summary.groupBy(*KEYS)
            .agg(*[F.round(F.avg(m), 1).alias(m) for m in MEASURES])
            .orderBy(*KEYS))


def cohort_averages_sql(summary: DataFrame) -> DataFrame:
    """The same averages written as SQL over the summary."""
    return summary.sparkSession.sql(
        """SELECT working, sex, age, round(avg(primary_needs), 1) AS primary_needs,
                  round(avg(work), 1) AS work, round(avg(other), 1) AS other
           FROM {summary} GROUP BY working, sex, age ORDER BY working, sex, age""",
        summary=summary,
    )


def cohort_averages_typed(summary: DataFrame) -> DataFrame:
    """Averages over rows checked against the record schema, rounded as
    floor(mean * 10 + 0.5) / 10 (halves toward positive infinity)."""
    typed = summary.to(SUMMARY_SCHEMA)
    return (typed.groupBy(*KEYS)
            .agg(*[(F.floor(F.avg(m) * 10 + 0.5) / 10).alias(m) for m in MEASURES])
            .orderBy(*KEYS))


def cohort_time_use(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The survey job: cohort averages of daily hours, stored as a table."""
    run = run_folder(spark, "cohort_time_use", out_dir)
    table = cohort_averages(survey_summary(spark, tables_dir)).coalesce(1)
    return write_parquet(table, os.path.join(run, "cohorts")).orderBy(*KEYS)


def cohort_time_use_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cohort averages with floor(x * 10 + 0.5) / 10 rounding."""
    return cohort_averages_typed(survey_summary(spark, tables_dir))


def cohort_time_use_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort averages asked in SQL of a view over the survey summary."""
    return cohort_averages_sql(survey_summary(spark, tables_dir))


# Reference SQL (DuckDB) over the raw ``survey`` table.
_OTHER_RE = "^t(0[246789]|1[023456]|18([1-9][0-9]|0[0246789]))"
SURVEY_SUMMARY_SQL = f"""
SELECT tucaseid,
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
  list_sum(list_value(*COLUMNS('^t(01|03|11|1801|1803)'))) / 60.0 AS primary_needs,
  list_sum(list_value(*COLUMNS('^t(05|1805)'))) / 60.0 AS work,
  list_sum(list_value(*COLUMNS('{_OTHER_RE}'))) / 60.0 AS other
FROM survey WHERE telfs <= 4
"""

COHORT_TIME_USE_SQL = f"""
SELECT working, sex, age, round(avg(primary_needs), 1) AS primary_needs,
       round(avg(work), 1) AS work, round(avg(other), 1) AS other
FROM ({SURVEY_SUMMARY_SQL}) s GROUP BY working, sex, age ORDER BY working, sex, age
"""

COHORT_TIME_USE_TYPED_SQL = f"""
SELECT working, sex, age, floor(avg(primary_needs) * 10 + 0.5) / 10 AS primary_needs,
       floor(avg(work) * 10 + 0.5) / 10 AS work, floor(avg(other) * 10 + 0.5) / 10 AS other
FROM ({SURVEY_SUMMARY_SQL}) s GROUP BY working, sex, age ORDER BY working, sex, age
"""
