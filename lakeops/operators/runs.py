"""Runs of consecutive calendar days (gaps and islands) and day-level series.

All per-station sequence work runs on the station-day grain: a station has at most
one row per calendar day, so however many raw rows a station has (repeats,
revisions, a hot station with a third of the table), a window over one station sees
at most the number of days in the reporting span. Raw rows are first reduced to
station-days by an aggregation that Spark pre-aggregates in every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 as an integer, for arithmetic on dates."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def runs(days: DataFrame, key: str, date: str, flag: Column, extra: dict | None = None) -> DataFrame:
    """Maximal runs of consecutive dates per ``key`` on which ``flag`` holds.

    ``days`` has one row per (key, date). Output: key, start_date, end_date, days,
    plus aggregates in ``extra`` (name -> aggregate column) over the run's days.
    """
    w = Window.partitionBy(key).orderBy(date)
    marked = days.where(flag).withColumn(
        "_island", day_number(date) - F.row_number().over(w)
    )
    aggs = [
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    return marked.groupBy(key, "_island").agg(*aggs).drop("_island")
