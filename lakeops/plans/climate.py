"""Long-term climate statistics of stations: rainfall return levels and breaks in their
temperature series."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.expressions import station_text
from lakeops.operators.spatial import pairs_within
from lakeops.sources.parquet import read_table

RETURN_YEARS = (10, 50, 100)
FULL_YEAR_DAYS = 300
SCALE_STEPS = 64
BREAK_NEIGHBOUR_KM = 500.0
BREAK_MONTHS = 24
SAME_TENTHS = 1e-9


def _gumbel_scale(maxima: Column) -> Column:
    """The scale b > 0 of greatest likelihood for an array of at least two different values.

    It solves b + weighted mean = plain mean, where a value x weighs exp(-x / b). The left
    side grows with b and exceeds the right one at b = mean - minimum, so halving that
    interval always finds it.
    """
    least = F.array_min(maxima)
    excess = F.transform(maxima, lambda x: x - least)
    mean = F.aggregate(excess, F.lit(0.0), lambda total, x: total + x) / F.size(maxima)

    def too_small(b: Column) -> Column:
        weight = F.aggregate(excess, F.lit(0.0), lambda total, x: total + F.exp(-x / b))
        weighted = F.aggregate(excess, F.lit(0.0), lambda total, x: total + x * F.exp(-x / b))
        return b + weighted / weight < mean

    def halve(step: Column) -> Column:
        return F.when(too_small(step["middle"]), _interval(step["middle"], step["high"])).otherwise(_interval(step["low"], step["middle"]))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SCALE_STEPS)), _interval(F.lit(0.0), mean), lambda step, _: halve(step))["middle"]


def _interval(low: Column, high: Column) -> Column:
    return F.struct(low.alias("low"), ((low + high) / 2).alias("middle"), high.alias("high"))


def rainfall_return_levels(readings: DataFrame, years: Sequence[int] = RETURN_YEARS) -> DataFrame:
    """The daily rainfall each station exceeds once in so many ``years`` on average, from a
    Gumbel distribution fitted to its yearly maxima.

    A station-day counts with its latest delivery, a year with values on at least
    ``FULL_YEAR_DAYS`` days. Stations with fewer than two different maxima get no levels.
    Only yearly maxima are gathered per station, a few hundred numbers at most.
    """
    dated = readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    latest = F.max(F.struct("loaded_at", "precipitation"))["precipitation"]
    days = dated.groupBy(station_text().alias("station_id"), "date").agg(latest.alias("rain"))
    rain = F.when(F.col("rain") >= 0, F.col("rain").cast("double"))
    yearly = days.groupBy("station_id", F.year("date").alias("year")).agg(F.count(rain).alias("days"), F.max(rain).alias("most"))
    full = F.when(F.col("days") >= FULL_YEAR_DAYS, F.col("most"))
    maxima = yearly.groupBy("station_id").agg(F.array_sort(F.collect_list(full)).alias("maxima"))
    fits = F.array_min("maxima") < F.array_max("maxima")
    scaled = maxima.withColumn("scale", F.when(fits, _gumbel_scale(F.col("maxima"))))
    least = F.array_min("maxima")
    weight = F.aggregate("maxima", F.lit(0.0), lambda total, x: total + F.exp((least - x) / F.col("scale"))) / F.size("maxima")
    placed = scaled.withColumn("location", least - F.col("scale") * F.log(weight))
    levels = [(F.col("location") - F.col("scale") * math.log(-math.log1p(-1 / n))).alias(f"level_{n}") for n in years]
    return placed.select("station_id", F.size("maxima").cast("long").alias("years"), "location", "scale", *levels)


def station_breaks(readings: DataFrame, stations: DataFrame, max_km: float = BREAK_NEIGHBOUR_KM) -> DataFrame:
    """When each station's monthly temperatures most likely shifted against those of the
    stations within ``max_km``, as after a move or a new sensor (standard normal
    homogeneity test).

    Readings are reduced to monthly anomalies before these meet the neighbours'. Stations
    with under ``BREAK_MONTHS`` months to compare, or without any difference between them,
    have no break.
    """
    usable = readings.where(F.col("date").isNotNull() & F.col("tempAvg").isNotNull()).select(station_text().alias("station_id"), "date", "tempAvg")
    monthly = usable.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(F.avg("tempAvg").alias("mean"))
    monthly = monthly.join(stations.select("station_id").distinct(), on="station_id", how="left_semi")
    usual = F.avg("mean").over(Window.partitionBy("station_id", F.month("month")))
    anomalies = monthly.select("station_id", "month", (F.col("mean") - usual).alias("anomaly"))

    pairs = pairs_within(stations, max_km).select("station_id", "neighbour_id")
    sent = anomalies.join(pairs, on="station_id").groupBy(F.col("neighbour_id").alias("station_id"), "month").agg(F.avg("anomaly").alias("near"))
    series = anomalies.join(sent, on=["station_id", "month"]).select("station_id", "month", (F.col("anomaly") - F.col("near")).alias("x"))

    whole = Window.partitionBy("station_id")
    ordered = whole.orderBy("month")
    before = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = series.select(
        "station_id",
        F.count("x").over(whole).alias("months"),
        F.avg("x").over(whole).alias("mean"),
        F.stddev_pop("x").over(whole).alias("deviation"),
        (F.max("x").over(whole) - F.min("x").over(whole)).alias("spread"),
        F.count("x").over(before).alias("k"),
        F.avg("x").over(before).alias("first"),
        F.lead("month").over(ordered).alias("break_month"),
        (F.sum("x").over(whole) - F.sum("x").over(before)).alias("rest"),
    ).withColumn("second", F.when(F.col("months") > F.col("k"), F.col("rest") / (F.col("months") - F.col("k"))))
    squares = F.col("k") * F.pow(F.col("first") - F.col("mean"), 2) + (F.col("months") - F.col("k")) * F.pow(F.col("second") - F.col("mean"), 2)
    tested = (F.col("months") >= BREAK_MONTHS) & (F.col("spread") > SAME_TENTHS)
    statistic = F.when(tested, squares / F.pow("deviation", 2))
    found = cuts.withColumn("statistic", statistic).withColumn("shift", F.col("second") - F.col("first"))
    best = found.groupBy("station_id").agg(
        F.max("months").alias("months"), F.max_by(F.struct("statistic", "break_month", "shift"), "statistic").alias("best")
    )
    return stations.select("station_id").join(best, on="station_id", how="left").select(
        "station_id", F.coalesce("months", F.lit(0)).alias("months"), "best.statistic", "best.break_month", "best.shift"
    )


# -- run on a folder of tables ------------------------------------------------------------
def run_rainfall_return_levels(spark: SparkSession, base: str) -> DataFrame:
    return rainfall_return_levels(read_table(spark, base, "readings"))


def run_station_breaks(spark: SparkSession, base: str) -> DataFrame:
    return station_breaks(read_table(spark, base, "readings"), read_table(spark, base, "stations"))
