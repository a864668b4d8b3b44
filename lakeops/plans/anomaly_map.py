"""An even monthly world map of temperature anomalies from scattered stations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.expressions import EARTH_RADIUS_KM, haversine_km, station_text
from lakeops.session import stored
from lakeops.sources.parquet import read_table

REACH_KM = 1200.0
CELL_DEGREES = 2


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """(station_id, month, anomaly): each station's monthly mean temperature less the average
    of its means for the same calendar month in all years."""
    usable = readings.where(F.col("date").isNotNull() & F.col("tempAvg").isNotNull())
    monthly = usable.groupBy(station_text().alias("station_id"), F.trunc("date", "month").alias("month")).agg(F.avg("tempAvg").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("station_id", F.month("month")))
    return monthly.select("station_id", "month", (F.col("mean") - usual).alias("anomaly"))


def cells_in_reach(stations: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """(station_id, latitude, longitude, weight): the centres of the map's cells less than
    ``reach_km`` from each station; the weight falls from 1 at the station to 0 there.

    Only cells of the latitudes in reach are tried, so the work is in proportion to the
    number of stations.
    """

    def centres(limit: int) -> F.Column:
        return F.sequence(F.lit(CELL_DEGREES // 2 - limit), F.lit(limit - CELL_DEGREES // 2), F.lit(CELL_DEGREES))

    degrees = math.degrees(reach_km / EARTH_RADIUS_KM) + 1e-6
    near = F.filter(centres(90), lambda latitude: F.abs(latitude - F.col("at_latitude")) <= degrees)
    places = stations.select("station_id", F.col("latitude").alias("at_latitude"), F.col("longitude").alias("at_longitude")).distinct()
    cells = places.withColumn("latitude", F.explode(near)).withColumn("longitude", F.explode(centres(180)))
    km = haversine_km(*map(F.col, ("at_latitude", "at_longitude", "latitude", "longitude")))
    weighted = cells.select("station_id", "latitude", "longitude", (1 - km / reach_km).alias("weight"))
    return weighted.where("weight > 0")


def monthly_anomaly_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per month and cell in reach of a station: the number of stations and the weighted mean
    of their anomalies, in tenths of a degree.

    Readings are reduced to monthly anomalies before they meet the cells, and sums are
    combined within each task before they are shuffled.
    """
    spread = monthly_anomalies(readings).join(cells_in_reach(stations), on="station_id")
    return spread.groupBy("month", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("stations"), (F.sum(F.col("weight") * F.col("anomaly")) / F.sum("weight")).alias("anomaly")
    )


# -- run on a folder of tables ------------------------------------------------------------
def run_monthly_anomaly_map(spark: SparkSession, base: str) -> DataFrame:
    """The map, written as a table."""
    return stored(monthly_anomaly_map(read_table(spark, base, "readings"), read_table(spark, base, "stations")), "anomaly-map")
