"""Station inventory jobs: spatial neighbours and networks, inventory cross-checks
and attaching inventory attributes to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.expressions import station_text
from lakeops.operators.joins import broadcast_if_small, lookup_join
from lakeops.operators.spatial import connected_components, links_within, nearest_neighbours, pairs_within
from lakeops.session import stored
from lakeops.sources.parquet import read_table

NEIGHBOUR_KM = 100.0


def station_nearest_neighbour(stations: DataFrame) -> DataFrame:
    return nearest_neighbours(stations, "station_id", "latitude", "longitude")


def station_neighbour_components(stations: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Networks of stations linked through chains of neighbours within ``max_km``."""
    edges = links_within(stations, max_km, "station_id", "latitude", "longitude")
    labels = connected_components(stations.select("station_id"), edges, "station_id")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="component_id").select("station_id", "component_id", "size")


def station_inventory_mismatch(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations reporting without an inventory entry, and inventory stations without
    readings. Readings are reduced to one row per station text before either anti join."""
    reporting = (
        readings.where(F.col("station_id").isNotNull())
        .groupBy(station_text("station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    inventory = stations.select("station_id")
    unknown = reporting.join(inventory, on="station_id", how="left_anti").select(
        "station_id", F.lit("not_in_inventory").alias("issue"), "rows"
    )
    silent = inventory.join(reporting, on="station_id", how="left_anti").select(
        "station_id", F.lit("no_readings").alias("issue"), F.lit(0).cast("long").alias("rows")
    )
    return unknown.unionByName(silent)


def enrich_readings_with_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    facts = readings.select(
        station_text("station_id").alias("station_id"), "date", "tempAvg", "precipitation"
    )
    dim = stations.select(
        "station_id",
        "country_code",
        F.col("name").alias("inventory_name"),
        F.col("elevation").alias("inventory_elevation"),
    )
    return lookup_join(facts, dim, "station_id")


def readings_neighbour_check(readings: DataFrame, stations: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each station-day's mean temperature against the median of the stations within
    ``max_km`` on that day, so that faulty sensors stand out.

    A station-day counts with its latest delivery. Only stations of the inventory take
    part. Readings are dealt out by day once; the list of neighbours comes to them, so the
    values that a station receives from its neighbours meet without being shuffled.
    """
    known = stations.select("station_id").distinct()
    near = pairs_within(stations, max_km).select("station_id", "neighbour_id")
    itself = known.select("station_id", F.col("station_id").alias("neighbour_id"))
    receivers = broadcast_if_small(stored(near.unionByName(itself), "neighbours"))
    usable = readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull() & F.col("tempAvg").isNotNull())
    usable = usable.select(station_text().alias("station_id"), "date", "tempAvg", "loaded_at").join(broadcast_if_small(known), "station_id", "left_semi")
    latest = usable.repartition("date").groupBy("station_id", "date").agg(F.max(F.struct("loaded_at", "tempAvg"))["tempAvg"].alias("value"))
    own = F.col("station_id") == F.col("neighbour_id")
    sent = latest.join(receivers, "station_id").select(
        F.col("neighbour_id").alias("station_id"), "date", F.when(own, F.col("value")).alias("temp_avg"), F.when(~own, F.col("value")).alias("near")
    )
    met = sent.groupBy("station_id", "date").agg(
        F.max("temp_avg").alias("temp_avg"), F.count("near").alias("neighbours"), F.percentile("near", 0.5).alias("neighbour_median")
    )
    return met.where(F.col("temp_avg").isNotNull()).withColumn("difference", F.col("temp_avg") - F.col("neighbour_median"))


def run_station_nearest_neighbour(spark: SparkSession, base: str) -> DataFrame:
    return station_nearest_neighbour(read_table(spark, base, "stations"))


def run_station_neighbour_components(spark: SparkSession, base: str) -> DataFrame:
    return station_neighbour_components(read_table(spark, base, "stations"))


def run_station_inventory_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return station_inventory_mismatch(read_table(spark, base, "readings"), read_table(spark, base, "stations"))


def run_enrich_readings_with_stations(spark: SparkSession, base: str) -> DataFrame:
    return enrich_readings_with_stations(read_table(spark, base, "readings"), read_table(spark, base, "stations"))


def run_readings_neighbour_check(spark: SparkSession, base: str) -> DataFrame:
    return readings_neighbour_check(read_table(spark, base, "readings"), read_table(spark, base, "stations"))
