import datetime as dt
import os

from pyspark.sql import functions as F

from lakeops.plans import models
from tests.oracle import sf_dir_path


def _log_loss(p, y):
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def test_rain_model_beats_station_share_baseline(spark):
    base = sf_dir_path("sf0.01")
    readings = spark.read.parquet(f"{base}/readings.parquet")
    scores = models.run_rain_next_day_model(spark, base)
    ex = models.rain_examples(readings).where(F.col("label").isNotNull())
    train = ex.where(F.col("date") <= models.TRAIN_END)
    overall = train.agg(F.avg("label")).first()[0]
    share = train.groupBy("station").agg(F.avg("label").alias("share"))
    ev = ex.where(F.col("date") >= models.EVAL_START).join(share, "station", "left").withColumn(
        "base", F.coalesce("share", F.lit(overall)))
    ev = ev.join(scores.withColumnRenamed("station_id", "station"), ["station", "date"])
    assert ev.count() == ex.where(F.col("date") >= models.EVAL_START).count()
    r = ev.agg(F.avg(_log_loss(F.col("p_rain"), F.col("label"))).alias("m"),
               F.avg(_log_loss(F.col("base"), F.col("label"))).alias("b")).first()
    assert r["m"] <= 1.01 * r["b"]


def test_climate_clusters_cover_every_station(spark, odd):
    out = models.run_station_climate_clusters(spark, odd)
    stations = spark.read.parquet(f"{odd}/readings.parquet").where("station_id is not null and date is not null") \
        .select(F.col("station_id").cast("string")).distinct().count()
    assert out.count() == stations
    assert out.where("cluster < 0 or cluster >= 4").count() == 0


def test_gap_imputation_fills_every_day_and_recovers_hidden_values(spark):
    # made-up series: two nearby stations with the same daily pattern, one day hidden
    rows = []
    for i in range(60):
        d = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        wiggle = (i % 7) * 10
        rows.append((bytearray(b"AAZ00000001"), d, 100 + wiggle))
        if i != 30:
            rows.append((bytearray(b"AAZ00000002"), d, 50 + wiggle))
    readings = spark.createDataFrame(rows, "station_id binary, date date, tempAvg int")
    stations = spark.createDataFrame(
        [("AAZ00000001", "A", "AA", 10.0, 10.0), ("AAZ00000002", "B", "AA", 10.1, 10.0)],
        "station_id string, name string, country_code string, latitude double, longitude double")
    out = models.temperature_gap_imputation(readings, stations)
    assert out.count() == 120
    hidden = out.where((F.col("station_id") == "AAZ00000002") & (F.col("date") == dt.date(2020, 1, 31))).first()
    assert hidden["source"] == "neighbour"
    assert abs(hidden["tempAvg"] - (50 + (30 % 7) * 10)) < 3


def test_gaps_ask_the_nearest_station_that_reported(spark):
    # made-up series: the nearest station never reports, the next one misses the hidden day
    def days(station, base, hidden=()):
        first = dt.date(2020, 1, 1)
        return [(bytearray(station), first + dt.timedelta(days=i), base + (i % 7) * 10) for i in range(31) if i not in hidden]

    rows = days(b"A", 100, (10, 11)) + days(b"C", 200, (10,)) + days(b"D", 300)
    readings = spark.createDataFrame(rows, "station_id binary, date date, tempAvg int")
    places = [("A", 10.0), ("B", 10.01), ("C", 10.2), ("D", 10.4)]
    stations = spark.createDataFrame([(s, "N", "AA", lat, 10.0) for s, lat in places],
                                     "station_id string, name string, country_code string, latitude double, longitude double")
    out = {r.date.day: r for r in models.temperature_gap_imputation(readings, stations).where("station_id = 'A'").collect()}
    assert out[11].source == out[12].source == "neighbour"
    assert abs(out[11].tempAvg - 130) < 3 and abs(out[12].tempAvg - 140) < 3
