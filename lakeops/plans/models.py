"""Learning and filling jobs over the readings, built on Spark ML.

* ``rain_next_day``: logistic regression predicting whether a station has rain on
  the next day from what is known up to today.
* ``station_climate_clusters``: k-means over each station's monthly temperature
  and precipitation profile.
* ``temperature_gap_imputation``: complete daily mean-temperature series, filling a
  missing day from the station's own climatology shifted by its nearest
  neighbour's anomaly that day.

All features are built on the station-day grain (bounded per station by the time
span), so the per-station windows stay small whatever the raw row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.operators.runs import day_number
from lakeops.operators.spatial import pairs_within
from lakeops.plans.weather import keyed_readings, station_days
from lakeops.session import fresh_location
from lakeops.sources.parquet import read_table

TRAIN_END = dt.date(2019, 12, 31)
EVAL_START = dt.date(2020, 1, 1)
NEIGHBOUR_KM = 100.0

# Prior for the station's running wet-day share: as if it had seen PRIOR_DAYS days
# with a PRIOR_SHARE share of wet ones before its first reading.
PRIOR_SHARE = 0.3
PRIOR_DAYS = 10.0
REG_PARAM = 0.05

RAIN_FEATURES = (
    "station_logit", "rain_today", "reported_today", "precip_today", "wet_share_7d",
    "reported_7d", "wet_share_30d", "month_sin", "month_cos", "temp_today", "temp_range", "temp_reported",
)


def _logit(p):
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def rain_examples(readings: DataFrame) -> DataFrame:
    """Station-day examples with features from days up to d and the label of d+1.

    Every feature is a function of the station's readings dated d or earlier: today's
    values, 7- and 30-day wet shares, the season, and the station's running wet-day
    share since its first reading (smoothed towards a fixed prior).
    Columns: station, date, label (NULL when d+1 has no value), and the features.
    """
    days = station_days(
        readings,
        precip=F.max("precipitation"),
        temp=F.avg("tempAvg"),
        tmax=F.max("tempMax"),
        tmin=F.min("tempMin"),
    ).withColumn("_day", day_number("date"))
    wet = F.when(F.col("precip").isNotNull(), (F.col("precip") > 0).cast("double"))
    by_day = Window.partitionBy("station").orderBy("_day")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    last7 = by_day.rangeBetween(-6, 0)
    last30 = by_day.rangeBetween(-29, 0)
    nxt = Window.partitionBy("station").orderBy("_day").rangeBetween(1, 1)
    month = F.month("date")
    return days.select(
        "station",
        "date",
        F.when(F.max("precip").over(nxt).isNotNull(), (F.max("precip").over(nxt) > 0).cast("double")).alias("label"),
        _logit(
            (F.coalesce(F.sum(wet).over(so_far), F.lit(0.0)) + PRIOR_SHARE * PRIOR_DAYS)
            / (F.count(wet).over(so_far) + PRIOR_DAYS)
        ).alias("station_logit"),
        F.coalesce(wet, F.lit(0.0)).alias("rain_today"),
        F.col("precip").isNotNull().cast("double").alias("reported_today"),
        F.log1p(F.greatest(F.coalesce(F.col("precip"), F.lit(0)), F.lit(0)).cast("double")).alias("precip_today"),
        F.coalesce(F.avg(wet).over(last7), F.lit(0.0)).alias("wet_share_7d"),
        (F.count(wet).over(last7) / 7.0).alias("reported_7d"),
        F.coalesce(F.avg(wet).over(last30), F.lit(0.0)).alias("wet_share_30d"),
        F.sin(month * (2 * 3.141592653589793 / 12)).alias("month_sin"),
        F.cos(month * (2 * 3.141592653589793 / 12)).alias("month_cos"),
        (F.coalesce(F.col("temp"), F.lit(0.0)) / 100.0).alias("temp_today"),
        (F.coalesce(F.col("tmax") - F.col("tmin"), F.lit(0)) / 100.0).alias("temp_range"),
        F.col("temp").isNotNull().cast("double").alias("temp_reported"),
    )


def train_rain_model(examples: DataFrame) -> PipelineModel:
    train = examples.where(F.col("label").isNotNull() & (F.col("date") <= TRAIN_END))
    assembler = VectorAssembler(inputCols=list(RAIN_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=REG_PARAM)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_rain(model: PipelineModel, examples: DataFrame) -> DataFrame:
    evaluation = examples.where(F.col("label").isNotNull() & (F.col("date") >= EVAL_START))
    scored = model.transform(evaluation)
    return scored.select(
        F.col("station").alias("station_id"),
        "date",
        vector_to_array("probability")[1].alias("p_rain"),
    )


def rain_next_day(readings: DataFrame, model_path: str, scores_path: str) -> DataFrame:
    """Train on days up to 2019, save the model, score 2020 onwards and write the
    scores (both locations must be new)."""
    spark = readings.sparkSession
    examples = rain_examples(readings).checkpoint()
    train = examples.where(F.col("label").isNotNull() & (F.col("date") <= TRAIN_END))
    if train.isEmpty():
        # nothing to learn from: no model, and no scores
        spark.createDataFrame([], SCORES_SCHEMA).write.parquet(scores_path)
    else:
        model = train_rain_model(examples)
        model.write().save(model_path)
        score_rain(model, examples).write.parquet(scores_path)
    return spark.read.schema(SCORES_SCHEMA).parquet(scores_path)


SCORES_SCHEMA = "station_id string, date date, p_rain double"
CLUSTERS_SCHEMA = "station_id string, cluster int, months_reported int"


def station_climate_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their 12 monthly mean temperatures and precipitation totals
    per reported day. Missing months take the station's overall mean; features are
    standardised before k-means. Output: station_id, cluster, months_reported."""
    r = keyed_readings(readings).withColumn("_m", F.month("date"))
    monthly = r.groupBy("station", "_m").agg(F.avg("tempAvg").alias("t"), F.avg("precipitation").alias("p"))
    overall = r.groupBy("station").agg(F.avg("tempAvg").alias("t_all"), F.avg("precipitation").alias("p_all"))
    wide = monthly.groupBy("station").pivot("_m", list(range(1, 13))).agg(
        F.first("t").alias("t"), F.first("p").alias("p")
    )
    wide = wide.join(overall, on="station")
    t_cols = [f"{m}_t" for m in range(1, 13)]
    p_cols = [f"{m}_p" for m in range(1, 13)]
    filled = wide.select(
        "station",
        *[F.coalesce(F.col(c), F.col("t_all"), F.lit(0.0)).alias(c) for c in t_cols],
        *[F.coalesce(F.col(c), F.col("p_all"), F.lit(0.0)).alias(c) for c in p_cols],
        sum(F.col(c).isNotNull().cast("int") for c in t_cols).alias("months_reported"),
    )
    if filled.isEmpty():
        return readings.sparkSession.createDataFrame([], CLUSTERS_SCHEMA)
    assembler = VectorAssembler(inputCols=t_cols + p_cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(filled)
    return model.transform(filled).select(
        F.col("station").alias("station_id"), F.col("cluster").cast("int"), F.col("months_reported").cast("int")
    )


def temperature_gap_imputation(readings: DataFrame, stations: DataFrame, max_km: float = NEIGHBOUR_KM) -> DataFrame:
    """Complete daily tempAvg series per station over its reporting period.

    Observed days keep their mean tempAvg. A missing day takes the station's mean for
    that calendar month plus that day's anomaly at the nearest station within ``max_km``
    that reported on the day; failing that, the station's monthly mean; failing that,
    its overall mean. Output: station_id, date, tempAvg, source.
    """
    days = station_days(readings, temp=F.avg("tempAvg"))
    periods = days.groupBy("station").agg(F.min("date").alias("a"), F.max("date").alias("b"))
    calendar = periods.select("station", F.explode(F.sequence("a", "b")).alias("date"))
    series = calendar.join(days, on=["station", "date"], how="left").withColumn("_m", F.month("date"))
    clim = days.groupBy("station", F.month("date").alias("_m")).agg(F.avg("temp").alias("clim"))
    overall = days.groupBy("station").agg(F.avg("temp").alias("overall"))
    nb_clim = clim.select(F.col("station").alias("nb"), "_m", F.col("clim").alias("nb_clim"))
    anomalies = (
        days.select(F.col("station").alias("nb"), "date", F.month("date").alias("_m"), "temp")
        .join(nb_clim, on=["nb", "_m"])
        .select("nb", "date", (F.col("temp") - F.col("nb_clim")).alias("nb_anomaly"))
    )
    reach = pairs_within(stations, max_km).select(F.col("station_id").alias("station"), F.col("neighbour_id").alias("nb"), "distance_km")
    missing = series.where(F.col("temp").isNull()).select("station", "date")
    nearest = (
        missing.join(reach, on="station")
        .join(anomalies, on=["nb", "date"])
        .groupBy("station", "date")
        .agg(F.min_by("nb_anomaly", F.struct("distance_km", "nb")).alias("nb_anomaly"))
    )
    filled = (
        series.join(clim, on=["station", "_m"], how="left")
        .join(overall, on="station", how="left")
        .join(nearest, on=["station", "date"], how="left")
    )
    estimate = F.col("clim") + F.col("nb_anomaly")
    return filled.select(
        F.col("station").alias("station_id"),
        "date",
        F.coalesce(F.col("temp"), estimate, F.col("clim"), F.col("overall")).alias("tempAvg"),
        F.when(F.col("temp").isNotNull(), "observed")
        .when(estimate.isNotNull(), "neighbour")
        .when(F.col("clim").isNotNull(), "climatology")
        .when(F.col("overall").isNotNull(), "station_mean")
        .alias("source"),
    )


# -- run on a folder of tables ------------------------------------------------------------
def run_rain_next_day_model(spark: SparkSession, base: str) -> DataFrame:
    root = fresh_location(spark, "rain-model")
    return rain_next_day(read_table(spark, base, "readings"), f"{root}/model", f"{root}/scores")


def run_station_climate_clusters(spark: SparkSession, base: str) -> DataFrame:
    return station_climate_clusters(read_table(spark, base, "readings"))


def run_temperature_gap_imputation(spark: SparkSession, base: str) -> DataFrame:
    return temperature_gap_imputation(read_table(spark, base, "readings"), read_table(spark, base, "stations"))
