"""Which users will buy nothing in the next 30 days, to choose whom a win-back campaign
should address.

Events are reduced to one row per user and day before anything else, so that neither the
busiest account nor the number of training dates multiplies the event table.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.expressions import utc_date
from lakeops.session import fresh_location, stored
from lakeops.sources.parquet import read_table

AHEAD_DAYS = 30
TRAINING_CUTOFFS = 3
SCORE_DATE = dt.date(2024, 12, 1)
RECENT_DAYS = (30, 90)
SCORES_SCHEMA = "user_id long, p_churn double"


def user_days(events: DataFrame, before: dt.date) -> DataFrame:
    """Events and purchases per user and UTC day, for the days before ``before``."""
    known = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    days = known.groupBy("user_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases")
    )
    return days.where(F.col("day") < F.lit(before))


def churn_examples(days: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """One row per cutoff and user seen before it: what was known then, and ``label``, 1 if
    the user bought nothing in the ``AHEAD_DAYS`` days from the cutoff on."""
    dated = days.withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs)))).withColumn("age", F.datediff("cutoff", "day"))
    past, bought = F.col("age") > 0, F.col("purchases") > 0
    ahead = ~past & (F.col("age") > -AHEAD_DAYS)

    def total(column: str, within: int) -> F.Column:
        return F.log1p(F.sum(F.when(past & (F.col("age") <= within), F.col(column)).otherwise(0)))

    seen = dated.groupBy("user_id", "cutoff").agg(
        F.max(F.when(past, F.col("age"))).alias("known_days"),
        F.min(F.when(past, F.col("age"))).alias("last_event"),
        F.min(F.when(past & bought, F.col("age"))).alias("last_purchase"),
        F.sum(F.when(past, F.col("purchases"))).alias("purchases"),
        F.count_if(past & bought).alias("purchase_days"),
        *[total(c, n).alias(f"{c}_{n}d") for c in ("events", "purchases") for n in RECENT_DAYS],
        (1 - F.max((ahead & bought).cast("int"))).cast("double").alias("label"),
    )
    expected = AHEAD_DAYS * (F.col("purchase_days") + 0.5) / (F.col("known_days") + AHEAD_DAYS)
    return seen.where("known_days is not null").select(
        "user_id",
        "cutoff",
        "label",
        F.log("known_days").alias("known_days"),
        F.log("last_event").alias("last_event"),
        F.log(F.coalesce("last_purchase", 2 * F.col("known_days"))).alias("last_purchase"),
        F.log1p("purchases").alias("purchases"),
        F.log(expected).alias("expected"),
        F.exp(-expected).alias("chance_of_none"),
        *[f"{c}_{n}d" for c in ("events", "purchases") for n in RECENT_DAYS],
    )


def user_churn_scores(events: DataFrame, model_path: str, scores_path: str, score_date: dt.date = SCORE_DATE) -> DataFrame:
    """Probability of no purchase in the ``AHEAD_DAYS`` days from ``score_date`` on, for every
    user with an event before it.

    The model learns from the last ``TRAINING_CUTOFFS`` dates whose outcome was known by
    ``score_date``; no later event is read. It is saved at ``model_path`` and the scores are
    written at ``scores_path``, both new locations. Without any user to learn from there is
    no model, and every score is 0.5.
    """
    spark = events.sparkSession
    cutoffs = [score_date - dt.timedelta(days=AHEAD_DAYS * k) for k in range(TRAINING_CUTOFFS + 1)]
    examples = stored(churn_examples(user_days(events, score_date), cutoffs), "churn-examples")
    current = examples.where(F.col("cutoff") == score_date)
    known = examples.where(F.col("cutoff") < score_date)
    if known.isEmpty():
        scores = current.select("user_id", F.lit(0.5).alias("p_churn"))
    else:
        features = [c for c in examples.columns if c not in ("user_id", "cutoff", "label")]
        steps = [VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(maxIter=50, regParam=1e-3)]
        model = Pipeline(stages=steps).fit(known)
        model.write().save(model_path)
        scores = model.transform(current).select("user_id", vector_to_array("probability")[1].alias("p_churn"))
    scores.write.parquet(scores_path)
    return spark.read.schema(SCORES_SCHEMA).parquet(scores_path)


# -- run on a folder of tables ------------------------------------------------------------
def run_user_churn_scores(spark: SparkSession, base: str) -> DataFrame:
    return user_churn_scores(read_table(spark, base, "app_events"), fresh_location(spark, "churn-model"), fresh_location(spark, "churn-scores"))
