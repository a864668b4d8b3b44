import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeops.plans import churn
from tests.oracle import duck, sf_dir_path

LABELS = """
SELECT user_id, 1 - max((event_type = 'purchase' AND event_time >= TIMESTAMPTZ '{0} 00:00:00+00'
  AND event_time < TIMESTAMPTZ '{0} 00:00:00+00' + INTERVAL 30 DAY)::INT) AS label
FROM (SELECT user_id, event_time, coalesce(event_type, '') AS event_type FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY 1 HAVING min(event_time) < TIMESTAMPTZ '{0} 00:00:00+00'
"""


def _loss(p, label):
    p = min(max(p, 1e-6), 1 - 1e-6)
    return -math.log(p if label else 1 - p)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scores_beat_the_overall_share(spark, folder):
    base = sf_dir_path(folder)
    scores = {r.user_id: r.p_churn for r in churn.run_user_churn_scores(spark, base).collect()}
    truth = dict(duck(base).execute(LABELS.format("2024-12-01")).fetchall())
    before = [label for _, label in duck(base).execute(LABELS.format("2024-11-01")).fetchall()]
    assert scores.keys() == truth.keys() and len(scores) > 1000
    share = sum(before) / len(before)
    found, plain = (sum(_loss(p(u), y) for u, y in truth.items()) for p in (scores.get, lambda _: share))
    assert found <= 0.95 * plain


def test_labels_match_check_sql(spark):
    base, cutoff = sf_dir_path("odd"), dt.date(2024, 11, 1)
    days = churn.user_days(spark.read.parquet(f"{base}/app_events.parquet"), dt.date(2024, 12, 1))
    found = {r.user_id: r.label for r in churn.churn_examples(days, [cutoff]).collect()}
    assert found == dict(duck(base).execute(LABELS.format(cutoff)).fetchall())


def test_nobody_to_learn_from(spark, tmp_path):
    events = spark.createDataFrame(
        [(1, "view", dt.datetime(2024, 11, 20)), (None, "view", dt.datetime(2024, 1, 1)), (2, None, None)],
        "user_id long, event_type string, event_time timestamp",
    )
    scores = churn.user_churn_scores(events, f"{tmp_path}/model", f"{tmp_path}/scores")
    assert [tuple(r) for r in scores.collect()] == [(1, 0.5)]
    none = churn.user_churn_scores(events.where(F.lit(False)), f"{tmp_path}/model2", f"{tmp_path}/scores2")
    assert none.collect() == []
