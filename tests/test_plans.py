import contextlib
import io

from lakeops.plans import events, weather


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_station_and_date_filters_reach_the_scan(spark, odd):
    plan = plan_of(weather.run_rain_days(spark, odd))
    assert "EqualTo(station_id," in plan
    assert "In(date, [2022-07-30,2022-07-31,2022-08-01,2022-08-02])" in plan
    assert "ReadSchema: struct<station_id:binary,date:date,precipitation:int>" in plan


def test_cold_limit_reaches_the_scan_and_prunes_columns(spark, odd):
    plan = plan_of(weather.run_extreme_cold(spark, odd))
    assert "LessThanOrEqual(tempAvg,-820)" in plan
    assert "ReadSchema: struct<station_id:binary,date:date,tempAvg:int>" in plan


def test_enrichment_join_has_no_python_stage(spark, odd):
    plan = plan_of(events.run_enrich_events(spark, odd))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan


def test_station_reports_aggregate_partially_before_shuffle(spark, odd):
    plan = plan_of(weather.run_rain_days_by_station(spark, odd))
    tree = plan.split("\n\n")[0]
    # partial and final aggregation on both levels (station-day, then station)
    assert tree.count("HashAggregate") == 4 and tree.count("Exchange") == 2
