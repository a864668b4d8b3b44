import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeops.functions.expressions import attribute, entity_key, key_equals, on_dates, parse_dates, utc_date
from lakeops.operators.attributes import enrich, enrich_with_client, map_partitions
from lakeops.operators.profile import (
    count_where, dataset_profile, latest, preview, row_count, value_range,
)
from lakeops.sources.parquet import fetch_rows, from_rows

WEATHER = "station_id binary, date date, tempAvg int, precipitation int"


def weather_rows():
    # invented measurements around the rain-days and cold-correction parameters
    return [
        (bytearray(b"ASM00094998"), dt.date(2022, 7, 30), 31, 12),
        (bytearray(b"ASM00094998"), dt.date(2022, 7, 31), 28, 0),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 1), None, None),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 2), 35, 1),
        (bytearray(b"ASM00094998"), dt.date(2022, 8, 3), 30, 40),
        (bytearray(b"XXM00000001"), dt.date(2022, 7, 30), 150, 9),
        (bytearray(b"AYM00089606"), dt.date(1997, 7, 27), -825, 0),
        (bytearray(b"AYM00089606"), dt.date(1997, 7, 28), -820, 0),
        (bytearray(b"AYM00089606"), dt.date(1997, 7, 29), -819, 0),
        (None, None, -900, None),
    ]


@pytest.fixture()
def weather(spark):
    return from_rows(spark, weather_rows(), WEATHER)


def test_profile_counts_rows_and_range(weather):
    (r,) = dataset_profile(weather).collect()
    assert r["row_count"] == 10 and r["column_count"] == 4
    assert (r["min_date"], r["max_date"]) == (dt.date(1997, 7, 27), dt.date(2022, 8, 3))


def test_aggregates_on_empty_input(weather):
    empty = weather.limit(0)
    assert row_count(empty).first()[0] == 0
    assert tuple(value_range(empty, "date").first()) == (None, None)
    (r,) = dataset_profile(empty).collect()
    assert r["row_count"] == 0 and r["min_date"] is None
    assert preview(empty, 1).collect() == []


def test_rain_days_counts_rows(weather):
    from lakeops.plans.weather import rain_days
    dates = ["2022-07-30", "2022-07-31", "2022-08-01", "2022-08-02"]
    assert rain_days(weather, "ASM00094998", dates).first()[0] == 2
    doubled = weather.unionByName(weather.limit(1))
    assert rain_days(doubled, "ASM00094998", dates).first()[0] == 3
    assert rain_days(weather, "asm00094998", dates).first()[0] == 0


def test_extreme_cold_limit_is_inclusive(weather):
    from lakeops.plans.weather import extreme_cold
    assert sorted(r["tempAvg"] for r in extreme_cold(weather).collect()) == [-900, -825, -820]


def test_date_list_is_strict():
    assert parse_dates(["2022-07-30", dt.date(2022, 1, 1)]) == [dt.date(2022, 7, 30), dt.date(2022, 1, 1)]
    with pytest.raises(ValueError):
        parse_dates(["2020-1-1"])
    with pytest.raises(TypeError):
        parse_dates([dt.datetime(2020, 1, 1)])


def test_binary_key_equality_is_byte_exact(weather):
    assert weather.where(key_equals("station_id", "ASM00094998")).count() == 5
    assert weather.where(key_equals("station_id", "ASM00094998 ")).count() == 0
    assert weather.where(on_dates("date", ["2022-07-30"])).count() == 2


def test_preview_latest_and_fetch(weather):
    assert len(preview(weather, 3).collect()) == 3
    top = latest(weather, "date").collect()
    assert top[0]["date"] == dt.date(2022, 8, 3)
    with pytest.raises(ValueError):
        fetch_rows(weather, 5)
    assert len(fetch_rows(weather, 10)) == 10
    assert count_where(weather, F.col("precipitation") > 0).first()[0] == 4


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_entity_key_and_attribute(spark):
    df = spark.createDataFrame([(42, {"country": "RU"}), (None, {})], "user_id long, attrs map<string,string>")
    rows = df.select(entity_key("user:", "user_id").alias("k"), attribute("attrs", "segment").alias("s")).collect()
    assert [r["k"] for r in rows] == ["user:42", None]
    assert all(r["s"] is None for r in rows)


def dict_client_factory(data):
    """Factory of in-process store clients over a fixed mapping (made-up values),
    defined inside a function so it ships to the workers by value."""

    def make():
        class DictClient:
            def fetch(self, keys):
                return {k: data[k] for k in keys if k in data}

        return DictClient()

    return make


STORE = {"user:42": {"country": "RU", "segment": "premium"}, "user:17": {"country": "KZ", "segment": "standard"},
         "user:7": {"country": "DE"}}


def test_client_enrichment_equals_join(spark):
    events = spark.createDataFrame(
        [(1, 42, 100.0), (2, 17, 250.0), (3, 99, 5.0), (4, 7, 8.0), (5, None, 1.0), (6, 42, 2.0)],
        "event_id long, user_id long, amount double")
    store = spark.createDataFrame(list(STORE.items()), "key string, attrs map<string,string>")
    data = dict(STORE)
    key = entity_key("user:", "user_id")
    want = sorted(enrich(events, store, key, ["country", "segment"]).collect())
    for parts in (1, 3, 7):
        got = enrich_with_client(events.repartition(parts), key, ["country", "segment"], dict_client_factory(data))
        assert sorted(got.collect()) == want
    empty = enrich_with_client(events.limit(0), key, ["country", "segment"], dict_client_factory(data))
    assert empty.collect() == [] and empty.columns[-2:] == ["country", "segment"]
    misses = enrich_with_client(events, key, ["country", "segment"], dict_client_factory({}))
    assert misses.where("country is not null or segment is not null").count() == 0
    assert misses.count() == 6


def test_client_is_asked_for_every_key_once(spark, tmp_path):
    log = str(tmp_path)

    def make():
        class Client:
            def fetch(self, keys):
                import uuid

                with open(f"{log}/{uuid.uuid4().hex}", "w") as f:
                    f.write("\n".join(keys))
                return {k: {"country": k} for k in keys}

        return Client()

    events = spark.range(200).select("id", (F.col("id") % 5).alias("user_id")).repartition(7)
    got = enrich_with_client(events, entity_key("user:", "user_id"), ["country"], make).collect()
    assert len(got) == 200 and all(r["country"] == f"user:{r['user_id']}" for r in got)
    asked = [k for f in tmp_path.iterdir() for k in f.read_text().split("\n")]
    assert sorted(asked) == [f"user:{i}" for i in range(5)]


def test_map_partitions_names_output(spark):
    df = spark.range(5).withColumnRenamed("id", "x")

    def double(rows):
        for r in rows:
            yield (r["x"], r["x"] * 2)

    out = map_partitions(df, double, "x long, y long")
    assert sorted(tuple(r) for r in out.collect()) == [(i, 2 * i) for i in range(5)]
    assert map_partitions(df.limit(0), double, "x long, y long").collect() == []


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_lookup_join_keeps_every_row_and_reads_the_facts_once(spark):
    from lakeops.operators.joins import hot_keys, lookup_join
    # made-up facts: key 0 holds a third of the rows, NULL keys a tenth
    facts = spark.range(30_000).select(
        F.col("id").alias("fact_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 10 == 1, F.lit(None))
        .otherwise(F.col("id") % 997).alias("k"),
    )
    dim = spark.range(0, 997, 2).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert 0 in [r["k"] for r in hot_keys(facts, "k", share=0.05, sample_fraction=0.2).collect()]
    broadcast = lookup_join(facts, dim, "k")
    split = lookup_join(facts, dim.hint("merge"), "k")
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Range (0, 30000") == 1
    keys = split._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in next(line for line in keys.splitlines() if "Join" in line)
    assert split.count() == facts.count() == broadcast.count()
    assert sorted(split.collect()) == sorted(broadcast.collect())
    assert split.where("k = 0 and v = 0").count() == facts.where("k = 0").count() > 10_000


def test_lookup_join_split_works_for_struct_keys(spark):
    from lakeops.operators.joins import lookup_join
    facts = spark.range(3000).select(F.struct((F.col("id") % 3).alias("a"), F.lit("x").alias("b")).alias("k"), "id")
    dim = spark.range(2).select(F.struct(F.col("id").alias("a"), F.lit("x").alias("b")).alias("k"),
                                (F.col("id") * 10).alias("v"))
    out = lookup_join(facts, dim.hint("merge"), "k")
    counts = {r["v"]: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {0: 1000, 10: 1000, None: 1000}


def test_rain_range_and_heat_wave_breaks(spark):
    from lakeops.plans.weather import heat_wave_runs, rain_days_by_station
    # made-up series: hot days 1-3 and 5-8 (day 4 missing), rain on two dates, one repeated
    rows = []
    for d, tmax, p in [(1, 310, 0), (2, 300, 5), (3, 305, 5), (5, 320, 0), (6, 330, None), (7, 301, 0), (8, 299, 0)]:
        rows.append((bytearray(b"HHZ00000001"), dt.date(2020, 7, d), tmax, p))
    rows.append((bytearray(b"HHZ00000001"), dt.date(2020, 7, 3), 280, 2))
    df = spark.createDataFrame(rows, "station_id binary, date date, tempMax int, precipitation int")
    waves = sorted((r["start_date"].day, r["end_date"].day, r["days"], r["peak_temp"]) for r in heat_wave_runs(df).collect())
    assert waves == [(1, 3, 3, 310), (5, 7, 3, 330)]
    (r,) = rain_days_by_station(df, dt.date(2020, 7, 2), dt.date(2020, 7, 3)).collect()
    assert (r["rows"], r["rainy_rows"], r["rainy_dates"]) == (3, 3, 2)
