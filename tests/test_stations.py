import datetime as dt

import pytest

from lakeops.plans import stations, stations_sql
from tests.oracle import assert_same, duck, sf_dir_path

CASES = [
    ("run_station_nearest_neighbour", "STATION_NEAREST_NEIGHBOUR_SQL"),
    ("run_station_neighbour_components", "STATION_NEIGHBOUR_COMPONENTS_SQL"),
    ("run_readings_neighbour_check", "READINGS_NEIGHBOUR_CHECK_SQL"),
    ("run_station_inventory_mismatch", "STATION_INVENTORY_MISMATCH_SQL"),
    ("run_enrich_readings_with_stations", "ENRICH_READINGS_WITH_STATIONS_SQL"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_check_sql(spark, fn, sql, folder):
    base = sf_dir_path(folder)
    df = getattr(stations, fn)(spark, base)
    assert_same(df, duck(base), getattr(stations_sql, sql))


def test_neighbour_values_are_not_shuffled(spark):
    # invented stations next to each other, with one reading each
    places = spark.createDataFrame([(f"S{i}", 10.0 + i / 100, 10.0) for i in range(5)], "station_id string, latitude double, longitude double")
    readings = spark.createDataFrame(
        [(f"S{i}".encode(), dt.date(2020, 1, 1), 1000 + i, dt.datetime(2020, 1, 2)) for i in range(5)],
        "station_id binary, date date, tempAvg int, loaded_at timestamp")
    found = stations.readings_neighbour_check(readings, places)
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_date = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning" in line and "date#" in line]
    assert len(by_date) == 1 and by_date[0].startswith("date#")
    assert {(r["station_id"], r["neighbours"], r["neighbour_median"]) for r in found.collect()} == {
        ("S0", 4, 1002.5), ("S1", 4, 1002.5), ("S2", 4, 1002.0), ("S3", 4, 1001.5), ("S4", 4, 1001.5)}


def test_neighbours_on_made_up_points(spark):
    # invented points: two at the same place, one far away, one alone near a pole
    pts = spark.createDataFrame(
        [("A", 10.0, 10.0), ("B", 10.0, 10.0), ("C", 10.5, 10.0), ("D", -89.9, 0.0), ("E", -89.9, 179.0)],
        "station_id string, latitude double, longitude double")
    got = {r[0]: (r[1], round(r[2], 3)) for r in stations.station_nearest_neighbour(pts).collect()}
    assert got["A"] == ("B", 0.0) and got["B"] == ("A", 0.0)
    assert got["C"][0] == "A" and got["D"][0] == "E"
    comps = {r[0]: (r[1], r[2]) for r in stations.station_neighbour_components(pts).collect()}
    assert comps["C"] == ("A", 3) and comps["E"] == ("D", 2)


def test_components_of_a_long_chain(spark):
    from lakeops.operators.spatial import connected_components
    # made-up chain 0-1-2-...-199 plus an isolated vertex and a separate pair
    n = 200
    ids = [f"S{i:04d}" for i in range(n)] + ["T0000", "U0000", "U0001"]
    vertices = spark.createDataFrame([(i,) for i in ids], "station_id string")
    edges = spark.createDataFrame(
        [(f"S{i + 1:04d}", f"S{i:04d}") for i in range(n - 1)] + [("U0001", "U0000")], "src string, dst string")
    got = {r[0]: r[1] for r in connected_components(vertices, edges).collect()}
    assert all(got[f"S{i:04d}"] == "S0000" for i in range(n))
    assert got["T0000"] == "T0000" and got["U0001"] == "U0000"


def test_nearest_neighbour_in_a_dense_cluster(spark):
    import math
    import random
    # made-up stations: a dense cluster of 300 within a few km plus a few far away
    rnd = random.Random(5)
    pts = [(f"C{i:04d}", 45.0 + rnd.uniform(-0.02, 0.02), 7.0 + rnd.uniform(-0.02, 0.02)) for i in range(300)]
    pts += [(f"F{i}", -30.0 + 10 * i, 100.0) for i in range(4)]
    df = spark.createDataFrame(pts, "station_id string, latitude double, longitude double")
    got = {r[0]: (r[1], r[2]) for r in stations.station_nearest_neighbour(df).collect()}

    def hav(a, b):
        la1, lo1, la2, lo2 = map(math.radians, (a[1], a[2], b[1], b[2]))
        h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for p in pts:
        best = min((hav(p, q), q[0]) for q in pts if q[0] != p[0])
        assert got[p[0]][0] == best[1] and abs(got[p[0]][1] - best[0]) < 1e-9
