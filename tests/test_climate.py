import datetime as dt
import math
import random

import pytest

from lakeops.plans import climate, climate_sql
from tests.oracle import assert_same, duck, sf_dir_path

RAIN_SCHEMA = "station_id binary, date date, precipitation int, loaded_at timestamp"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_breaks_match_check_sql(spark, folder):
    base = sf_dir_path(folder)
    assert_same(climate.run_station_breaks(spark, base), duck(base), climate_sql.STATION_BREAKS_SQL)


def test_a_moved_station_breaks_at_its_move(spark):
    # made-up series of three near stations; M reads 2.5 degrees more from June 2003 on
    rnd = random.Random(3)
    months = [dt.date(2000 + m // 12, m % 12 + 1, 5) for m in range(72)]
    rows = [(bytearray(s.encode()), d, rnd.randint(95, 105) + (25 if s == "M" and d >= dt.date(2003, 6, 1) else 0)) for s in "MNO" for d in months]
    readings = spark.createDataFrame(rows, "station_id binary, date date, tempAvg int")
    stations = spark.createDataFrame([("M", 10.0, 10.0), ("N", 10.5, 10.0), ("O", 10.0, 10.5), ("far", -40.0, 10.0)], "station_id string, latitude double, longitude double")
    found = {r["station_id"]: r for r in climate.station_breaks(readings, stations).collect()}
    assert found["M"]["break_month"] == dt.date(2003, 6, 1) and found["M"]["shift"] > 15
    assert tuple(found["far"])[1:] == (0, None, None, None)


def likelihood(maxima, location, scale):
    z = [(x - location) / scale for x in maxima]
    return -len(z) * math.log(scale) - sum(z) - sum(math.exp(-v) for v in z)


def test_return_levels_have_the_greatest_likelihood(spark):
    # made-up rain: one wettest day a year, negative, missing and replaced values, a short year
    maxima = {"A": [310, 420, 275, 510, 388, 1200, 299], "B": [50, 50, 50], "C": [100, 101], "D": []}
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = []
    for station, tops in maxima.items():
        for year, top in enumerate(tops, 1990):
            for day in range(300):
                date = dt.date(year, 1, 1) + dt.timedelta(day)
                rows.append((bytearray(station.encode()), date, top if day == 7 else day % 3, late))
            rows.append((bytearray(station.encode()), dt.date(year, 1, 9), 9999, early))
            rows.append((bytearray(station.encode()), dt.date(year, 12, 30), -5, late))
    rows += [(bytearray(b"A"), dt.date(1980, 1, 1) + dt.timedelta(d), 7777, late) for d in range(299)]
    rows += [(bytearray(b"A"), dt.date(1980, 12, 1), None, late), (bytearray(b"D"), dt.date(1990, 1, 1), 5, late), (None, dt.date(1990, 1, 1), 5, late), (bytearray(b"A"), None, 5, late)]
    readings = spark.createDataFrame(rows, RAIN_SCHEMA)
    found = {r["station_id"]: r for r in climate.rainfall_return_levels(readings.union(readings)).collect()}
    assert {s: r["years"] for s, r in found.items()} == {s: len(m) for s, m in maxima.items()}
    assert tuple(found["B"])[2:] == tuple(found["D"])[2:] == (None,) * 5
    for station in "AC":
        m, b = found[station]["location"], found[station]["scale"]
        best = likelihood(maxima[station], m, b)
        for step in (1e-4, 1e-2, 0.3):
            assert all(likelihood(maxima[station], m + dm * b, b * s) < best for dm, s in ((step, 1), (-step, 1), (0, 1 + step), (0, 1 - step)))
        for n in (10, 50, 100):
            assert 1 - math.exp(-math.exp(-(found[station][f"level_{n}"] - m) / b)) == pytest.approx(1 / n)
