import math

import pytest

from lakeops.plans import anomaly_map, anomaly_map_sql
from tests.oracle import duck, sf_dir_path


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_map_matches_check_sql(spark, folder):
    base = sf_dir_path(folder)
    rows = anomaly_map.run_monthly_anomaly_map(spark, base).collect()
    expected = {r[:4]: r[4] for r in duck(base).execute(anomaly_map_sql.MONTHLY_ANOMALY_MAP_SQL).fetchall()}
    found = {tuple(r)[:4]: r.anomaly for r in rows}
    assert len(rows) == len(expected) and found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in expected)


def test_cells_reach_over_the_pole_and_the_date_line(spark):
    stations = spark.createDataFrame(
        [("pole", 89.5, 10.0), ("line", 1.0, 179.9), ("nowhere", None, 5.0)], "station_id string, latitude double, longitude double"
    )
    cells = {(r.station_id, r.latitude, r.longitude) for r in anomaly_map.cells_in_reach(stations).collect()}
    assert {c[2] for c in cells if c[:2] == ("pole", 89)} == set(range(-179, 180, 2))
    assert {("line", 1, 179), ("line", 1, -179), ("line", 1, -171)} <= cells
    assert not any(c[0] == "nowhere" for c in cells)
