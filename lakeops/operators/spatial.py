"""Exact spatial neighbours of points on a sphere without comparing all pairs.

Points are placed on the unit sphere as (x, y, z); the straight-line (chord)
distance grows monotonically with the great-circle distance, so a cubic grid over
(x, y, z) bounds which points can be near each other: two points closer than the
cell size lie in the same or adjacent cells. Candidate pairs come from equi-joins on
cell ids, and distances are computed only for those.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.functions.expressions import EARTH_RADIUS_KM, chord_of_km, haversine_km, unit_vector
from lakeops.session import ensure_checkpoint_dir


def _with_xyz(points: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return points.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))


def _cell(size: float, offsets=None):
    def axis(c: str, off: int):
        return (F.floor(F.col(c) / F.lit(size)) + F.lit(off)).cast("long")

    if offsets is None:
        return F.struct(axis("_x", 0).alias("i"), axis("_y", 0).alias("j"), axis("_z", 0).alias("k"))
    return F.array(
        *[
            F.struct(axis("_x", a).alias("i"), axis("_y", b).alias("j"), axis("_z", c).alias("k"))
            for a, b, c in offsets
        ]
    )


def nearest_neighbours(
    points: DataFrame,
    id_col: str = "station_id",
    lat: str = "latitude",
    lon: str = "longitude",
    start_km: float | None = None,
    radius_km: float = EARTH_RADIUS_KM,
    max_cell_points: int = 64,
) -> DataFrame:
    """For every point, the nearest other point (ties to the smaller id) and the
    great-circle distance to it. Points with no other point are left out.

    The first grid's cell is half the spacing points would have if spread evenly over
    the sphere (unless ``start_km`` is given), so typical points settle at once; it
    is halved (up to 12 times) while some cell would hold more than
    ``max_cell_points`` points, so dense clusters are not compared pairwise.

    Exact by construction: a point is settled at a grid level once its best candidate
    lies within the cell size, since every point that close was a candidate. The
    others move to a grid twice as coarse; the coarsest grid (cell size 2, the
    sphere's diameter) settles everything left.
    """
    ensure_checkpoint_dir(points.sparkSession)
    base = _with_xyz(points.select(id_col, lat, lon), lat, lon).checkpoint()
    neighbours = list(itertools.product((-1, 0, 1), repeat=3))
    pending = base
    settled = []
    if start_km is None:
        n = max(base.count(), 1)
        spacing = math.sqrt(4 * math.pi * radius_km ** 2 / n)
        start_km = min(max(spacing / 2, 1.0), math.pi * radius_km)
    size = chord_of_km(start_km, radius_km)
    for _ in range(12):
        fullest = base.groupBy(_cell(size).alias("_c")).count().agg(F.max("count")).first()[0] or 0
        if fullest <= max_cell_points:
            break
        size /= 2
    while True:
        last = size >= 2.0
        cand = base.select(
            F.col(id_col).alias("_nid"), F.col(lat).alias("_nlat"), F.col(lon).alias("_nlon"),
            _cell(size).alias("_cell"),
        )
        probes = pending.select(
            id_col, lat, lon, "_x", "_y", "_z", F.explode(_cell(size, offsets=neighbours)).alias("_cell")
        )
        pairs = probes.join(cand, on="_cell").where(F.col("_nid") != F.col(id_col))
        pairs = pairs.withColumn("_d", haversine_km(lat, lon, "_nlat", "_nlon", radius_km))
        best = pairs.groupBy(id_col).agg(F.min(F.struct("_d", "_nid")).alias("_best"))
        limit_km = float("inf") if last else 2 * radius_km * math.asin(min(size, 2.0) / 2)
        found = best.where(F.col("_best._d") <= F.lit(limit_km)).select(
            id_col, F.col("_best._nid").alias("neighbour_id"), F.col("_best._d").alias("distance_km")
        ).checkpoint()
        settled.append(found)
        if last:
            break
        pending = pending.join(found.select(id_col), on=id_col, how="left_anti").checkpoint()
        if pending.isEmpty():
            break
        size = min(size * 2, 2.0)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def pairs_within(
    points: DataFrame, max_km: float, id_col: str = "station_id", lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Every ordered pair of different points at most ``max_km`` apart: (``id_col``,
    neighbour_id, distance_km). Each pair is found from one of the 27 grid cells around its
    first point, so only points of adjacent cells are compared."""
    size = chord_of_km(max_km) * (1 + 1e-9)
    around = list(itertools.product((-1, 0, 1), repeat=3))
    placed = _with_xyz(points.select(id_col, lat, lon).distinct(), lat, lon)
    near = placed.select(id_col, lat, lon, F.explode(_cell(size, offsets=around)).alias("_cell"))
    far = placed.select(F.col(id_col).alias("neighbour_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), _cell(size).alias("_cell"))
    pairs = near.join(far, on="_cell").where(F.col(id_col) != F.col("neighbour_id"))
    distance = haversine_km(lat, lon, "_lat", "_lon").alias("distance_km")
    return pairs.select(id_col, "neighbour_id", distance).where(F.col("distance_km") <= max_km)


def links_within(
    points: DataFrame,
    max_km: float,
    id_col: str = "station_id",
    lat: str = "latitude",
    lon: str = "longitude",
    radius_km: float = EARTH_RADIUS_KM,
    fineness: int = 4,
) -> DataFrame:
    """Edges (src, dst) that put every pair of points within ``max_km`` into the same
    component, without comparing the points of dense neighbourhoods pairwise.

    Cells have size ``chord / fineness`` (``fineness`` >= 2), so all points of one
    cell are within reach of each other and are linked to the cell's smallest id (a
    star). Pairs of cells are classified from their boxes alone: when even the
    farthest corners are within reach, the two cells' leaders are linked; when even
    the nearest faces are out of reach, nothing is done; only the cell pairs in
    between compare their points. Each cell pair is considered from one side only.
    """
    if fineness < 2:
        raise ValueError("fineness must be at least 2")
    chord = chord_of_km(max_km, radius_km)
    size = chord / fineness
    limit = fineness * fineness
    reach = fineness + 1
    full, partial = [], []
    for o in itertools.product(range(-reach, reach + 1), repeat=3):
        if o <= (0, 0, 0):
            continue
        nearest = sum(max(abs(a) - 1, 0) ** 2 for a in o)
        farthest = sum((abs(a) + 1) ** 2 for a in o)
        if nearest > limit:
            continue
        (full if farthest <= limit else partial).append(o)
    pts = _with_xyz(points.select(id_col, lat, lon), lat, lon).withColumn("_cell", _cell(size))
    cells = pts.groupBy("_cell").agg(F.min(id_col).alias("_leader"))
    stars = pts.join(cells.select("_cell", "_leader"), on="_cell").where(F.col(id_col) != F.col("_leader")).select(
        F.col(id_col).alias("src"), F.col("_leader").alias("dst")
    )
    offsets = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"), F.lit(is_full).alias("full"))
            for (a, b, c), is_full in [(o, True) for o in full] + [(o, False) for o in partial]
        ]
    )
    probes = cells.select("_cell", "_leader", F.explode(offsets).alias("_o")).select(
        "_cell",
        "_leader",
        F.struct(
            (F.col("_cell.i") + F.col("_o.a")).alias("i"),
            (F.col("_cell.j") + F.col("_o.b")).alias("j"),
            (F.col("_cell.k") + F.col("_o.c")).alias("k"),
        ).alias("_ncell"),
        F.col("_o.full").alias("_full"),
    )
    others = cells.select(F.col("_cell").alias("_ncell"), F.col("_leader").alias("_nleader"))
    cell_pairs = probes.join(others, on="_ncell")
    leader_links = cell_pairs.where(F.col("_full")).select(F.col("_leader").alias("src"), F.col("_nleader").alias("dst"))
    boundary = cell_pairs.where(~F.col("_full")).select("_cell", "_ncell")
    near = pts.select(F.col(id_col).alias("_a"), F.col(lat).alias("_alat"), F.col(lon).alias("_alon"), "_cell")
    far = pts.select(
        F.col(id_col).alias("_b"), F.col(lat).alias("_blat"), F.col(lon).alias("_blon"), F.col("_cell").alias("_ncell")
    )
    cross = (
        boundary.join(near, on="_cell")
        .join(far, on="_ncell")
        .where(haversine_km("_alat", "_alon", "_blat", "_blon", radius_km) <= F.lit(max_km))
        .select(F.col("_a").alias("src"), F.col("_b").alias("dst"))
    )
    return stars.unionByName(leader_links).unionByName(cross)


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "station_id") -> DataFrame:
    """Label every vertex with the smallest id in its component.

    Each round sends every vertex's label across its edges and keeps the minimum,
    then jumps each label to its label's label (labels are always ids of the same
    component, so this only shortens chains); it stops when a round changes no
    label, at which point every component carries its smallest id. Jumping makes
    long chains converge in a logarithmic number of rounds instead of their length.
    Rounds are checkpointed, so lineage stays short and a lost executor only repeats
    the current round.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select(F.col(id_col).alias("v"), F.col(id_col).alias("label")).checkpoint()
    while True:
        sent = both.join(labels, both["src"] == labels["v"]).select(F.col("dst").alias("v"), "label")
        hooked = labels.unionByName(sent).groupBy("v").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("v").alias("label"), F.col("label").alias("_up"))
        new = (
            hooked.join(parent, on="label", how="left")
            .select("v", F.least("label", F.coalesce("_up", "label")).alias("label"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("label", "_old"), on="v").where(
            F.col("label") < F.col("_old")
        )
        if changed.isEmpty():
            labels = new
            break
        labels = new
    return labels.select(F.col("v").alias(id_col), F.col("label").alias("component_id"))
