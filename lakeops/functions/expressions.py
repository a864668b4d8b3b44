"""Column expressions: all built from ``pyspark.sql.functions`` so they stay JVM-side,
inside whole-stage code generation, and push down into Parquet scans where possible."""

from __future__ import annotations

import datetime as dt
import math
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Bytes read as UTF-8 text, unchanged (a cast never fails on bad bytes)."""
    return _col(c).cast("string")


def station_text(c: Column | str = "station_id") -> Column:
    """The binary station id read as text; a trailing space stays, making another station."""
    return as_text(c)


def key_equals(c: Column | str, text: str) -> Column:
    """Binary column equals the UTF-8 bytes of ``text``, byte for byte.

    Comparing bytes with bytes (not a cast column with text) lets the predicate reach
    the Parquet scan as a pushed filter.
    """
    return _col(c) == F.lit(bytearray(text.encode("utf-8")))


def parse_dates(dates: Iterable[dt.date | str]) -> list[dt.date]:
    """Accept ``datetime.date`` values or strict ISO ``yyyy-MM-dd`` text."""
    out = []
    for d in dates:
        if isinstance(d, dt.datetime):
            raise TypeError(f"expected a date, got a datetime: {d!r}")
        if isinstance(d, dt.date):
            out.append(d)
        elif isinstance(d, str) and len(d) == 10:
            out.append(dt.date.fromisoformat(d))
        else:
            raise ValueError(f"not an ISO date: {d!r}")
    return out


def on_dates(c: Column | str, dates: Iterable[dt.date | str]) -> Column:
    """Date column is one of the listed dates (a list, not a range); NULL never matches."""
    return _col(c).isin(parse_dates(dates))


def entity_key(prefix: str, id_col: Column | str) -> Column:
    """``prefix`` followed by the decimal id, e.g. ``user:42``; NULL id gives NULL."""
    return F.concat(F.lit(prefix), _col(id_col).cast("string"))


def attribute(attrs: Column | str, field: str) -> Column:
    """Value stored under ``field`` in a map column, NULL when the field is missing."""
    return F.try_element_at(_col(attrs), F.lit(field))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Whole hours since the epoch (UTC) of a timestamp."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees (haversine)."""
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(
        F.sin((lon2 - lon1) / 2), 2
    )
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_of_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere matching a great-circle distance."""
    return 2.0 * math.sin(min(km / radius_km, math.pi) / 2.0)
