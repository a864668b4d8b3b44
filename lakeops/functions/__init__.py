"""Column expressions shared by the jobs."""

from lakeops.functions.expressions import (
    as_text,
    attribute,
    chord_of_km,
    entity_key,
    haversine_km,
    key_equals,
    on_dates,
    parse_dates,
    station_text,
    unit_vector,
    utc_date,
    utc_hour,
)

__all__ = [
    "as_text",
    "attribute",
    "chord_of_km",
    "entity_key",
    "haversine_km",
    "key_equals",
    "on_dates",
    "parse_dates",
    "station_text",
    "unit_vector",
    "utc_date",
    "utc_hour",
]
