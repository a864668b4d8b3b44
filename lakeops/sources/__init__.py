"""Scans, landing and delivery of lake tables."""

from lakeops.sources.parquet import (
    ObjectStore,
    fetch_rows,
    from_rows,
    land_dataset,
    read_landed,
    read_parquet,
    read_table,
)

__all__ = [
    "ObjectStore",
    "fetch_rows",
    "from_rows",
    "land_dataset",
    "read_landed",
    "read_parquet",
    "read_table",
]
