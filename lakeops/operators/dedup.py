"""Keep one row per key, chosen by an ordering, with map-side pre-aggregation.

``max_by``/``min_by`` are ordinary aggregates, so Spark reduces the copies of a key
inside each task before the shuffle: a key re-delivered millions of times sends one
row per task to its reducer, not millions.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    cols = list(df.columns)
    rest = [c for c in cols if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*[F.col(c) for c in order])
    chooser = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(chooser(row, ordering).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (ties: any one)."""
    return _pick(df, keys, order, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` (ties: any one)."""
    return _pick(df, keys, order, latest=False)
