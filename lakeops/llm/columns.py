"""Names for columns that operators add for a while to tables of any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
