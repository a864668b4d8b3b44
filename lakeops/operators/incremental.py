"""Appending newly landed rows to a lake table in repeated, resumable runs.

The table keeps its progress mark with its data: ``<location>/commits`` holds one
row per committed run (the exclusive lower and inclusive upper bound of the
arrival column it covered, and the folder it wrote). A run writes its rows to a
fresh folder first and commits by appending its commit row; readers only read
committed folders. A run stopped before its commit leaves an ignored folder, and
the next run starts from the last committed mark, so rows are neither lost nor
doubled, and rerunning a cut-off that is already covered appends nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMITS_SCHEMA = StructType(
    [
        StructField("run", LongType(), False),
        StructField("low", TimestampType(), True),
        StructField("high", TimestampType(), True),
        StructField("rows", LongType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


class IncrementalTable:
    def __init__(self, spark: SparkSession, location: str, arrival_col: str = "loaded_at"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.arrival_col = arrival_col
        self.commits_path = f"{self.location}/commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMITS_SCHEMA)

    def mark(self):
        """Arrival instant up to which rows are in the table (None before the first run)."""
        return self.commits().agg(F.max("high")).first()[0]

    def append_since_mark(self, source: DataFrame, cut_off: dt.datetime | None = None) -> int:
        """Append the source rows that arrived after the mark and at or before
        ``cut_off`` (all later rows when None). Returns the number of rows appended."""
        low = self.mark()
        arrival = F.col(self.arrival_col)
        cond = F.lit(True)
        if low is not None:
            cond = cond & (arrival > F.lit(low))
        if cut_off is not None:
            if low is not None and _as_utc(cut_off) <= _as_utc(low):
                return 0
            cond = cond & (arrival <= F.lit(cut_off))
        batch = source.where(cond)
        run = (self.commits().agg(F.max("run")).first()[0] or 0) + 1
        path = f"{self.location}/data/run-{run}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(path)
        written = self.spark.read.schema(source.schema).parquet(path)
        stats = written.agg(F.count(F.lit(1)), F.max(self.arrival_col)).first()
        rows, newest = int(stats[0]), stats[1]
        if rows == 0:
            return 0
        # The mark follows the rows taken, not the cut-off: rows that arrive later may
        # still be older than a cut-off in the future.
        high = newest if newest is not None else low
        entry = self.spark.createDataFrame(
            [(run, low, high, rows, path, dt.datetime.now(dt.timezone.utc))], COMMITS_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.commits_path)
        return rows

    def read(self, schema: StructType) -> DataFrame:
        paths = [r["path"] for r in self.commits().select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _as_utc(t):
    if isinstance(t, dt.datetime) and t.tzinfo is None:
        return t.astimezone(dt.timezone.utc)
    return t
