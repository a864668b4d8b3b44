"""Sinks for streams whose results are updated over time.

An update-mode aggregation emits changed rows each micro-batch. ``changelog_writer``
stores them under ``batch_id=<n>/attempt=<token>`` folders, always new ones, so
nothing is ever overwritten. A batch replayed after a restart writes the same rows
again under another attempt, and a partly written attempt holds a subset of them;
either way every row is that key's true value at batch ``n``. ``latest_state`` reads
the changelog back as the current result: for each key a row of the newest batch.
"""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.dedup import latest_per_key


def attempt_folder(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    return f"{path.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_folder(path, batch_id))

    return write


def latest_state(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Current result from a changelog: per key, a row of the newest batch."""
    full = StructType(list(schema.fields)).add("batch_id", "long").add("attempt", "string")
    try:
        log = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return latest_per_key(log.drop("attempt"), list(keys), ["batch_id"]).drop("batch_id")


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows a file sink has committed (none when it has not committed yet)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(writer, trigger: dict | None):
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def arrivals(spark: SparkSession, folder: str, schema: StructType, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


COMMITTED_SCHEMA = StructType().add("batch_id", "long").add("attempt", "string")


def commit_attempt(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    """Record that ``attempt`` of micro-batch ``batch_id`` is completely written."""
    spark.createDataFrame([(batch_id, attempt)], COMMITTED_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path.rstrip('/')}/_committed"
    )


def committed_writer(path: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to a new attempt folder
    and then recording the attempt as committed. Read with :func:`read_committed`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = attempt_folder(path, batch_id)
        transform(batch).write.parquet(out)
        commit_attempt(batch.sparkSession, path, batch_id, out.rsplit("attempt=", 1)[1])

    return write


def last_batch(spark: SparkSession, path: str) -> int | None:
    """Number of the newest committed micro-batch; None before the first."""
    try:
        committed = spark.read.schema(COMMITTED_SCHEMA).parquet(f"{path.rstrip('/')}/_committed")
    except AnalysisException:
        return None
    return committed.agg(F.max("batch_id")).first()[0]


def read_committed(spark: SparkSession, path: str, schema: StructType, where: Column | None = None) -> DataFrame:
    """Rows of one committed attempt per micro-batch (a batch replayed after a restart
    may have committed twice with the same rows; the first attempt id is taken).
    ``where`` may also test ``batch_id``, which skips the other batches' folders."""
    full = StructType(list(schema.fields)).add("batch_id", "long").add("attempt", "string")
    try:
        committed = spark.read.schema(COMMITTED_SCHEMA).parquet(f"{path.rstrip('/')}/_committed")
        rows = spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if where is not None:
        rows = rows.where(where)
    chosen = committed.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, on=["batch_id", "attempt"], how="left_semi").select(*schema.fieldNames())
