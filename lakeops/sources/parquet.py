"""Parquet scans from local or S3-compatible storage, dataset landing and result delivery."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible object store, supplied by the caller.

    The settings travel as per-read Hadoop options, so two reads in one session can use
    different stores, and the secret never enters the session configuration or a log
    line (``repr`` hides it).
    """

    endpoint: str
    access_key: str
    secret_key: str = field(repr=False)
    path_style: bool = True
    ssl: bool = True

    def options(self) -> dict[str, str]:
        return {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.ssl).lower(),
            "fs.s3a.aws.credentials.provider": (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
            ),
        }


def read_parquet(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Scan a Parquet dataset with its stored schema, or with ``schema`` when given.

    The scan is lazy; filters and projections applied later are pushed into it by
    Catalyst (``PushedFilters`` / ``ReadSchema`` in the plan).
    """
    reader = spark.read
    if store is not None:
        reader = reader.options(**store.options())
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_table(spark: SparkSession, base: str, name: str, **kwargs) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return read_parquet(spark, f"{base.rstrip('/')}/{name}.parquet", **kwargs)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A table from in-memory rows with an explicit schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema=schema)


def land_dataset(
    df: DataFrame,
    target: str,
    sort_by: Sequence[str] = (),
    store: ObjectStore | None = None,
) -> DataFrame:
    """Land ``df`` as Parquet at ``target``, replacing what was there, and read it back.

    ``target`` is a versioned table location (created when missing): each landing is
    a distributed write into a fresh folder, published by a history entry, so the
    new content replaces the old one for every reader at once, a failed landing
    leaves the previous content in place, and nothing is ever deleted. Reading back
    uses the input's schema, so an empty input (which writes no data files) still
    yields a table with the right columns.
    """
    from lakeops.operators.versioned import VersionedTable

    table = VersionedTable(df.sparkSession, target, store.options() if store is not None else None)
    table.create_or_replace(df, sort_by=sort_by)
    return read_landed(df.sparkSession, target, df.schema, store).select(*df.columns)


def read_landed(
    spark: SparkSession, target: str, schema: StructType | None = None, store: ObjectStore | None = None
) -> DataFrame:
    """The current content of a dataset landed with :func:`land_dataset`."""
    from lakeops.operators.versioned import VersionedTable

    table = VersionedTable(spark, target, store.options() if store is not None else None)
    return table.read(schema=schema)


def fetch_rows(df: DataFrame, max_rows: int) -> list[Row]:
    """Bring a result to the caller, refusing results larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; write it as a table instead")
    return rows
