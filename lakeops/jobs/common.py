"""Argument handling shared by the job scripts."""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import SparkSession

from lakeops.sources.parquet import ObjectStore

LOG = logging.getLogger("lakeops")


def parser(description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--endpoint", help="S3-compatible endpoint, e.g. http://store:9000")
    p.add_argument("--no-ssl", action="store_true", help="connect to the endpoint without TLS")
    return p


def store_from(args) -> ObjectStore | None:
    """Object-store settings from the arguments and the credential variables."""
    if not args.endpoint:
        return None
    return ObjectStore(
        endpoint=args.endpoint,
        access_key=os.environ["LAKE_ACCESS_KEY"],
        secret_key=os.environ["LAKE_SECRET_KEY"],
        path_style=True,
        ssl=not args.no_ssl,
    )


def session(app: str) -> SparkSession:
    logging.basicConfig(format="%(name)s: %(message)s", level=logging.INFO)
    return SparkSession.builder.appName(app).getOrCreate()


def finish(spark: SparkSession, owned: bool) -> None:
    """Stop the session only when this job started it."""
    if owned:
        spark.stop()


def owns_session() -> bool:
    return SparkSession.getActiveSession() is None
