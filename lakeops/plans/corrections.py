"""Merging correction requests into the versioned readings table.

A request names one cell (station text, date, column) and either adds ``value`` to
it or sets it to ``value``. Requests that cannot apply are rejected with the first
rule they break. The rest apply in ``requested_at`` then ``correction_id`` order, to
every row of that station and date (repeated rows too), as one new table version.
Applied ids are recorded next to the table, so a rerun applies nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.expressions import station_text
from lakeops.operators.joins import lookup_join
from lakeops.operators.versioned import VersionedTable

CORRECTABLE_COLUMNS = ("tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth")
OPERATIONS = ("add", "set")
REASONS = ("bad_column", "bad_op", "missing_value", "missing_date", "no_reading")


def _reading_keys_for(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (station text, date) of readings that some request names.

    The requests' keys are the small side: Spark broadcasts them while their size allows,
    and the readings are then filtered where they are read.
    """
    wanted = requests.select("station_id", "date").where(F.col("date").isNotNull()).distinct()
    rows = readings.select(station_text("station_id").alias("station_id"), "date")
    return rows.join(wanted, on=["station_id", "date"], how="left_semi").distinct()


def classify_requests(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every request with ``reason``: the first failing rule, NULL when it applies."""
    found = _reading_keys_for(readings, corrections).withColumn("_found", F.lit(True))
    checked = corrections.join(found, on=["station_id", "date"], how="left")
    reason = (
        F.when(~F.col("column_name").isin(list(CORRECTABLE_COLUMNS)) | F.col("column_name").isNull(), "bad_column")
        .when(~F.col("op").isin(list(OPERATIONS)) | F.col("op").isNull(), "bad_op")
        .when(F.col("value").isNull(), "missing_value")
        .when(F.col("date").isNull(), "missing_date")
        .when(F.col("_found").isNull(), "no_reading")
    )
    return checked.withColumn("reason", reason).drop("_found")


def rejected_requests(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Requests that cannot apply: correction_id and reason."""
    return classify_requests(readings, corrections).where(F.col("reason").isNotNull()).select(
        "correction_id", "reason"
    )


def outcome_by_requester(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    c = classify_requests(readings, corrections)
    return c.groupBy("requested_by").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("applied"),
        F.count("reason").alias("rejected"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS],
    )


def cell_changes(applicable: DataFrame) -> DataFrame:
    """Net effect per (station, date): for each column, whether a ``set`` happened, the
    value of the last ``set`` and the sum of ``add`` values applied after it."""
    order = F.struct("requested_at", "correction_id")
    cell = Window.partitionBy("station_id", "date", "column_name")
    last_set = F.max(F.when(F.col("op") == "set", order)).over(cell)
    marked = applicable.withColumn("_last_set", last_set)
    per_cell = marked.groupBy("station_id", "date", "column_name").agg(
        F.max_by(F.when(F.col("op") == "set", F.col("value")), F.when(F.col("op") == "set", order)).alias("set_value"),
        F.max((F.col("op") == "set").cast("int")).alias("has_set"),
        F.sum(
            F.when(
                (F.col("op") == "add") & (F.col("_last_set").isNull() | (order > F.col("_last_set"))),
                F.col("value"),
            )
        ).alias("add_sum"),
    )
    entry = F.struct("has_set", "set_value", "add_sum")
    return per_cell.groupBy("station_id", "date").agg(
        *[F.max(F.when(F.col("column_name") == c, entry)).alias(f"_c_{c}") for c in CORRECTABLE_COLUMNS]
    )


def apply_cell_changes(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Readings with the changes applied; one row per input row, columns unchanged."""
    cols = list(readings.columns)
    key = F.struct(F.col("station_id").alias("s"), F.col("date").alias("d"))
    dim = changes.select(
        F.struct(F.col("station_id").alias("s"), F.col("date").alias("d")).alias("_k"),
        *[f"_c_{c}" for c in CORRECTABLE_COLUMNS],
    )
    facts = readings.withColumn("_k", F.when(F.col("station_id").isNotNull() & F.col("date").isNotNull(),
                                              F.struct(station_text("station_id").alias("s"), F.col("date").alias("d"))))
    joined = lookup_join(facts, dim, "_k")
    types = {f.name: f.dataType for f in readings.schema.fields}
    out = []
    for c in cols:
        if c in CORRECTABLE_COLUMNS:
            ch = F.col(f"_c_{c}")
            new = (
                F.when(ch.isNull(), F.col(c))
                .when(ch["has_set"] == 1, ch["set_value"] + F.coalesce(ch["add_sum"], F.lit(0)))
                .when(ch["add_sum"].isNotNull(), F.col(c) + ch["add_sum"])
                .otherwise(F.col(c))
            )
            out.append(new.cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def merge_corrections(table: VersionedTable, corrections: DataFrame, rejected_path: str) -> int | None:
    """Merge a batch of requests into ``table`` as one version (operation ``merge``).

    Rejected requests are written with their reason to ``rejected_path``; the ids of
    applied requests are appended to ``<table>/applied``. Requests already applied
    are skipped, so rerunning the same batch commits nothing. Only the data files
    holding a corrected station-day are rewritten.

    The ids are written before the commit, with the name of its data folder, and count
    only if a version has that folder: a run that stops anywhere between the two can be
    repeated without applying a request twice or losing one.
    """
    spark = corrections.sparkSession
    applied_path = f"{table.location}/applied"
    try:
        tried = spark.read.schema("correction_id long, folder string").parquet(applied_path)
        committed = table.history().select(F.element_at(F.split("path", "/"), -1).alias("folder"))
        done = tried.join(committed, on="folder", how="left_semi")
        corrections = corrections.join(done.select("correction_id"), on="correction_id", how="left_anti")
    except AnalysisException:
        pass
    current = table.read()
    classified = classify_requests(current, corrections).cache()
    try:
        rejected = classified.where(F.col("reason").isNotNull())
        try:
            known = spark.read.schema("correction_id long").parquet(rejected_path)
            rejected = rejected.join(known, on="correction_id", how="left_anti").select(*rejected.columns)
        except AnalysisException:
            pass
        rejected.write.mode("append").parquet(rejected_path)
        applicable = classified.where(F.col("reason").isNull()).drop("reason")
        if applicable.isEmpty():
            return None
        changes = cell_changes(applicable)
        keys = changes.select("station_id", "date")

        def touched(rows: DataFrame) -> DataFrame:
            named = rows.withColumn("_station", station_text("station_id"))
            return named.join(
                keys.withColumnRenamed("station_id", "_station"), on=["_station", "date"], how="left_semi"
            )

        folder = f"merge-{uuid.uuid4().hex}"
        applicable.select("correction_id", F.lit(folder).alias("folder")).write.mode("append").parquet(applied_path)
        return table.rewrite(touched, lambda rows: apply_cell_changes(rows, changes), "merge", folder)
    finally:
        classified.unpersist()


def version_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``b`` minus rows of ``a`` as multisets, NULL equal to NULL.

    One aggregation over both versions tagged -1/+1 gives each distinct row's net
    count; surplus copies are expanded back as ``removed`` or ``added`` rows.
    """
    cols = list(a.columns)
    tagged = a.select(*cols, F.lit(-1).alias("_d")).unionByName(b.select(*cols, F.lit(1).alias("_d")))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
        *cols,
        F.explode(F.sequence(F.lit(1), F.abs("_net").cast("int"))).alias("_copy"),
    ).drop("_copy")
