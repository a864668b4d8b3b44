"""Schema inspection, whole-table profiles, counts, ranges and previews.

Each profile is a single aggregation, so one scan answers it and Spark aggregates
partially in every task before one small exchange.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

SCHEMA_LISTING = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per top-level field: 1-based position, name, short type name, nullability.

    Only the schema is consulted; no rows are read.
    """
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(rows, SCHEMA_LISTING)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """Smallest and largest non-NULL value of ``col`` in one pass (NULLs on empty input)."""
    return df.agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """Number of rows (not distinct values) for which ``predicate`` is true."""
    return df.agg(F.count(F.when(predicate, F.lit(1))).alias(name))


def dataset_profile(df: DataFrame, range_col: str = "date") -> DataFrame:
    """Column names and count, row count and range of ``range_col`` in one aggregation."""
    names = list(df.columns)
    return df.agg(
        F.array(*[F.lit(n) for n in names]).alias("columns"),
        F.lit(len(names)).cast("int").alias("column_count"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(range_col).alias(f"min_{range_col}"),
        F.max(range_col).alias(f"max_{range_col}"),
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """NULL and non-NULL counts of every top-level column from one scan.

    A struct counts as NULL only when the struct itself is NULL.
    """
    names = list(df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{n}`")).alias(f"_nn{i}") for i, n in enumerate(names)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(i).alias("position"),
                F.col(f"_nn{i}").alias("non_nulls"),
            )
            for i, n in enumerate(names)
        ]
    )
    return (
        counts.select("_rows", F.inline(entries))
        .select(
            "column_name",
            (F.col("_rows") - F.col("non_nulls")).alias("nulls"),
            "non_nulls",
        )
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Up to ``n`` rows; arbitrary ones unless ``order_by`` is given (then a top-n)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def latest(df: DataFrame, by: str, n: int = 1) -> DataFrame:
    """The ``n`` rows with the greatest ``by`` (NULLs last), planned as a top-n."""
    return df.orderBy(F.desc_nulls_last(by)).limit(n)


def ranked_top(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n.

    ``limit`` after ``orderBy`` plans as a top-n (each task keeps its best ``n``), so
    the numbering window only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), "*")
