"""Many-to-one lookup joins that stay balanced under hot keys.

A lookup join attaches dimension columns to every fact row (left join, the dimension
being unique on its key), reading the facts once. Spark broadcasts the dimension if its
size in bytes allows; otherwise both sides are shuffled, and adaptive execution splits
the partitions that hot keys fill. Rows whose key is NULL can never match; they are
dealt over many partitions by a second join column instead of meeting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_PARTS = 1024
MAX_BROADCAST_ROWS = 500_000
DEFAULT_HOT_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01


def hot_keys(
    facts: DataFrame,
    key: str,
    share: float = DEFAULT_HOT_SHARE,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 17,
) -> DataFrame:
    """Keys that hold at least ``share`` of a Bernoulli sample of ``facts``, as a
    one-column table.

    At most ``1 / share`` keys can qualify, so the table is bounded whatever the
    data size (it is computed once and kept). The sample only steers the plan;
    results never depend on it. Works for keys of any type, structs included.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    sample = facts.select(key).where(F.col(key).isNotNull())
    if sample_fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).count().cache()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = (
        counts.where(F.col("count") >= F.lit(total * share))
        .select(key)
        .limit(int(1 / share) + 1)
        .cache()
    )
    hot.count()
    counts.unpersist()
    return hot


def lookup_join(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join ``dim`` (unique on ``key``) onto ``facts``; one output row per fact row.

    Output columns: the fact columns followed by the dimension's non-key columns.
    """
    null_part = F.monotonically_increasing_id() % NULL_PARTS + 1
    left = facts.withColumn("_part", F.when(F.col(key).isNull(), null_part).otherwise(F.lit(0)))
    right = dim.withColumn("_part", F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    joined = left.join(right, on=[key, "_part"], how="left")
    return joined.select(*facts.columns, *[c for c in dim.columns if c != key])


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``max_rows`` rows; they should be
    short. Counts the rows, so ``df`` should be a stored table."""
    return F.broadcast(df) if df.count() <= max_rows else df
