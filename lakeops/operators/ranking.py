"""Global ranks and equal-sized groups without funnelling rows into one task.

A window without ``partitionBy`` moves every row to a single task. Instead, rows are
range-partitioned by the sort order, numbered inside each partition, and offset by
the row counts of the partitions before them (one small number per partition).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``: the 0-based position of each row in ``order``.

    ``order`` must be a total order over the rows for positions to be reproducible.
    The range-partitioned, sorted result is checkpointed so that the partition
    numbering used for the offsets and for the rows is the same.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    first = sorted_df.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded list
    counts = sorted(first.collect(), key=lambda r: r["_part"])
    offsets, running = {}, 0
    for r in counts:
        offsets[r["_part"]] = (running, r["_first"])
        running += r["_n"]
    offset_map = F.create_map(*[x for p, (o, _) in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    first_map = F.create_map(*[x for p, (_, f) in offsets.items() for x in (F.lit(p), F.lit(f))]) if offsets else None
    if offset_map is None:
        return sorted_df.withColumn("_pos", F.lit(None).cast("long")).drop("_part", "_mono")
    pos = offset_map[F.col("_part")] + (F.col("_mono") - first_map[F.col("_part")])
    return sorted_df.withColumn("_pos", pos.cast("long")).drop("_part", "_mono")


def equal_groups(position: Column, total: int, groups: int) -> Column:
    """Group number 1..groups for a 0-based position, sizes differing by at most one,
    larger groups first (the ``ntile`` rule)."""
    q, r = divmod(total, groups)
    big = r * (q + 1)
    if q == 0:
        return (position + 1).cast("int")
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        F.floor((position - big) / q) + r + 1
    ).cast("int")
