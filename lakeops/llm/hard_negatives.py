"""Hard negatives for contrastive training, exact by score windows.

For each anchor vector the best-scoring others of its label are its positives, and for each
positive the best-scoring vectors of other labels whose score is a given share of the
positive's are its hard negatives. A score is the inner product of the vectors in whole
units of 1/256, so it is an exact integer.

Candidates are written as Parquet in blocks of one label, in the order of a Hilbert curve
through all dimensions. Each block carries its smallest and largest value of every
dimension. From those, interval arithmetic bounds all scores that an anchor can reach in
the block, and an anchor is only compared with blocks whose bounds meet one of its windows.
Anchors and blocks meet in groups of bounded size, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.operators.ranking import global_positions
from lakeops.session import fresh_location

UNITS = 256
BLOCK_ROWS = 1_024
GROUP_ANCHORS = 1_024
GROUP_BLOCKS = 64

_LEAST, _MOST = -(1 << 63), (1 << 63) - 1
_EXACT = float(1 << 53)

_BLOCK_SCHEMA = (
    "block long, label long, ids array<long>, vectors array<long>, lows array<long>, highs array<long>, "
    "anchor_rows array<long>, anchor_floors array<long>"
)
_REQUEST_SCHEMA = (
    "block long, anchors array<long>, vectors array<long>, lows array<long>, highs array<long>"
)
_FOUND_SCHEMA = "anchor long, window int, candidate long, score long, row long"


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a list column as one array; shorter rows end in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), values.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def cells(vectors: np.ndarray) -> np.ndarray:
    """The cell of each vector in a grid with four cells to a dimension. A coordinate counts
    by its share of the vector's length, so that close directions lie in close cells."""
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    share = vectors / np.where(length > 0, length, 1) * np.sqrt(vectors.shape[1])
    return np.clip(np.floor(share + 2), 0, 3).astype(np.uint8)


def curve_keys(grid: np.ndarray) -> np.ndarray:
    """Place of each cell on the Hilbert curve through all cells, as rows of bytes."""
    at = grid.T.copy()
    if not len(at):
        return np.zeros((len(grid), 0), np.uint8)
    for d in range(len(at)):  # undo the turns that the upper bit causes in the lower one
        turned = at[d] >> 1 & 1
        swap = np.where(turned, 0, (at[0] ^ at[d]) & 1).astype(np.uint8)
        at[0] ^= swap | turned
        at[d] ^= swap
    at = np.bitwise_xor.accumulate(at, axis=0)
    at ^= at[-1] >> 1 & 1
    return np.packbits(np.concatenate([at >> 1 & 1, at & 1]).T, axis=1)


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, held to the range of a long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest * width < _EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, _LEAST, _MOST).astype(np.int64)


def _unit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in whole units with their curve keys; rows that cannot take part are left out."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~np.isfinite(values), len(sizes)) > 0
        batch = batch.filter(pa.array(~bad))
        units = np.floor(matrix(batch.column("vector")).astype(float) * UNITS)
        keys = curve_keys(cells(units))
        lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        whole = np.clip(units, _LEAST, float(1 << 62) * 1.999).astype(np.int64)
        flat = whole[np.arange(whole.shape[1]) < lengths[:, None]]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(flat))
        curve = pa.array([k.tobytes() for k in keys], pa.binary())
        yield pa.record_batch(
            [batch.column("vec_id"), batch.column("label"), lists, curve, batch.column("anchor")],
            ["vec_id", "label", "vector", "curve", "anchor"],
        )


def _pack_block(rows: pa.Table, positives: int) -> pa.Table:
    """One row with all vectors of a block, their bounds, and for each anchor in it the
    score that its last positive has at least, as the block alone shows."""
    rows = rows.sort_by("_pos")
    vectors, first = matrix(rows["vector"]), rows["_pos"][0].as_py()
    anchors = np.flatnonzero(rows["anchor"].to_numpy())
    own = scores(vectors[anchors], vectors)
    own[np.arange(len(anchors)), anchors] = _LEAST
    if len(vectors) > positives:
        floors = np.partition(own, -positives, axis=1)[:, -positives]
    else:
        floors = np.full(len(anchors), _LEAST)
    row = [first, rows["label"][0].as_py(), rows["vec_id"].to_pylist(), vectors.ravel(), vectors.min(axis=0), vectors.max(axis=0), anchors, floors]
    names = [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")]
    return pa.table({n: pa.array([v], pa.int64() if np.isscalar(v) else pa.list_(pa.int64())) for n, v in zip(names, row)})


def _choose_blocks(anchors: pa.Table, blocks: pa.Table, same_label: bool) -> pa.Table:
    """A row for each block that some anchors must be compared with, holding those anchors."""
    out: dict[str, list] = {c.split()[0]: [] for c in _REQUEST_SCHEMA.split(", ")}
    if anchors.num_rows and blocks.num_rows:
        vectors = matrix(anchors["vector"])
        lows, highs = matrix(blocks["least"]).astype(float), matrix(blocks["most"]).astype(float)
        width = min(vectors.shape[1], lows.shape[1])
        a, lows, highs = vectors[:, :width].astype(float), lows[:, :width], highs[:, :width]
        up, down = np.maximum(a, 0), np.minimum(a, 0)
        slack = np.abs(a) @ np.maximum(np.abs(lows), np.abs(highs)).T * 1e-12
        most, least = up @ highs.T + down @ lows.T + slack, up @ lows.T + down @ highs.T - slack
        from_, to = matrix(anchors["lows"]), matrix(anchors["highs"])
        fits = anchors["label"].to_numpy()[:, None] == blocks["of_label"].to_numpy()
        meets = np.zeros_like(fits)
        for w in range(from_.shape[1]):
            meets |= (most >= from_[:, w : w + 1]) & (least <= to[:, w : w + 1])
        needed = meets & (fits if same_label else ~fits)
        places, names = anchors["anchor"].to_numpy(), blocks["block"].to_pylist()
        for b in np.flatnonzero(needed.any(axis=0)):
            chosen = np.flatnonzero(needed[:, b])
            for key, value in zip(out, (names[b], places[chosen], vectors[chosen].ravel(), from_[chosen].ravel(), to[chosen].ravel())):
                out[key].append(value)
    return pa.table({k: pa.array(v, pa.int64() if k == "block" else pa.list_(pa.int64())) for k, v in out.items()})


def _best_batches(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """For each anchor and window, the first ``keep`` candidates of one block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            ids, anchors, vectors, asked, lows, highs = (
                row[c].values.to_numpy() for c in ("ids", "anchors", "vectors", "asked", "lows", "highs")
            )
            asked, vectors = (v.reshape(n, len(v) // n) for v, n in ((asked, len(anchors)), (vectors, len(ids))))
            by_id = np.argsort(ids, kind="stable")
            places = row["block"].as_py() + by_id
            found = scores(asked, vectors[by_id])
            found[anchors[:, None] == places] = _LEAST
            order = np.argsort(~found, axis=1, kind="stable")
            ranked = np.take_along_axis(found, order, axis=1)
            lows, highs = lows.reshape(len(anchors), -1), highs.reshape(len(anchors), -1)
            parts = []
            for w in range(lows.shape[1]):
                start = (ranked > highs[:, w : w + 1]).sum(axis=1)
                at = start[:, None] + np.arange(keep)
                inside = at < len(ids)
                at = np.minimum(at, len(ids) - 1)
                values = np.take_along_axis(ranked, at, axis=1)
                inside &= (values >= lows[:, w : w + 1]) & (values > _LEAST)
                who, rank = np.nonzero(inside)
                chosen = order[who, at[who, rank]]
                parts.append((anchors[who], np.full(len(who), w), ids[by_id][chosen], values[who, rank], places[chosen]))
            columns = [np.concatenate(c) for c in zip(*parts)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, types)], [c.split()[0] for c in _FOUND_SCHEMA.split(", ")])


def _search(anchors: DataFrame, groups: int, blocks: DataFrame, parts: int, keep: int, same_label: bool) -> DataFrame:
    """For each window of each anchor the first ``keep`` vectors by score, then id, as
    (anchor, window, rank, candidate, score)."""

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def choose(left: pa.Table, right: pa.Table) -> pa.Table:
        return _choose_blocks(left, right, same_label)

    asking = anchors.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int")).withColumn("part", numbers(parts))
    bounds = [F.col(old).alias(new) for old, new in (("label", "of_label"), ("lows", "least"), ("highs", "most"))]
    zones = blocks.select("block", *bounds, F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"))
    pairs = asking.groupBy("group", "part").cogroup(zones.withColumn("group", numbers(groups)).groupBy("group", "part"))
    requests = pairs.applyInArrow(choose, _REQUEST_SCHEMA).withColumnRenamed("vectors", "asked")
    read = requests.join(blocks.select("block", "ids", "vectors"), "block")
    found = read.mapInArrow(partial(_best_batches, keep=keep), _FOUND_SCHEMA)
    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "candidate", "row")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= keep).drop("row")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of up to ``positives`` positives of each
    anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which rows
    are anchors. A negative scores from ``least_percent`` to ``most_percent`` of the
    positive; higher scores come first, then smaller ids. Rows with a null id, label,
    vector or component, or one that is not finite, take no part. Repeated rows count once.
    Missing components at the end of a shorter vector count as 0. Scores beyond the range of
    a long are held at its ends.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    units = usable.mapInArrow(_unit_batches, "vec_id long, label long, vector array<long>, curve binary, anchor boolean")
    ordered = global_positions(units.dropDuplicates(["vec_id", "label", "vector"]), [F.col(c) for c in ("label", "curve", "vec_id")])

    def pack(rows: pa.Table) -> pa.Table:
        return _pack_block(rows, positives)

    place = fresh_location(spark, "vector-blocks")
    numbered = ordered.drop("curve").groupBy("label", F.floor(F.col("_pos") / BLOCK_ROWS).alias("run"))
    numbered.applyInArrow(pack, _BLOCK_SCHEMA).write.parquet(place)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(place)
    size = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum(F.size("anchor_rows")), F.lit(0)).alias("anchors")).first()
    parts, groups = -(-size["blocks"] // GROUP_BLOCKS) or 1, -(-size["anchors"] // GROUP_ANCHORS) or 1

    width = F.size("lows")
    anchors = blocks.select("*", F.explode(F.arrays_zip("anchor_rows", "anchor_floors")).alias("a")).select(
        (F.col("block") + F.col("a.anchor_rows")).alias("anchor"),
        F.get("ids", F.col("a.anchor_rows").cast("int")).alias("anchor_id"),
        "label",
        F.slice("vectors", (F.col("a.anchor_rows") * width + 1).cast("int"), width).alias("vector"),
        F.array("a.anchor_floors").alias("lows"),
        F.array(F.lit(_MOST)).alias("highs"),
    )
    best = _search(anchors.drop("anchor_id"), groups, blocks, parts, positives, same_label=True).where("score >= 0").checkpoint()
    share = F.col("score").cast("decimal(20,0)") / 100
    windows = best.select(
        "anchor",
        F.struct(
            "rank",
            F.ceil(share * least_percent).cast("long").alias("low"),
            F.floor(share * most_percent).cast("long").alias("high"),
        ).alias("w"),
    )
    windows = windows.groupBy("anchor").agg(F.sort_array(F.collect_list("w")).alias("w"))
    again = anchors.drop("lows", "highs").join(windows, "anchor")
    asked = again.select("anchor", "label", "vector", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = _search(asked, groups, blocks, parts, negatives, same_label=False)
    negatives_of = found.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("candidate").alias("negative_id"), F.col("score").alias("negative_score"))
    positives_of = best.select("anchor", F.col("rank").alias("place"), F.col("candidate").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select("anchor", "anchor_id")
    return negatives_of.join(positives_of, ["anchor", "place"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
