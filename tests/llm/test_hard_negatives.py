import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeops.llm import hard_negatives as module
from lakeops.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string, anchor int, vector string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    """All scores of every anchor, in plain integers."""
    usable = {
        (i, label, tuple(math.floor(256 * x) for x in v))
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for anchor in (r for r in usable if is_anchor(r[0])):
        ranked = sorted((-sum(x * y for x, y in zip(anchor[2], r[2])), r[0], r[1]) for r in usable if r != anchor)
        own = [r for r in ranked if r[2] == anchor[1]][:positives]
        for score, positive, _ in own:
            fits = [r for r in ranked if r[2] != anchor[1] and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            out += [(anchor[0], positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fits)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 7, "y") for r in rows], SCHEMA)


def mined(spark, rows):
    return sorted(tuple(r) for r in hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0).collect())


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-8, 9) / 8 for _ in range(6)], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(40)]
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 500
    assert mined(spark, rows) == want
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    monkeypatch.setattr(module, "GROUP_ANCHORS", 10)
    monkeypatch.setattr(module, "GROUP_BLOCKS", 4)
    assert mined(spark, rows) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (5, [1.0], 1), (1, [0.5, 0.5, 3.0], 1), (2, [0.5, 0.25], 2),
        (3, None, 1), (4, [1.0, None], 1), (6, [nan, 1.0], 2), (7, [1.0, inf], 2), (8, [0.5, 0.25], None),
        (None, [1.0, 1.0], 2), (9, [], 2), (10, [0.25, 0.0], 3), (15, [], 3), (11, [3e38, 3e38], 4), (20, [3e38, -1.0], 4),
    ]
    small = [r for r in rows if r[0] not in (11, 20)]
    assert mined(spark, small) == brute_force(small, lambda i: i % 5 == 0) != []
    assert mined(spark, rows)
    assert mined(spark, []) == []


def test_bounds_leave_distant_blocks_unread():
    lists = pa.list_(pa.int64())
    anchors = pa.table({"anchor": [0], "label": [1], "vector": pa.array([[10, -10]], lists), "lows": pa.array([[150]], lists), "highs": pa.array([[190]], lists)})
    blocks = pa.table({"block": [5, 6, 7], "of_label": [2, 2, 1], "least": pa.array([[0, 0], [0, -10], [0, -10]], lists), "most": pa.array([[14, 5], [10, 0], [10, 0]], lists)})
    assert module._choose_blocks(anchors, blocks, same_label=False)["block"].to_pylist() == [6]


def test_the_curve_moves_one_cell_at_a_time():
    for dims in (1, 2, 3, 5):
        grid = np.array(list(product(range(4), repeat=dims)), np.uint8)
        keys = [k.tobytes() for k in module.curve_keys(grid)]
        walk = grid[sorted(range(len(grid)), key=keys.__getitem__)].astype(int)
        assert len(set(keys)) == len(grid)
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
