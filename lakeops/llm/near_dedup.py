"""Near-duplicate documents by Order MinHash.

Each distinct text gets several sketches. A sketch takes the ``PICKS`` smallest of the
text's five-word shingles under its own hash order, each labelled with its occurrence
number, and keeps them in text order; texts that differ by few edits share sketches,
texts with the same words in another order do not. Texts that share a sketch form a
bucket, and two texts of a bucket count as near-duplicates when a banded alignment of
their shingles confirms a similarity of ``MIN_SIMILARITY``.

Each bucket is first compared with its leader, the text with most company in all its
buckets: in a group of edited copies that is the original, which the copies resemble
more than each other. Members that are not connected after that are compared with the
closest text of each other group, and then pair by pair, so no pair of a bucket stays
undecided, while large groups of copies cost rows in proportion to their size. Texts are
only read for pairs that could be similar by their marks, short bit strings that bound how
many shingles differ.

Very large buckets, as a common passage makes them, are divided by the rarest shingles of
their texts, of which similar texts always share one, so no similar pair is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.columns import unused_name
from lakeops.llm.words import mix, text_blocks, words
from lakeops.operators.joins import broadcast_if_small
from lakeops.operators.spatial import connected_components
from lakeops.session import ensure_checkpoint_dir, stored

MIN_SIMILARITY = 0.8
SKETCHES = 16
PICKS = 3
MARK_BITS = 1024
BUCKET_ROWS = 10_000
ORDER_TEXTS = 10_000
ORDER_SHINGLES = 100_000
PART_ROWS = 1_000

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE = np.uint64(0xFFFFFFFF)


def labelled(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shingle hashes made unique within each text: the n-th copy of a shingle gets a
    hash of the shingle and n."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    within = mix(hashes + owner * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(within, kind="stable")
    ranked = within[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(order))
    copy = np.empty(len(order), np.uint64)
    copy[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes ^ (copy * np.uint64(0xD6E8FEB86659FD93)))


def sketches(hashes: np.ndarray, bounds: np.ndarray, count: int = SKETCHES, picks: int = PICKS) -> np.ndarray:
    """One row of ``count`` Order MinHash sketches for each text with shingles."""
    sizes = np.diff(bounds)
    starts, sizes = bounds[:-1][sizes > 0], sizes[sizes > 0]
    out = np.empty((len(starts), count), np.uint64)
    if not len(starts):
        return out
    place = np.arange(len(hashes), dtype=np.uint64)
    for s in range(count):
        seed = mix(np.array([s + 1], np.uint64))[0]
        order = (hashes ^ seed) * (seed | np.uint64(1))
        order ^= order >> np.uint64(32)
        order *= np.uint64(0xD6E8FEB86659FD93)
        order = (order & ~_PLACE) | place
        chosen = np.full((len(starts), picks), _LAST)
        for p in range(picks):
            rows = np.flatnonzero(sizes > p)
            chosen[rows, p] = np.minimum.reduceat(order, starts)[rows] & _PLACE
            order[chosen[rows, p].astype(np.int64)] = _LAST
        chosen.sort(axis=1)
        found = chosen != _LAST
        values = np.where(found, hashes[np.where(found, chosen, 0).astype(np.int64)], 0)
        key = np.full(len(starts), seed)
        for p in range(picks):
            key = mix(key * np.uint64(31) + values[:, p])
        out[:, s] = key
    return out


def marks(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``MARK_BITS`` bits for each text: whether it has an odd number of the
    shingles that fall to the bit. Marks of two texts never differ in more bits than the
    texts have shingles that they do not share."""
    sizes = np.diff(bounds)
    out = np.zeros((len(sizes), MARK_BITS // 64), np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(MARK_BITS // 64)
    np.bitwise_xor.at(out, (np.repeat(np.arange(len(sizes)), sizes), word.astype(np.intp)), np.uint64(1) << (hashes & np.uint64(63)))
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = MIN_SIMILARITY) -> float:
    """Share of two texts' labelled shingles that one in-order alignment covers.

    With m of them aligned it is m / (len(a) + len(b) - m). The alignment stays in the
    band of shifts that a similarity of ``least`` allows; below ``least`` the result
    may be too low. Labelled shingles are unique, so the longest alignment is a
    longest increasing run of matching positions.
    """
    if not len(a) or not len(b):
        return 0.0
    total = len(a) + len(b)
    band = total * (1 - least) / (1 + least)
    if abs(len(a) - len(b)) > band:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    to = order[at]
    match = (b[to] == a) & (np.abs(to - np.arange(len(a))) <= band)
    to = to[match]
    if len(to) / (total - len(to)) >= least and np.any(to[1:] < to[:-1]):
        tails: list[int] = []
        for x in to.tolist():
            i = bisect_left(tails, x)
            tails[i : i + 1] = [x]
        to = tails
    return len(to) / (total - len(to))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            shingles = words(block.column("text")).shingles()
            has = np.diff(shingles.bounds) > 0
            hashes = labelled(shingles.hashes, shingles.bounds)
            rows = sketches(hashes, shingles.bounds).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(has * SKETCHES)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))
            bits = marks(hashes, shingles.bounds).view(np.int64)
            ends = np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1]
            columns = [block.column("doc_id"), block.column("text_key"), bands, pa.array(np.diff(shingles.bounds).astype(np.int64))]
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(bits.ravel())))
            yield pa.record_batch(columns, ["doc_id", "text_key", "bands", "shingles", "marks"])


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text_a"):
            sides = []
            for name in ("text_a", "text_b"):
                s = words(block.column(name)).shingles()
                sides.append((labelled(s.hashes, s.bounds), s.bounds))
            (a, at), (b, bt) = sides
            near = [
                aligned_similarity(a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]) >= MIN_SIMILARITY
                for i in range(block.num_rows)
            ]
            yield block.select(["src", "dst"]).filter(pa.array(near, pa.bool_()))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (src, dst) pairs of text keys whose texts align well enough. Few pairs are
    broadcast, so that only their own texts are shuffled."""
    pairs = broadcast_if_small(stored(pairs, "pairs"))
    first = texts.select(F.col("text_key").alias("src"), F.col("text").alias("text_a")).join(pairs, "src")
    second = texts.select(F.col("text_key").alias("dst"), F.col("text").alias("text_b")).join(pairs, "dst")
    return first.join(second, ["src", "dst"]).mapInArrow(_verify_batches, "src binary, dst binary").checkpoint()


def rarest_shingles(hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labelled shingles of each text that come first when those in ``common`` (sorted)
    come last, and their bounds.

    Of n shingles these are one more than a text can lack of another that is similar, so
    two texts with a similarity of ``MIN_SIMILARITY`` always have one of them in common.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, np.isin(hashes, common), owner))
    taken = np.where(sizes > 0, np.floor(sizes * (1 - MIN_SIMILARITY) + 1e-6).astype(np.int64) + 1, 0)
    first = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes) < np.repeat(taken, sizes)
    return hashes[order[first]], np.concatenate([[0], np.cumsum(taken)])


def _shingle_lists(common: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists each text's rarest shingles, or all of them without ``common``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                s = words(block.column("text")).shingles()
                hashes, bounds = labelled(s.hashes, s.bounds), s.bounds
                if common is not None:
                    hashes, bounds = rarest_shingles(hashes, bounds, common)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([block.column("text_key"), lists], ["text_key", "shingles"])

    return run


def _divided(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """One row (text_key, band, size) per text of ``crowded`` and rare shingle that others share.

    Any order of shingles that all texts agree on finds every similar pair. Which shingles
    are common, and so come last, is estimated from about ``ORDER_TEXTS`` of the texts.
    """
    crowded = stored(crowded, "crowded")
    parts = F.lit(crowded.count() // ORDER_TEXTS + 1)
    texts = texts.join(broadcast_if_small(crowded), "text_key", "left_semi")
    schema = "text_key binary, shingles array<long>"
    some = texts.where(F.pmod(F.xxhash64("text_key"), parts) == 0).mapInArrow(_shingle_lists(None), schema)
    counts = some.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where("n > 2").orderBy(F.desc("n"), "shingle").limit(ORDER_SHINGLES).toArrow()
    common = np.sort(most.column("shingle").to_numpy().view(np.uint64))
    members = texts.mapInArrow(_shingle_lists(common), schema).select("text_key", F.explode("shingles").alias("band")).checkpoint()
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(buckets, "band").select("text_key", "band", "size")


def _shared_sketches(distinct: DataFrame) -> DataFrame:
    """One row (text_key, band, size) per text and sketch that other texts share."""
    members = distinct.select("text_key", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(buckets, "band").select("text_key", "band", "size")


def _bucket_members(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """One row (band, text_key, weight) per text and bucket; weight is the number of members
    of all the text's buckets. Buckets of more than ``BUCKET_ROWS`` texts are divided."""
    crowded = shared.where(F.col("size") > BUCKET_ROWS).select("text_key").distinct()
    if not crowded.isEmpty():
        shared = shared.where(F.col("size") <= BUCKET_ROWS).unionByName(_divided(crowded, texts))
    weights = shared.groupBy("text_key").agg(F.sum("size").alias("weight"))
    return shared.select("band", "text_key").join(weights, "text_key")


def _led_pairs(members: DataFrame, distinct: DataFrame) -> DataFrame:
    """Each text with the leader of each of its buckets, the member of most weight."""
    leaders = members.groupBy("band").agg(F.max(F.struct("weight", "text_key"))["text_key"].alias("src"))
    pairs = members.join(leaders, "band").where("src != text_key").select("src", F.col("text_key").alias("dst")).distinct()
    a = distinct.select(F.col("text_key").alias("src"), F.struct("shingles", "marks").alias("a"))
    b = distinct.select(F.col("text_key").alias("dst"), F.struct("shingles", "marks").alias("b"))
    both = pairs.join(a, "src").join(b, "dst")
    return both.where(_may_be_near("a", "b")).select("src", "dst")


def _differing(a: str, b: str, words: int = MARK_BITS // 64) -> Column:
    """At most the number of shingles that only one of two texts has, from the first
    ``words`` words of their marks."""
    bits = (F.bit_count(F.get(f"{a}.marks", F.lit(i)).bitwiseXOR(F.get(f"{b}.marks", F.lit(i)))) for i in range(words))
    return sum(bits, F.lit(0))


def _may_be_near(a: str, b: str) -> Column:
    """Whether sizes and marks allow ``MIN_SIMILARITY``, cheapest tests first."""
    most = (F.col(f"{a}.shingles") + F.col(f"{b}.shingles")) * ((1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)) + 1e-6
    sizes = F.abs(F.col(f"{a}.shingles") - F.col(f"{b}.shingles")) <= most
    return sizes & (_differing(a, b, MARK_BITS // 256) <= most) & (_differing(a, b) <= most)


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (text_key, label) after every group has taken over the label of the
    heaviest group that a link joins it to, and then that one's in turn.

    That finds most connections in a few joins. The groups it leaves apart are only
    compared once more than needed; classes come from all links in the end.
    """
    first = labels.select(F.col("text_key").alias("src"), F.col("label").alias("a"))
    second = labels.select(F.col("text_key").alias("dst"), F.col("label").alias("b"))
    between = links.join(first, "src").join(second, "dst").where("a != b")
    up = between.groupBy(F.least("a", "b").alias("label")).agg(F.max(F.greatest("a", "b")).alias("up")).checkpoint()
    further = up.select(F.col("label").alias("up"), F.col("up").alias("top"))
    up = up.join(further, "up", "left").select("label", F.coalesce("top", "up").alias("up"))
    return labels.join(up, "label", "left").select("text_key", F.coalesce("up", "label").alias("label")).checkpoint()


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their group (``label``), the
    bucket's largest group (``main``) and its ``size``."""
    members = members.select("band", "text_key").join(labels, "text_key")
    counts = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    buckets = counts.groupBy("band").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups")
    )
    return members.join(buckets.where("groups > 1").drop("groups"), "band").checkpoint()


def _pairs_across(members: DataFrame, distinct: DataFrame) -> DataFrame:
    """All pairs (src, dst) of texts in one bucket but in different groups, except those
    whose marks rule out ``MIN_SIMILARITY``; with the group of dst and how many marks differ.

    One text of such a pair is always outside the main group, so pairs within that
    group are never formed. A pair that shares several buckets comes from one of them.
    Large buckets are dealt out in parts.
    """
    traits = distinct.select("text_key", "shingles", "marks")
    buckets = members.groupBy("text_key").agg(F.collect_set("band").alias("bands"))
    members = members.join(buckets, "text_key").join(traits, "text_key").withColumn("parts", F.ceil(F.col("size") / PART_ROWS).cast("int"))
    a = members.where("label != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("a")
    b = members.withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")).alias("b")
    once = (F.col("b.label") == F.col("b.main")) | (F.col("a.text_key") < F.col("b.text_key"))
    same = (F.col("a.band") == F.col("b.band")) & (F.col("a.part") == F.col("b.part"))
    least = F.col("a.band") == F.array_min(F.array_intersect("a.bands", "b.bands"))
    pairs = a.join(b, same & (F.col("a.label") != F.col("b.label")) & once & _may_be_near("a", "b") & least)
    return pairs.select(
        F.col("a.text_key").alias("src"), F.col("b.text_key").alias("dst"), F.col("b.label").alias("group"), _differing("a", "b").alias("differing")
    )


def _links(distinct: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (src, dst) of near-duplicates that connect all texts of a class, in three steps:
    texts with the leaders of their buckets, then each text that is left with the closest
    one of every other group in its bucket, then all pairs still undecided."""
    links = _similar(_led_pairs(members, distinct), texts)
    labels = _merged(members.select("text_key", F.struct("weight", "text_key").alias("label")).distinct(), links)
    left = _undecided(members, labels)
    closest = _pairs_across(left, distinct).groupBy("src", "group").agg(F.min_by("dst", F.struct("differing", "dst")).alias("dst"))
    more = _similar(closest.select("src", "dst").distinct(), texts)
    rest = _pairs_across(_undecided(left, _merged(labels, more)), distinct).select("src", "dst").distinct()
    return links.unionByName(more).unionByName(_similar(rest, texts))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_key, class_id) per document; class_id is the smallest
    doc_id of the documents connected by near-duplicate links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Equal texts,
    null texts among them, form one class. Texts without words have no near-duplicates
    besides equal ones. Repeated rows give repeated results; rows without doc_id get
    the class of their text, which is null only if no member has an id.

    Only hashes are shuffled until it is known which texts share a sketch.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), "text")
    schema = "doc_id long, text_key binary, bands array<long>, shingles long, marks array<long>"
    sketched = keyed.mapInArrow(_sketch_batches, schema).checkpoint()
    distinct = stored(sketched.groupBy("text_key").agg(*(F.first(c).alias(c) for c in ("bands", "shingles", "marks"))), "sketches")
    shared = _shared_sketches(distinct).checkpoint()

    wanted = shared.select("text_key").distinct()
    first_ids = sketched.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    sources = stored(first_ids.join(wanted, "text_key").select("doc_id", F.col("text_key").alias("_key")), "shared-texts")
    same_row = keyed["doc_id"].eqNullSafe(sources["doc_id"]) & (keyed["text_key"] == sources["_key"])
    texts = keyed.join(broadcast_if_small(sources), same_row, "left_semi").dropDuplicates(["text_key"]).select("text_key", "text").checkpoint()

    members = _bucket_members(shared, texts).checkpoint()
    links = _links(distinct, members, texts)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("text_key")).distinct()
    groups = connected_components(nodes, links, "text_key")
    grouped = first_ids.join(groups, "text_key", "left").withColumn("group", F.coalesce("component_id", "text_key"))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    classes = grouped.join(names, "group").select("text_key", "class_id")
    return sketched.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "text_key", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each class: the one with the smallest doc_id.

    All columns are kept. Repeated rows count as copies, so one of them stays. Only the
    keys of the others are shuffled, and those rows that are repeated as a whole.
    """
    rows = near_duplicate_classes(docs).groupBy("doc_id", "text_key", "class_id").agg(F.count(F.lit(1)).alias("copies"))
    chosen = F.col("doc_id").eqNullSafe(F.col("class_id"))
    others = stored(rows.where(~chosen | (F.col("copies") > 1)).select("doc_id", "text_key", chosen.alias("chosen")), "near-copies")
    others = broadcast_if_small(others)
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.unhex(F.md5(F.coalesce("text", F.lit("")))))

    def same(found: DataFrame) -> Column:
        return keyed["doc_id"].eqNullSafe(found["doc_id"]) & (keyed[key] == found["text_key"])

    repeated = broadcast_if_small(others.where("chosen"))
    once = keyed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", key])
    return keyed.join(others, same(others), "left_anti").unionByName(once).drop(key)
