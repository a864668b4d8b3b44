"""Cutting long passages that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document, words being separated by white
space. Every word is cut that lies in a window which also stands in a document with a
smaller id. The windows come from suffix trees, cut off at the depth of a window: two
windows are equal when their suffixes meet in one node of that depth.

No single machine could hold the tree of a corpus, so suffixes are split by prefixes. The
windows of a text are gathered into passages of neighbours that share their least
``PREFIX``-word sequence, which is their prefix: equal windows always share it, wherever
they stand. Prefixes of one document alone have no repeats and go first. Then the different
passages of a prefix are put into one tree, many prefixes to a tree while it fits into
memory. A prefix with more than ``TREE_PASSAGES`` of them gets longer, up to a whole window,
and a node of that depth needs no tree. Copies of a passage count once, by their first
document, so groups of copies of any size stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.words import mix, text_blocks, words
from lakeops.session import ensure_checkpoint_dir, stored

WINDOW = 50
PREFIX = 16
TREE_PASSAGES = 5_000
TREE_WORDS = 1 << 20

_LAST_ID = (1 << 63) - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODE = np.arange(256)
_IS_WORD = (_CODE != 32) & ((_CODE < 9) | (_CODE > 13))
_BYTE_VALUE = mix((_CODE + 1).astype(np.uint64) * _STEP)


class Sequences:
    """Hashes of any stretches of a row of words."""

    def __init__(self, hashes: np.ndarray):
        powers = np.ones((2, len(hashes) + 1), np.uint64)
        np.multiply.accumulate(np.full(len(hashes), _STEP), out=powers[0, 1:])
        np.multiply.accumulate(np.full(len(hashes), _BACK), out=powers[1, 1:])
        self.back = powers[1]
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers[0, :-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive values the place of the least, the first of equal ones."""
    least, place, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        size += step
    return place


def _passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each text: prefix, hash of the whole passage, and where it starts."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            found = words(block.column("text"), _IS_WORD, _BYTE_VALUE)
            starts = np.flatnonzero(found.left_in_text() >= WINDOW)
            if not len(starts):
                continue
            sequences = Sequences(found.hashes)
            at = np.arange(len(found.hashes) - PREFIX + 1)
            prefixes = sequences.hash(at, at + PREFIX)
            place = _least_places(prefixes, WINDOW - PREFIX + 1)[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(place) != 0) | (np.diff(starts) != 1)
            first, place = starts[new], place[new]
            count = np.diff(np.append(np.flatnonzero(new), len(starts)))
            whole = sequences.hash(first, first + count + WINDOW - 1)
            shape = (count << 8 | (place - first)).astype(np.uint64)
            row = np.searchsorted(found.bounds, first, side="right") - 1
            owner = pa.array(row)
            yield pa.record_batch(
                [
                    pa.array(prefixes[place].view(np.int64)),
                    pa.array(mix(whole + mix(shape)).view(np.int64)),
                    block.column("doc").take(owner),
                    block.column("text_key").take(owner),
                    pa.array((first - found.bounds[row]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                ],
                ["prefix", "passage", "doc", "text_key", "start", "windows"],
            )


def _spell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of wanted passages. Where the prefix is too frequent, each window becomes a
    row of its own, with the hash of all its words as its prefix and ``window`` as its number."""
    schema = pa.schema([("prefix", pa.int64()), ("passage", pa.int64()), ("doc", pa.int64()), ("window", pa.int32()), ("words", pa.list_(pa.int64()))])
    for batch in batches:
        for block in text_blocks(batch, "text"):
            found = words(block.column("text"), _IS_WORD, _BYTE_VALUE)
            rows = []
            for i, (doc, wanted) in enumerate(zip(block.column("doc").to_pylist(), block.column("wanted").to_pylist())):
                text = found.text(i)
                sequences = Sequences(text) if any(w["frequent"] for w in wanted) else None
                for w in wanted:
                    start, count = w["start"], w["windows"]
                    if w["frequent"]:
                        at = start + np.arange(count)
                        hashes = sequences.hash(at, at + WINDOW).view(np.int64).tolist()
                        rows += [(h, w["passage"], doc, k, None) for k, h in enumerate(hashes)]
                    else:
                        spelled = text[start : start + count + WINDOW - 1].view(np.int64)
                        rows.append((w["prefix"], w["passage"], doc, None, spelled))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def first_owners(spelled: np.ndarray, bounds: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of some passages, in order, the smallest document that has it.

    The suffix tree of the passages is built from the root down, doubling the depth with
    each step: a node is known by the nodes of its first and its second half. Suffixes
    below one node of the depth of a window begin with the same window.
    """
    node = np.unique(spelled, return_inverse=True)[1]
    depth = 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        node = np.unique(node[:-step] * np.int64(len(spelled)) + node[step:], return_inverse=True)[1]
        depth += step
    counts = np.diff(bounds) - WINDOW + 1
    starts = np.arange(counts.sum()) + np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    leaves = node[starts]
    least = np.full(len(spelled), _LAST_ID)
    np.minimum.at(least, leaves, np.repeat(docs, counts))
    return least[leaves]


def _tree_batches(batches: Iterator[pa.RecordBatch], tree_words: int) -> Iterator[pa.RecordBatch]:
    """Owners of the windows of all passages. Rows come in the order of their prefixes;
    whole prefixes are gathered until a tree has ``tree_words`` words."""

    def tree(rows: pa.Table) -> pa.RecordBatch:
        spelled = rows["words"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(spelled.value_lengths().to_numpy())])
        owners = first_owners(spelled.flatten().to_numpy(), bounds, rows["doc"].to_numpy())
        ends = np.concatenate([[0], np.cumsum(np.diff(bounds) - WINDOW + 1)]).astype(np.int32)
        return pa.record_batch([rows["passage"].combine_chunks(), pa.ListArray.from_arrays(pa.array(ends), pa.array(owners))], ["passage", "owners"])

    held, size = [], 0
    for batch in batches:
        prefixes = batch.column("prefix").to_numpy()
        cuts = np.flatnonzero(np.diff(prefixes)) + 1
        sizes = np.concatenate([[0], np.cumsum(batch.column("words").value_lengths().to_numpy())])
        start = 0
        if held and len(prefixes) and held[-1].column("prefix")[-1].as_py() != prefixes[0]:
            cuts = np.concatenate([[0], cuts])
        for cut in cuts:
            if size + sizes[cut] - sizes[start] >= tree_words:
                yield tree(pa.Table.from_batches([*held, batch.slice(start, cut - start)]))
                held, size, start = [], 0, cut
        if start < batch.num_rows:
            held.append(batch.slice(start))
            size += sizes[-1] - sizes[start]
    if held:
        yield tree(pa.Table.from_batches(held))


def _owners(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """(passage, owners): the first document of each window of each passage."""
    of_prefix = passages.groupBy("prefix").agg(F.count(F.lit(1)).alias("passages"))
    counted = passages.join(of_prefix, "prefix")
    alone = counted.where("passages = 1").select("passage", F.array_repeat("first.doc", F.col("windows")).alias("owners"))
    wanted = F.struct("prefix", "passage", "first.start", "windows", (F.col("passages") > TREE_PASSAGES).alias("frequent"))
    of_text = counted.where("passages > 1").groupBy("first.doc", "first.text_key").agg(F.collect_list(wanted).alias("wanted"))
    spelled = texts.join(of_text, ["doc", "text_key"]).select("doc", "text", "wanted")
    spelled = spelled.mapInArrow(_spell_batches, "prefix long, passage long, doc long, window int, words array<long>").checkpoint()
    short = spelled.where("window IS NULL").repartition("prefix").sortWithinPartitions("prefix")
    trees = short.mapInArrow(partial(_tree_batches, tree_words=TREE_WORDS), "passage long, owners array<long>")
    long = spelled.where("window IS NOT NULL").select("prefix", "passage", "doc", "window")
    nodes = long.groupBy("prefix").agg(F.min("doc").alias("owner"))
    each = F.array_sort(F.collect_set(F.struct("window", "owner")))
    single = long.join(nodes, "prefix").groupBy("passage").agg(each["owner"].alias("owners"))
    return alone.unionByName(trees.unionByName(single).dropDuplicates(["passage"]))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
            kept = (text or "").encode().split()
            n = len(kept)
            if starts:
                edges = np.zeros(n + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.subtract.at(edges, np.add(starts, WINDOW), 1)
                kept = [kept[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((b" ".join(kept).decode(), n, n - len(kept)))
        if rows:
            text, n_words, n_removed = zip(*rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(text), pa.array(n_words), pa.array(n_removed)], ["doc_id", "text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages of ``WINDOW`` words and more that a document with
    a smaller id has: (doc_id, text, n_words, n_removed), the remaining words joined by one
    space.

    Windows are judged on the input, not on what is left of it. A passage that one document
    repeats stays in it. Null texts have no words. Null ids count as larger than all others;
    rows of equal id do not cut each other, and repeated rows give repeated results. ``docs``
    needs ``doc_id`` and ``text``; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    schema = "prefix long, passage long, doc long, text_key long, start int, windows int"
    found = texts.select("doc", "text_key", "text").mapInArrow(_passage_batches, schema)
    spread = found.groupBy("prefix").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
    several = stored(spread.where("least < most").select("prefix"), "shared-prefixes")
    shared = found.join(several, "prefix").checkpoint()
    first = F.min(F.struct("doc", "text_key", "start")).alias("first")
    passages = shared.groupBy("passage").agg(F.first("prefix").alias("prefix"), F.first("windows").alias("windows"), first)
    owned = shared.join(_owners(passages, texts.drop("doc_id")), "passage")
    later = F.filter(F.sequence(F.lit(0), F.col("windows") - 1), lambda i: F.get("owners", i) < F.col("doc"))
    starts = owned.select("doc", "text_key", F.transform(later, lambda i: i + F.col("start")).alias("starts")).where(F.size("starts") > 0)
    cuts = starts.groupBy("doc", "text_key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    dealt = texts.join(cuts, ["doc", "text_key"], "left").select("doc_id", "text", "starts")
    return dealt.mapInArrow(_cut_batches, "doc_id long, text string, n_words long, n_removed long")
