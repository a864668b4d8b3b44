"""Benchmark items quoted in documents, found by SimHash windows.

Every window of a document as long as a benchmark item gets a 64-bit SimHash of its
words. An index over four 16-bit blocks, each allowed one differing bit, returns every
item fingerprint within ``RADIUS`` bits of the window's: of more than three and fewer
than eight differing bits spread over four blocks, some block holds at most one. The
candidates are then compared exactly, by the five-word shingles they have in common,
weighted by how often each occurs.

An item is fingerprinted over several windows side by side, one more than the edits of
a quote that is still similar enough can touch, so that one of them is always quoted
unchanged. Window lengths follow a ladder, so one pass serves all items of similar length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.words import SHINGLE_WORDS, Words, text_blocks, words
from lakeops.operators.joins import broadcast_if_small
from lakeops.session import stored

MIN_SIMILARITY = 0.8
RADIUS = 7
BLOCK_BITS = 16
LADDER_RATIO = 1.15
LONGEST_WINDOW = 120
ITEM_BLOCK_CHARS = 4_000_000

_LANES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)


def window_length(n_words: int) -> int:
    """The ladder's longest window that fits into ``n_words`` words."""
    length = SHINGLE_WORDS
    while (longer := max(length + 1, int(length * LADDER_RATIO))) <= min(n_words, LONGEST_WINDOW):
        length = longer
    return length


def window_count(n_words: int) -> int:
    """One more than the windows that edits can touch in a quote of ``n_words`` words
    with a similarity of ``MIN_SIMILARITY``.

    Changing the first or last word costs one shingle, any run of words further inside
    four more than its length; a run of two can touch two windows.
    """
    lost = int((n_words - SHINGLE_WORDS + 1) * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) + 1e-6)
    runs, rest = divmod(max(lost - 2, 0), SHINGLE_WORDS + 1)
    return 1 + min(lost, 2) + 2 * runs + rest // SHINGLE_WORDS


def lane_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set hash bits, eight one-byte counters to an integer.

    The difference of two places in a row holds the counts of the words between them;
    counters of a window of up to 127 words do not run over.
    """
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for k in range(8):
        np.cumsum((hashes >> np.uint64(k)) & _LANES, out=sums[k, 1:])
    return sums


def simhashes(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words: the bits that at least half its words set."""
    out = np.zeros(max(sums.shape[1] - length, 0), np.uint64)
    lift = _LANES * np.uint64(128 - (length + 1) // 2)
    for k in range(8):
        bits = sums[k, length:] - sums[k, :-length]
        bits += lift
        bits &= _TOPS
        bits >>= np.uint64(7 - k)
        out |= bits
    return out


class ItemIndex:
    """Fingerprints of a block of benchmark items, by window length and bit block."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.shingles = [Counter(_shingles(w)) for _, w in items]
        found = defaultdict(list)
        for item, (_, w) in enumerate(items):
            length = window_length(len(w) // window_count(len(w)))
            prints = simhashes(lane_sums(w), length)
            steps = len(w) // length
            for at in sorted({i * (len(w) - length) // max(steps - 1, 1) for i in range(steps)}):
                found[length].append((prints[at], item, at))
        flips = np.array([0] + [1 << b for b in range(BLOCK_BITS)], np.uint64)
        self.lengths = {}
        for length, rows in found.items():
            prints, item, at = (np.array(x) for x in zip(*rows))
            tables = []
            for shift in range(0, 64, BLOCK_BITS):
                values = (((prints >> np.uint64(shift)) & np.uint64(0xFFFF))[:, None] ^ flips).ravel().astype(np.int64)
                order = np.argsort(values, kind="stable")
                heads = np.searchsorted(values[order], np.arange((1 << BLOCK_BITS) + 1)).astype(np.int32)
                tables.append((np.diff(heads) > 0, heads, (order // len(flips)).astype(np.int32)))
            self.lengths[length] = (prints, item, at, tables)

    def candidates(self, text: Words) -> set[tuple[int, int, int, int]]:
        """(differing bits, text, item, first word of the item) of all fingerprints in radius."""
        sums, left = lane_sums(text.hashes), text.left_in_text()
        out: set[tuple[int, int, int, int]] = set()
        for length, (prints, item, at, tables) in self.lengths.items():
            windows = simhashes(sums, length)
            blocks = windows.view("<u2").reshape(-1, 4)
            known = np.zeros(len(windows), bool)
            for b, (filled, _, _) in enumerate(tables):
                known |= filled[blocks[:, b]]
            places = np.flatnonzero(known)
            places = places[left[places] >= length]
            for b, (_, heads, rows) in enumerate(tables):
                values = blocks[places, b].astype(np.intp)
                n = heads[values + 1] - heads[values]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                entry = rows[np.repeat(heads[values], n) + nth]
                word = np.repeat(places, n)
                bits = np.bitwise_count(windows[word] ^ prints[entry])
                near = bits <= RADIUS
                word, entry = word[near], entry[near]
                owner = np.searchsorted(text.bounds, word, side="right") - 1
                start = word - text.bounds[owner] - at[entry]
                out.update(zip(bits[near].tolist(), owner.tolist(), item[entry].tolist(), start.tolist()))
        return out

    def matches(self, text: Words) -> Iterator[tuple[int, int, int, float]]:
        """(text, item id, first word, similarity) of each text's items, at their best place."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        shingles = text.shingles()
        for _, owner, item, start in sorted(self.candidates(text)):
            if best.get((owner, item), (0.0, 0))[0] == 1.0:
                continue
            last = start + len(self.items[item][1]) - SHINGLE_WORDS
            window = shingles.text(owner)[max(start, 0) : max(last + 1, 0)]
            similarity = weighted_similarity(self.shingles[item], Counter(window.tolist()))
            if similarity >= MIN_SIMILARITY:
                best[owner, item] = max(best.get((owner, item), (0.0, 0)), (similarity, -max(start, 0)))
        for (owner, item), (similarity, start) in sorted(best.items()):
            yield owner, self.items[item][0], -start, similarity


def _shingles(hashes: np.ndarray) -> list[int]:
    return Words(hashes, np.array([0, len(hashes)])).shingles().hashes.tolist()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared occurrences of shingles over all occurrences, each shared one counted once."""
    shared = (a & b).total()
    return shared / max(a.total() + b.total() - shared, 1)


def _searcher(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "row_id", "item_id", "first_word", "similarity"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", 1 << 19):
                rows = list(index.matches(words(block.column("text"))))
                owner = pa.array([r[0] for r in rows], pa.int64())
                columns = [block.column("doc_id").take(owner), block.column("row_id").take(owner)]
                columns += [pa.array([r[i] for r in rows], types[i + 1]) for i in (1, 2, 3)]
                yield pa.record_batch(columns, names)

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, row_key: Column | None = None) -> DataFrame:
    """One row (doc_id, row_id, item_id, first_word, similarity) per document row and
    benchmark item it quotes; documents without a match have no row.

    ``docs`` needs ``doc_id`` and ``text``; ``row_key``, a number, tells rows of equal id
    apart in ``row_id``, which is null without it. ``benchmark`` needs ``item_id`` and
    ``text``. Items of under five words, null or empty ones included, cannot be told from
    ordinary phrases and are left out. Equal items each get their own rows.

    The documents are never shuffled. The benchmark goes to the tasks in blocks of
    about ``ITEM_BLOCK_CHARS`` characters, one pass over the documents for each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / ITEM_BLOCK_CHARS))
    rows = docs.select("doc_id", (F.lit(None) if row_key is None else row_key).cast("long").alias("row_id"), "text")
    schema = "doc_id long, row_id long, item_id long, first_word long, similarity double"
    out = spark.createDataFrame([], schema)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        hashed = words(pa.array([r["text"] for r in block], pa.string()))
        usable = [(r["item_id"], hashed.text(i)) for i, r in enumerate(block) if len(hashed.text(i)) >= SHINGLE_WORDS]
        if usable:
            out = out.unionByName(rows.mapInArrow(_searcher(ItemIndex(usable)), schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns."""
    key = F.xxhash64("text")
    found = stored(benchmark_matches(docs, benchmark, key).select("doc_id", "row_id").distinct(), "benchmark-matches")
    return docs.join(broadcast_if_small(found), docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["row_id"]), "left_anti")
