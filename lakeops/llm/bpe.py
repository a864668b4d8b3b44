"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The tree's leaves hold the merge rank of each adjacent pair of symbols and every inner
node the smaller of its children, so the root names the leftmost pair of lowest rank. A
merge changes at most three leaves, each updated in logarithmic time, until no pair can
be merged. Every word has its own tree; the trees of a block's new words take their
steps together, as rows of numpy arrays.

Tokens and ids are those of a word-level BPE vocabulary file in the JSON format of the
``tokenizers`` library (byte-level symbols, lower case, a suffix on the last symbol of
a word).
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeops.llm.words import text_blocks

CACHED_RUNS = 300_000
# The more words a block has, the more of them each step of the trees serves.
BLOCK_BYTES = 1 << 20
# Characters that str.split() takes for white space although Unicode does not.
SEPARATOR_CONTROLS = regex.compile("[\x1c-\x1f]")
NONE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is a visible
    Latin-1 character, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class PairTrees:
    """One segment tree per row, each over ``leaves.shape[1]`` leaves, a power of two."""

    def __init__(self, leaves: np.ndarray):
        self.levels = [leaves]
        while self.levels[-1].shape[1] > 1:
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:, ::2], below[:, 1::2]))
        self.roots = self.levels[-1][:, 0]

    def put(self, rows: np.ndarray, places: np.ndarray, values: np.ndarray | int) -> None:
        """Set one leaf in each of ``rows`` and the nodes above it."""
        self.levels[0][rows, places] = values
        for below, level in zip(self.levels, self.levels[1:]):
            low = np.minimum(below[rows, places], below[rows, places ^ 1])
            places = places >> 1
            level[rows, places] = low


class Merges:
    """The merge list of a vocabulary, by pairs of token ids."""

    def __init__(self, pairs: list[list[str]], ids: dict[str, int]):
        codes = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(codes)
        self.codes = codes[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """rank * width + place for each pair, so that the smallest is also the leftmost;
        ``NONE`` for pairs that do not merge."""
        codes = left << 32 | (right & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at] * width + places, NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of symbol ids until no pair is left. Rows are padded with -1,
        to one more than a power of two; merged-away places become -1."""
        width = symbols.shape[1] - 1
        place = np.arange(width)
        trees = PairTrees(self.leaves(symbols[:, :-1], symbols[:, 1:], place, width))
        after = np.tile(np.arange(1, width + 3), (len(symbols), 1))
        before = after - 2
        symbols = np.column_stack([symbols, np.full(len(symbols), -1)])
        while len(rows := np.flatnonzero(trees.roots != NONE)):
            rank, a = np.divmod(trees.roots[rows], width)
            b = after[rows, a]
            c = after[rows, b]
            merged = self.merged[rank]
            symbols[rows, a] = merged
            symbols[rows, b] = -1
            after[rows, a] = c
            before[rows, c] = a
            inner = b < width
            trees.put(rows[inner], b[inner], NONE)
            trees.put(rows, a, self.leaves(merged, symbols[rows, c], a, width))
            z = before[rows, a]
            has = z >= 0
            rows, z = rows[has], z[has]
            trees.put(rows, z, self.leaves(symbols[rows, z], merged[has], z, width))
        return symbols[:, :-1]


class Encoder:
    """Encodes and decodes texts by one vocabulary file.

    Runs of characters without white space are encoded when first met and remembered
    as the bytes of their int32 token ids, up to ``CACHED_RUNS`` of them at a time.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        ids, suffix = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.merges = Merges(data["model"]["merges"], ids)
        self.inner = np.array([ids[s] for s in byte_symbols()])
        self.last = np.array([ids[s + suffix] for s in byte_symbols()])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({names})") if names else None
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The file's \s is white space as Unicode defines it. A line feed separates runs.
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}") + "|\n")
        # Special tokens are known from the start, under names that no run can have.
        self.fixed = {f"\n{name}": np.int32(i).tobytes() for name, i in self.special.items()}
        self.known = dict(self.fixed)

    def learn(self, runs: set[str]) -> None:
        """Encode the runs not yet known, all together."""
        new = sorted(runs - self.known.keys())
        if not new:
            return
        if len(self.known) + len(new) > CACHED_RUNS:
            self.known = dict(self.fixed)
            new = sorted(runs - self.known.keys())
        data = np.frombuffer(" ".join(self.words.findall("\n".join(new) + "\n")).encode() + b" ", np.uint8)
        ends = np.flatnonzero(data == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        breaks = data[starts] == 10
        starts, sizes, run_of = starts[~breaks], (ends - starts)[~breaks], np.cumsum(breaks)[~breaks]
        symbols = self.inner[data]
        symbols[starts + sizes - 1] = self.last[data[starts + sizes - 1]]
        counts = np.zeros(len(symbols), bool)
        widths = np.where(sizes > 1, 1 << np.ceil(np.log2(np.maximum(sizes - 1, 1))).astype(np.int64), 0)
        for width in np.unique(widths):
            some = np.flatnonzero(widths == width)
            places = starts[some, None] + np.arange(width + 1)
            inside = np.arange(width + 1) < sizes[some, None]
            if width:
                rows = np.where(inside, symbols[np.where(inside, places, 0)], -1)
                symbols[places[inside]] = self.merges.apply(rows)[inside]
            counts[places[inside]] = symbols[places[inside]] >= 0
        ids = symbols[counts].astype(np.int32).tobytes()
        per_word = np.add.reduceat(counts, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
        stops = 4 * np.cumsum(np.bincount(run_of, per_word, len(new)).astype(np.int64))
        start = 0
        for run, stop in zip(new, stops.tolist()):
            self.known[run] = ids[start:stop]
            start = stop

    def _runs(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if SEPARATOR_CONTROLS.search(text):
            return [r for r in regex.split(r"\p{White_Space}+", text) if r]
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. The names of special tokens in a text become those tokens."""
        parts = [self.cut.split(t) if self.cut and "<" in t else [t] for t in texts]
        runs = [[r for p in text for r in ([f"\n{p}"] if p in self.special else self._runs(p))] for text in parts]
        self.learn(set().union(*runs))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32) for text in runs]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens, special ones too, joined by spaces; the format defines no closer inverse."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, from any path that Spark's readers can open or a
    local one on the machine that starts the job."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def _encoder(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                ids = encoder.encode([t or "" for t in block.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.decode(x) for x in ids], pa.string())
                kept = [c for c in block.schema.names if c != "text"]
                yield pa.record_batch([*(block.column(c) for c in kept), tokens, decoded], [*kept, "token_ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """One row (doc_id, token_ids, decoded) per document, from its whole text.

    ``definition`` is the text of the vocabulary file. Null texts count as empty and
    have no tokens; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select("doc_id", "text").mapInArrow(_encoder(shared), "doc_id long, token_ids array<int>, decoded string")
