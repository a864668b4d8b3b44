"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of digits, ASCII letters (compared in lower case) and
characters outside ASCII. Hashes depend on the word alone, so they agree between
tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    lower = np.where((code >= 65) & (code <= 90), code + 32, code)
    is_word = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    return is_word, mix((lower + 1).astype(np.uint64) * _STEP)


IS_WORD, BYTE_VALUE = _byte_tables()


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _power_table(int(base), max(2 * BLOCK_BYTES, 1 << n.bit_length()))[:n]


class Words:
    """Word hashes of a sequence of texts.

    ``hashes`` holds the words of all texts in order; text ``i`` owns
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes = hashes
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]

    def left_in_text(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))

    def shingles(self, k: int = SHINGLE_WORDS) -> "Words":
        """Hashes of every ``k`` consecutive words of each text, in the same layout.

        A text of 1 to ``k - 1`` words has one shingle, of all its words.
        """
        n = np.diff(self.bounds)
        left = self.left_in_text()
        total = np.zeros(len(self.hashes), np.uint64)
        for j in range(min(k, int(n.max(initial=0)))):
            part = self.hashes[j:] * mix(np.array([j + 1], np.uint64))[0]
            part[left[: len(part)] <= j] = 0
            total[: len(part)] += part
        first = left == np.repeat(n, n)
        count = np.where(n > 0, np.maximum(n - k + 1, 1), 0)
        return Words(mix(total[(left >= k) | first]), np.concatenate([[0], np.cumsum(count)]))


def words(texts: pa.Array, is_word: np.ndarray = IS_WORD, byte_value: np.ndarray = BYTE_VALUE) -> Words:
    """Hash the words of an Arrow string column; null texts have no words.

    ``is_word`` says for each byte whether it belongs to a word, ``byte_value`` gives the
    number that stands for it; bytes of equal number count as the same letter.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    first = int(ends[0])
    raw = np.frombuffer(data or b"", np.uint8, int(ends[-1]) - first, first)
    starts = ends - first
    inside = is_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(raw)]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = byte_value[raw]
    sums *= _powers(_STEP, len(raw))
    before = sums[begin]
    np.cumsum(sums, out=sums)
    hashes = (sums[stop] - sums[begin] + before) * _powers(_BACK, len(raw))[begin]
    return Words(mix(hashes), np.searchsorted(begin, starts))


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each, so
    that the arrays of one run stay small whatever the batch holds."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths.astype(np.int64)) // size
    cuts = np.flatnonzero(np.diff(run)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(run)]):
        if stop > start:
            yield batch.slice(start, stop - start)
