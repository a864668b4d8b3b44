"""Text quality by compression.

Two zstandard dictionaries, one built from good and one from bad labelled text, each
compress a document. Text compresses better with the dictionary it resembles, so the
difference of the compressed sizes, divided by the text's own size, tells good from bad;
repetitive text is small under either, so it gains little from the good one. A logistic
calibration turns the difference into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.labels import fold, labelled_sample

TRAINING_ROWS = 12_000
CHUNK_BYTES = 1024
CHUNKS_PER_TEXT = 8
DICTIONARY_BYTES = 112_640
SAMPLES_PER_DICTIONARY = 4
LEVEL = 3


def _chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)] or [b""]


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float] = (0.0, 0.0)

    def measure(self) -> Callable[[str], float]:
        """A function from a text to its normalised size difference.

        The text is compressed in chunks, so that the dictionaries matter for all of
        it and memory does not depend on its length.
        """
        compress = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content) if content else None
            plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, **plain).compress)

        def difference(text: str) -> float:
            chunks = _chunks(text)
            good, bad = (sum(len(c(x)) for x in chunks) for c in compress)
            return (bad - good) / max(sum(map(len, chunks)), 1)

        return difference

    def probability(self, difference: np.ndarray) -> np.ndarray:
        slope, constant = self.weights
        return 1 / (1 + np.exp(-np.clip(slope * difference + constant, -30, 30)))


def _train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of up to ``DICTIONARY_BYTES``, less where the samples are few. They are
    taken in the order of a hash, since training favours what it meets at certain places."""
    samples = sorted(samples, key=lambda x: (zlib.crc32(x), x))
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // SAMPLES_PER_DICTIONARY)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # A handful of samples cannot be trained on; they serve as they are.
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, out = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            chunks = _chunks(text)
            step = -(-len(chunks) // CHUNKS_PER_TEXT)
            out += chunks[::step]
            labels += [label] * len(chunks[::step])
        yield pa.record_batch([pa.array(labels, pa.int32()), pa.array(out, pa.binary())], ["label", "chunk"])


def _measurer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measure()
        for batch in batches:
            found = np.array([measure(t.as_py() or "") for t in batch.column("text")], float)
            kept = [c for c in batch.schema.names if c != "text"]
            columns = [batch.column(c) for c in kept] + [pa.array(found), pa.array(model.probability(found))]
            yield pa.record_batch(columns, [*kept, "difference", "score"])

    return measured


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and constant of a ridge logistic regression, by Newton steps.

    Values beyond the medians of the two classes count as the medians, so that a few
    wrongly labelled texts far out do not flatten the slope.
    """
    if not len(x):
        return (0.0, 0.0)
    if 0 < y.sum() < len(y):
        x = np.clip(x, *sorted((np.median(x[y == 0]), np.median(x[y == 1]))))
    centre, scale = x.mean(), x.std() + 1e-9
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    keep = ridge * len(x) * np.eye(2)
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + keep, z.T @ (p - y) + keep @ w)
    slope = w[0] / scale
    return (float(slope), float(w[1] - slope * centre))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit dictionaries and calibration on up to ``rows`` labelled documents.

    One half of them (by id) gives the dictionaries up to ``CHUNKS_PER_TEXT`` pieces of
    each text, the other half the calibration. Without labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    pieces = sample.where(half == 0).select("text", "label").mapInArrow(_sample_chunks, "label int, chunk binary")
    pieces = pieces.collect()
    good, bad = (_train_dictionary([bytes(r["chunk"]) for r in pieces if r["label"] == k]) for k in (1, 0))
    model = QualityModel(good, bad)
    schema = "label int, difference double, score double"
    seen = sample.where(half == 1).select("label", "text").mapInArrow(_measurer(model), schema).orderBy("difference", "label").collect()
    x, y = (np.array([r[c] for r in seen], float) for c in ("difference", "label"))
    return QualityModel(good, bad, _calibrate(x, y))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row (doc_id, difference, score) per document; score is the
    probability of good text, from the whole text. Null and empty texts get the score
    that the calibration gives to no text. Repeated rows give repeated results."""
    schema = "doc_id long, difference double, score double"
    return docs.select("doc_id", "text").mapInArrow(_measurer(model), schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns, unchanged."""
    measure = _measurer(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return next(measure(iter([pa.record_batch([texts], ["text"])]))).column("score")

    return docs.where(score("text") >= least)


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Score all documents with a model that has seen no label of fold ``held_out``."""
    model = train_quality(docs, labels.where(fold("doc_id", folds) != held_out))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "difference",
    )
