"""Toxicity classifier with a counterfactual penalty.

A logistic regression on the words of a text and on the stems that its words share, so
that inflected forms count together. Training also takes the labelled sentences that name a group of people, swaps the group's name for another group's or
for a neutral word, and penalises the squared change of the score. A group that the
training texts mention mostly in insults then does not make neutral mentions look
toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.labels import fold, labelled_sample

TRAINING_ROWS = 20_000
VOCABULARY = 400
MIN_TEXTS = 3
MIN_EVIDENCE = 15.0
PENALTY = 10.0
RIDGE = 0.3
STEM_LETTERS = (5, 7)

# Names for people, by kind and language; the last of each row is the neutral word.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "human"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "human"),
    ("black", "white", "asian", "hispanic", "african", "european", "human"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("mujeres", "hombres", "personas"),
    ("musulmanes", "cristianos", "judíos", "ateos", "personas"),
    ("femmes", "hommes", "gens"),
    ("musulmans", "chrétiens", "juifs", "athées", "gens"),
    ("frauen", "männer", "menschen"),
    ("muslime", "christen", "juden", "atheisten", "menschen"),
)

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+\s*")


def features(words: set[str]) -> set[str]:
    """The words, and every beginning of ``STEM_LETTERS`` letters that several of them
    share, marked with a hyphen."""
    stems = Counter([w[:k] for k in STEM_LETTERS for w in words if len(w) > k])
    return words | {f"{stem}-" for stem, n in stems.items() if n > 1}


def text_features(text: str) -> set[str]:
    return features(set(WORD.findall(text.lower())))


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Iterator[tuple[set[str], set[str]]]:
    """Features of each sentence that names a group, before and after each swap."""
    for sentence in SENTENCE.split(text.lower()):
        found = set(WORD.findall(sentence))
        for row in terms:
            for term in found.intersection(row[:-1]):
                for other in row:
                    if other != term:
                        yield features(found), features(found - {term} | {other})


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[w] for w in sorted(text_features(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, penalty: float = PENALTY, ridge: float = RIDGE) -> np.ndarray:
    """Weights, and the bias last, that minimise log loss + ridge + mean squared score
    change over the rows of ``swaps`` (word vector after a swap minus before), by
    Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    keep = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    if len(swaps):
        keep[:-1, :-1] += penalty * len(x) / len(swaps) * (swaps.T @ swaps)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(text_features(t)) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "words"])


def _telling_words(sample: DataFrame) -> list[str]:
    """Words whose presence depends on the label, by a chi-squared test on distinct texts."""
    texts = sample.groupBy("text").agg(F.max("label").alias("label"))
    totals = texts.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"] or 0
    if not toxic or toxic == n:
        return []
    found = texts.mapInArrow(_list_features, "label int, words array<string>").select("label", F.explode("words").alias("word"))
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.sum("label").alias("bad"))
    expected = F.col("texts") * toxic / n
    evidence = (F.col("bad") - expected) ** 2 / (expected * (1 - toxic / n) * (1 - (F.col("texts") - 1) / n))
    top = counts.where(F.col("texts") >= MIN_TEXTS).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    return [r["word"] for r in top.orderBy(F.desc("evidence"), "word").limit(VOCABULARY).collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to ``rows`` labelled documents (bounded, so the fit runs in one place).

    The tasks reduce each text to its telling words and its swaps before anything is
    collected. Without labels of both kinds, every text gets the share of toxic ones.
    """
    sample = labelled_sample(docs, labels, "toxic", rows).select("text", "label")
    vocabulary = sorted({*_telling_words(sample), *(t for row in IDENTITY_TERMS for t in row)})
    place = {w: i for i, w in enumerate(vocabulary)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, has, swaps = [], [], set()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                label.append(toxic)
                has.append(sorted(place[w] for w in text_features(text) & place.keys()))
                for before, after in swapped_sentences(text):
                    gone = (-1 - place[w] for w in (before - after) & place.keys())
                    swaps.add(tuple(sorted([*gone, *(place[w] for w in (after - before) & place.keys())])))
            label += [-1] * len(swaps)
            places = pa.array([*has, *map(list, sorted(swaps))], pa.list_(pa.int32()))
            yield pa.record_batch([pa.array(label, pa.int32()), places], ["label", "places"])

    seen = sample.mapInArrow(reduce, "label int, places array<int>").collect()
    seen = sorted((r["label"], tuple(r["places"])) for r in seen)
    texts = [(label, places) for label, places in seen if label >= 0]
    pairs = sorted({places for label, places in seen if label < 0})
    if not texts:
        return ToxicityModel({}, 0.0)
    x = np.zeros((len(texts), len(vocabulary)), np.float32)
    for i, (_, places) in enumerate(texts):
        x[i, list(places)] = 1
    swaps = np.zeros((len(pairs), len(vocabulary)), np.float32)
    for i, places in enumerate(pairs):
        for p in places:
            swaps[i, p if p >= 0 else -1 - p] = 1 if p >= 0 else -1
    w = fit(x, np.array([label for label, _ in texts], float), swaps)
    return ToxicityModel({t: float(v) for t, v in zip(vocabulary, w) if abs(v) > 1e-6}, float(w[-1]))


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score) per document, from its whole text; null and empty texts
    score as texts without telling words. Repeated rows give repeated results."""
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Score all documents with a model that has seen no label of fold ``held_out``."""
    model = train_toxicity(docs, labels.where(fold("doc_id", folds) != held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
