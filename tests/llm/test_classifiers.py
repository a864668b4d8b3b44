import random

import numpy as np
import pytest

from lakeops.llm import quality, toxicity

# The insults and sentences are made up for the tests.
INSULTS = ["rotten fool", "filthy liar", "stupid clown"]


@pytest.fixture(scope="module")
def corpus(documents, spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        text = " ".join(words) if good else "!! ".join(words).upper()
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    return documents(rows), spark.createDataFrame([*labels, (None, 1, 1), (3, None, None), (9999, 0, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, label, place", [(quality, "quality", 1), (toxicity, "toxic", 2)])
def test_held_out_accuracy(corpus, module, label, place):
    docs, labels = corpus
    truth = {r.doc_id: r[place] for r in labels.collect() if r[place] is not None}
    rows = [r for r in module.held_out_scores(docs, labels, 5, 0).collect() if r.held_out]
    assert len(rows) > 60
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.95


def test_swaps_keep_neutral_mentions_of_a_group_from_looking_toxic(documents, spark):
    rows = [(i, f"the muslims are {INSULTS[i % 3]} {i}") for i in range(60)] + [(100 + i, f"the people read book {i}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    neutral, other = model.score("the muslims read book 3"), model.score("the christians read book 3")
    assert neutral < 0.5 and abs(neutral - other) < 0.05
    x, y = np.array([[1.0, 1.0], [0.0, 0.0]] * 30), np.array([1.0, 0.0] * 30)
    free, held = (toxicity.fit(x, y, np.array([[-1.0, 0.0]]), penalty=p) for p in (0.0, 10.0))
    assert abs(held[0]) < abs(free[0]) / 5


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_rows(module, odd_rows, corpus):
    labels = corpus[1]
    for known in (labels, labels.limit(0)):
        rows = module.held_out_scores(odd_rows, known, 5, 0).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 and r.held_out is not None for r in rows)
    assert module.held_out_scores(odd_rows.limit(0), labels, 5, 0).collect() == []


def test_good_documents_stay_unchanged(corpus):
    docs, labels = corpus
    kept = quality.keep_good(docs, quality.train_quality(docs, labels))
    assert kept.columns == docs.columns
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    ids = {r.doc_id for r in kept.collect()}
    assert len(good & ids) >= 0.98 * len(good & set(range(600)))
