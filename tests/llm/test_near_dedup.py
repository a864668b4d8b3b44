import itertools
import random

import numpy as np

from lakeops.llm import near_dedup
from lakeops.llm.near_dedup import aligned_similarity, drop_near_duplicates, near_duplicate_classes


def _edited(words, rng, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.random()}"
    return words


def _jaccard(a, b):
    a, b = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return len(a & b) / len(a | b)


def test_classes_match_brute_force(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(300)]
        texts.append(" ".join(base))
        texts += [" ".join(_edited(base, rng, edits)) for edits in (1, 3, 5, 20, 60)]
    texts += texts[:3]
    rows = near_duplicate_classes(documents(list(enumerate(texts)))).collect()
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if _jaccard(texts[a], texts[b]) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))


def test_copies_similar_only_to_their_original(documents):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for i in range(300):
        first, second = rng.sample(range(100), 2)
        texts.append(" ".join(f"new{i}at{j}" if j in (first, second) else w for j, w in enumerate(base)))
    assert all(_jaccard(texts[0], t) >= 0.8 for t in texts)
    rows = near_duplicate_classes(documents(list(enumerate(texts)))).collect()
    assert {r.class_id for r in rows} == {0}


def test_crowded_buckets_are_divided(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 20)
    monkeypatch.setattr(near_dedup, "PART_ROWS", 15)
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    texts, group = [], []
    for i in range(200):
        own = [f"own{i}word{j}" for j in range(60)]
        for copy in range(1 + i % 2):
            texts.append(" ".join(_edited(shared + own, rng, copy)))
            group.append(len(texts) - 1 - copy)
    rows = near_duplicate_classes(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(group))


def test_similar_texts_of_a_crowded_bucket_stay_together(documents, monkeypatch):
    """The two texts share four of the sixteen sketches, none of them close to another."""
    monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 1)
    rng = random.Random(22196)
    base = [f"w{i}" for i in range(100)]
    copy = list(base)
    for at in rng.sample(range(5, 95), 2):
        copy[at] = "new22196"
    rows = near_duplicate_classes(documents([(0, " ".join(base)), (1, " ".join(copy))])).collect()
    assert {r.class_id for r in rows} == {0}


def test_rarest_shingles_leave_common_ones_to_the_end():
    hashes = np.array([5, 1, 2, 3, 4, 9, 8], np.uint64)
    rare, bounds = near_dedup.rarest_shingles(hashes, np.array([0, 5, 5, 7]), np.array([1, 8], np.uint64))
    assert rare.tolist() == [2, 3, 9]
    assert bounds.tolist() == [0, 2, 2, 3]


def test_same_words_in_another_order_are_not_near(documents):
    parts = [" ".join(f"p{i}w{j}" for j in range(40)) for i in range(8)]
    rows = near_duplicate_classes(documents([(0, " ".join(parts)), (1, " ".join(reversed(parts)))])).collect()
    assert {r.class_id for r in rows} == {0, 1}


def test_alignment_of_labelled_shingles():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(a, a) == 1
    assert aligned_similarity(a, a[10:]) == 0.9
    swapped = np.concatenate([a[1:2], a[:1], a[2:]])
    assert aligned_similarity(a, swapped) == 99 / 101
    assert aligned_similarity(a, a[:0]) == 0


def test_odd_rows(odd_rows, spark):
    rows = near_duplicate_classes(odd_rows).collect()
    assert len(rows) == 9
    classes = {(r.doc_id, bytes(r.text_key)): r.class_id for r in rows}
    assert sorted(c for c in classes.values() if c is not None) == [1, 1, 1, 3, 4, 4, 5]
    kept = drop_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [
        (0, "some "), (1, ""), (3, " \n\t"), (4, "a b"), (4, "other"), (5, "word0"),
    ]
    assert near_duplicate_classes(odd_rows.limit(0)).collect() == []
