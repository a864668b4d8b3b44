import random
import re

import pytest

from lakeops.llm import repeats
from lakeops.llm.repeats import cut_repeats


def brute_force(rows, window=50):
    """Compares every window with the windows of all documents."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ids = [float("inf") if doc is None else doc for doc, _ in rows]
    owner = {}
    for doc, found in zip(ids, split):
        for i in range(len(found) - window + 1):
            key = tuple(found[i : i + window])
            owner[key] = min(doc, owner.get(key, doc))
    out = []
    for (doc_id, _), doc, found in zip(rows, ids, split):
        cut = set()
        for i in range(len(found) - window + 1):
            if owner[tuple(found[i : i + window])] < doc:
                cut.update(range(i, i + window))
        out.append((str(doc_id), " ".join(w for i, w in enumerate(found) if i not in cut), len(found), len(cut)))
    return sorted(out)


def result(documents, rows):
    return sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in cut_repeats(documents(rows)).collect())


def corpus(seed):
    """Made-up texts with copies, edited copies and passages of about a window's length."""
    rng = random.Random(seed)
    new = lambda n: [rng.choice("aé.Bc") + str(rng.randrange(60)) for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 90, 200)]
    rows = []
    for i in range(120):
        text = new(rng.randrange(80)) + rng.choice(shared) + new(rng.randrange(80)) + rng.choice(shared)[: rng.choice([48, 50, 70])]
        if rows and i % 4 == 0:
            text = rng.choice(rows)[1].split()
        if i % 3 == 0:
            text[rng.randrange(len(text))] = "edited"
        rows.append((1000 - i if i % 2 else i, rng.choice([" ", "\n", " \t"]).join(text)))
    return rows


@pytest.mark.parametrize("limits", [{}, {"TREE_PASSAGES": 3}, {"TREE_WORDS": 500}])
def test_equals_brute_force(documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    rows = corpus(len(limits))
    want = brute_force(rows)
    assert sum(r[3] > 0 for r in want) > 50
    assert result(documents, rows) == want


def test_odd_rows(documents, odd_rows):
    rows = [(r.doc_id, r.text) for r in odd_rows.collect()]
    long = rows[-1][1]
    assert result(documents, rows) == brute_force(rows)
    rows += [(5, long), (6, long), (None, long), (None, long.upper()), (7, "x y " * 60), (8, "x y " * 60), (9, "z " * 120)]
    assert result(documents, rows) == brute_force(rows)
    assert result(documents, []) == []
