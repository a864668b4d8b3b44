import random
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeops.llm.decontamination import MIN_SIMILARITY, RADIUS, ItemIndex, benchmark_matches, drop_contaminated, weighted_similarity
from lakeops.llm.words import words


def _prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_planted_items_are_found_and_clean_documents_stay(spark, documents):
    rng = random.Random(5)
    items = [_prose(rng, n) for n in (5, 14, 33, 59, 121, 400)]
    items[4] = items[4].replace("w", "v", 1)
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short"), (92, "")], "item_id long, text string")
    rows = [(i, f"{_prose(rng, 50)}. {item.upper()}! {_prose(rng, 80)}") for i, item in enumerate(items)]
    edited = items[3].split()
    edited[30] = "changed"
    rows += [(10, f"{_prose(rng, 20)} {' '.join(edited)}"), (11, items[2])]
    rows += [(20 + i, _prose(rng, 300)) for i in range(20)]
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(documents(rows), benchmark).collect()}
    assert set(found) == {*((i, i) for i in range(len(items))), (10, 3), (11, 2)}
    assert found[2, 2].first_word == 50 and found[2, 2].similarity == 1
    assert 0.8 <= found[10, 3].similarity < 1
    kept = drop_contaminated(documents(rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(20, 40))


def test_edited_quotes_of_every_length_are_found():
    rng = random.Random(8)
    for n in range(13, 130):
        items = [_prose(rng, n).split() for _ in range(12)]
        index = ItemIndex([(i, words(pa.array([" ".join(item)])).hashes) for i, item in enumerate(items)])
        texts, expected = [], set()
        for i, item in enumerate(items):
            for places in ([0], [n - 1], [0, n - 1], [n // 2], [0, n // 2, n - 1], [n // 3, 2 * n // 3]):
                quote = ["changed" if at in places else w for at, w in enumerate(item)]
                texts.append(" ".join([_prose(rng, 9), *quote, _prose(rng, 9)]))
                a, b = (Counter(zip(*(t[k:] for k in range(5)))) for t in (item, quote))
                if weighted_similarity(a, b) >= MIN_SIMILARITY:
                    expected.add((len(texts) - 1, i))
        assert expected <= {(owner, item) for owner, item, _, _ in index.matches(words(pa.array(texts)))}


def test_every_fingerprint_in_radius_is_a_candidate():
    rng = random.Random(6)
    item = words(pa.array([_prose(rng, 60)])).hashes
    index = ItemIndex([(0, item)])
    (prints, _, _, tables), = index.lengths.values()
    for bits in range(RADIUS + 1):
        for _ in range(50):
            other = int(prints[0]) ^ sum(1 << b for b in rng.sample(range(64), bits))
            blocks = np.array([other], np.uint64).view("<u2")
            assert any(0 in rows[heads[v] : heads[v] + counts[v]] for v, (counts, heads, rows) in zip(blocks, tables))


def test_odd_rows(spark, odd_rows):
    benchmark = spark.createDataFrame([(7, "word10 word11 word12 word13 word14 word15")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word) for r in benchmark_matches(odd_rows, benchmark).collect()] == [(5, 7, 10)]
    kept = drop_contaminated(odd_rows, benchmark)
    assert kept.columns == odd_rows.columns and kept.count() == 8
    assert benchmark_matches(odd_rows, benchmark.limit(0)).collect() == []
    assert benchmark_matches(odd_rows.limit(0), benchmark).collect() == []
