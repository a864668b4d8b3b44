import hashlib

from lakeops.llm.fingerprints import edited_fingerprints, likeness, with_fingerprint, with_next


def test_likeness_follows_the_shared_shingles(documents):
    words = [f"w{i}" for i in range(1204)]
    texts = [(i, " ".join(words[:600] if i == 0 else words[60 * i : 60 * i + 600])) for i in range(11)]
    prints = with_fingerprint(documents(texts), "text", "print").select("doc_id", "print")
    first = prints.where("doc_id = 0").selectExpr("print AS other")
    rows = prints.join(first).select("doc_id", likeness("print", "other").alias("likeness")).collect()
    for r in rows:
        shared = max(0, 596 - 60 * r.doc_id)
        assert abs(r.likeness - shared / (2 * 596 - shared)) < 0.15
    assert {r.likeness for r in rows if r.doc_id == 0} == {1.0}


def test_next_document_across_ranges(documents):
    docs = documents([(i * i, f"text {i}") for i in range(100)])
    rows = with_next(docs, ["doc_id"], rows_per_range=7).collect()
    ids = sorted((i * i for i in range(100)), reverse=True)
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(ids, [*ids[1:], ids[0]]))


def test_edited_text(documents):
    rows = edited_fingerprints(documents([(3, "abcdé"), (2, "x"), (1, "same text"), (0, "same text")])).collect()
    expected = {3: "abcx", 2: "x", 1: "same same", 0: "same abcd"}
    assert {r.doc_id: r.edited_sha256 for r in rows} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in expected.items()}
    assert {r.doc_id: r.n_chars for r in rows} == {3: 5, 2: 1, 1: 9, 0: 9}
    assert len({r.fingerprint for r in rows}) == 3 and {r.near_next for r in rows if r.doc_id == 1} == {1.0}


def test_odd_rows(odd_rows):
    rows = edited_fingerprints(odd_rows).collect()
    assert len(rows) == 9 and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 2, 3)}) == 1
    assert edited_fingerprints(odd_rows.limit(0)).collect() == []
