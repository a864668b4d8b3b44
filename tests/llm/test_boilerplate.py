from lakeops.llm.boilerplate import boilerplate_lines, drop_boilerplate

SHARED = "Read more on our site"


def test_lines_on_many_sites_go_from_all_but_one_document(documents):
    rows = [(i, f"Own text of page {i}\n {SHARED} \nThe end", f"site{i % 10}") for i in range(30)]
    rows += [(100 + i, f"Page {i} tells this\nSeen on nine sites only", f"site{i % 9}") for i in range(30)]
    rows += [(200 + i, f"Number {i} of one site\nRepeated on one site", "site0") for i in range(30)]
    out = {r.doc_id: r for r in drop_boilerplate(documents(rows), count_as="removed_lines").collect()}
    assert len(out) == 90
    assert out[0].text == rows[0][1] and out[0].removed_lines == 0
    for i in range(1, 30):
        assert out[i].text == f"Own text of page {i}\nThe end"
        assert out[i].removed_lines == 1 and out[i].n_chars == len(out[i].text)
    assert all(out[i].text == text for i, text, _ in rows[30:])


def test_exact_counts_decide_near_the_threshold(documents):
    for sites in (39, 40, 41):
        rows = [(i, "a line for counting", f"site{i}") for i in range(sites)]
        assert boilerplate_lines(documents(rows), min_sites=40).count() == (sites >= 40)


def test_long_passages_need_few_sites(documents):
    long, shorter = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 50), ("b", 49)))
    rows = [(i, f"Page {i} begins\n{long}\n{shorter}", f"site{i % 3}") for i in range(6)]
    rows += [(10 + i, "On two sites " + long, f"site{i % 2}") for i in range(6)]
    out = {r.doc_id: r.text for r in drop_boilerplate(documents(rows)).collect()}
    assert out[0] == rows[0][1]
    assert all(out[i] == f"Page {i} begins\n{shorter}" for i in range(1, 6))
    assert all(out[i] == text for i, text, _ in rows[6:])


def test_odd_rows(odd_rows):
    out = drop_boilerplate(odd_rows, min_sites=1)
    assert out.columns == odd_rows.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == sorted((r.doc_id or 0, r.text or "") for r in odd_rows.collect())
    assert drop_boilerplate(odd_rows.limit(0)).collect() == []
