import random
import re

from lakeops.llm.licenses import NOTICES, PHRASES, license_summary

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _phrases(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_phrases_match_brute_force(documents):
    rng = random.Random(2)
    parts = ["GNU", "General", "public", "License", "license", "apache", "CC", "by", "mit", "-", ",", "é", "4.0", "the"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += ["cc by cc by cc by", "MIT License", "mit", "This is under the GNU General Public License, version 3."]
    rows = {r.doc_id: r for r in license_summary(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        n, places = _phrases(text)
        r = rows[i]
        assert (r.n_words, r.n_base) == (n, len(places)), text
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notice_with_added_and_dropped_words(documents):
    words = NOTICES[1][1].split()
    changed = "Intro words here " + " ".join([*words[:8], "extra", *words[8:15], *words[16:]]) + " and more"
    rows = license_summary(documents([(1, changed), (2, "of the use in source or the terms of use with")])).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "bsd", 2: ""}


def test_short_notices_count_only_word_for_word(documents):
    texts = {
        "Text licensed under CC BY 4.0.": "cc-by",
        "Text licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
        "all rights and human rights reserved": "",
        "Some. All rights reserved.": "all-rights-reserved",
        "cc by nd, by sa": "cc-by",
    }
    rows = license_summary(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_odd_rows(odd_rows):
    rows = license_summary(odd_rows).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in rows) == [(0, 0), (0, 2), (1, 0), (2, 0), (3, 0), (4, 1), (4, 2), (4, 2), (5, 60_000)]
    assert license_summary(odd_rows.limit(0)).collect() == []
