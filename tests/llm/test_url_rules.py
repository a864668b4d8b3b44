from urllib.parse import urlsplit

from lakeops.llm.url_rules import SITE_RULES_SQL, default_rules, judge_urls


def test_verdicts_match_brute_force(spark):
    hosts = ["com", "Example.com", "www.example.com", "a.b.example.com", "badexample.com", "x.net", "casino-win.org", "x.org", ".com"]
    paths = ["", "/", "/en/", "/en/1?q=/es/", "/en", "/es/a", "/fr/#top", "/EN/", "/login"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths]
    sites = [tuple(r) for r in spark.sql(SITE_RULES_SQL).collect()]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, default_rules(spark)).collect()}
    for i, url in enumerate(urls):
        parts = urlsplit(url)
        host, path = parts.netloc.lower(), parts.path
        fits = [(len(h + p), h + p, v) for h, p, v in sites if (host == h or host.endswith("." + h)) and path.startswith(p)]
        r = rows[i]
        assert (r.host, r.path) == (host, path)
        if fits:
            assert (r.rule, r.verdict) == max(fits)[1:]
        else:
            bad = "casino" in host or "/login" in path
            assert r.verdict == ("block" if bad else "allow"), url


def test_odd_rows(spark):
    rows = [(1, None), (None, None), (2, ""), (3, "no scheme"), (4, "http://x.net/es/"), (4, "http://x.net/es/"), (5, "://" + "a" * 100_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, row string")
    out = judge_urls(pages, default_rules(spark)).collect()
    assert len(out) == 7 and sum(r.verdict == "block" for r in out) == 2
    assert {(r.host, r.path) for r in out if r.page_id in (1, 2, 3)} == {("", "")}
    assert judge_urls(pages.limit(0), default_rules(spark)).collect() == []
    assert {r.verdict for r in judge_urls(pages, default_rules(spark).limit(0)).collect()} == {"allow"}
