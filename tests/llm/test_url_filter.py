import re

import pytest

from retailstar.llm import url_filter

URLS = [None, "", "no scheme", "http://A.Example.org/es/1?x#y", "https://example.org/en/12", "http://example.org/fr/", "http://x.org",
        "http://notorg/", "http://b.com/fr/1", "http://b.com/de/1", "http://b.com/es/1", "http://spam-one.net/a", "http://É.com/de/",
        "x://y://z.org/a", "http://host.net?q=/a", "http://badexample.org/es/1", "http://a.org/\nb"]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = m.groups() if m else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for verdict, domain, start in url_filter.RULES:
        if (host == domain or host.endswith("." + domain)) and path.startswith(start):
            if best is None or len(domain + start) > len(best[0]):
                best = (domain + start, verdict)
    return (host, path, *(best or (None, "block" if "spam" in host else "allow")))


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_verdicts(spark, max_bytes):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    listed = spark.createDataFrame([("spam-one.net",), ("elsewhere.net",), (None,)], "host string")
    rows = url_filter.judge_urls(pages, listed, max_bytes=max_bytes).collect()
    assert {r.page_id: tuple(r[1:]) for r in rows} == {i: expected(u) for i, u in enumerate(URLS)}


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    # Few bits a key make many mistakes for the later filters to mend.
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)
    universe = spark.range(20_000).selectExpr("concat('host', id) as key", "id % 7 = 0 as listed")
    cascade = url_filter.Cascade(universe)
    assert cascade.packed and len(cascade.levels) > 3
    wrong = universe.where(cascade.contains(universe.key) != universe.listed)
    assert wrong.count() == 0


def test_cascade_without_listed_keys(spark):
    universe = spark.range(5).selectExpr("cast(id as string) as key", "false as listed")
    assert cascade_hits(universe) == 0
    assert cascade_hits(universe.limit(0)) == 0
    assert cascade_hits(universe.selectExpr("key", "true as listed")) == 5


def cascade_hits(universe):
    cascade = url_filter.Cascade(universe)
    return universe.where(cascade.contains(universe.key)).count()
