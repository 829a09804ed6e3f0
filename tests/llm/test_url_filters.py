"""Hosts, paths, rules and learnt verdicts on URLs made up for the test."""

from shelfline.llm.url_filters import filter_urls

SCHEMA = "page_id long, url string, host string, label string"  # the last two clash with result names
CASES = {
    "https://Shop.Example.ORG/es/a?b#c": ("shop.example.org", "/es/a", "example.org/es/", "block"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://a.com/fr/?q": ("a.com", "/fr/", "com/fr/", "allow"),
    "x://a.com/de/\nz": ("a.com", "/de/\nz", "com/de/", "block"),
    "x://a://b": ("a:", "//b", None, None),
    "http://a.net?x=/y": ("a.net", "", None, None),
    "http://org": ("org", "", None, None),
    "no scheme": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_and_parts(spark):
    rows = [(i, u, "h", "l") for i, u in enumerate(CASES)]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (host, path, rule, verdict) in enumerate(CASES.values()):
        r = got[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_trees_learn_from_ruled_urls(spark):
    rows = [(i, f"http://s{i}.com/{'de' if i % 2 else 'fr'}/{'p9' * 12 if i % 2 else 'page'}?a={i}", "", "") for i in range(300)]
    rows += [(1000 + i, f"http://s{i}.net/{'xx' if i % 2 else 'yy'}/{'p9' * 12 if i % 2 else 'page'}?a={i}", "", "")
             for i in range(40)]
    got = filter_urls(spark.createDataFrame(rows, SCHEMA)).where("page_id >= 1000").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in got) >= 38


def test_no_rows(spark):
    assert filter_urls(spark.createDataFrame([], SCHEMA)).count() == 0
