"""URL rules and path templates, on hosts made up for the tests."""

import random

from brushwork.llm.url_filter import filter_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("shop.test", "/buy/", "block"), ("shop.test", "/read/1", "allow")]
SCHEMA = "page_id long, url string, host string, path string, part string, template string"


def _judged(spark, urls, rules=RULES):
    table = spark.createDataFrame([(k, u, "", "", "", "") for k, u in enumerate(urls)], SCHEMA)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(table, rules).collect()}
    assert len(found) == len(urls)
    return [found[k] for k in range(len(urls))]


def test_longest_rule_that_fits(spark):
    cases = {
        "http://A.Example.org/es/x?y#z": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?a=://b/c": ("example.org", "", None, "allow"),
        "http://É.ORG/ES/": ("É.org", "/ES/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://": ("", "", None, "allow"),
        "http://a\nb.org/c\nd": ("a\nb.org", "/c\nd", "org/", "allow"),
    }
    assert _judged(spark, list(cases)) == list(cases.values())


def test_templates_carry_labels_to_urls_without_a_rule(spark):
    """Whole sections of a host are blocked except for some pages that no rule names."""
    draw = random.Random(1)
    rules = [("farm.test", f"/{s}/{d}", "block" if s != "news" else "allow") for s in ("pills", "casino", "news") for d in range(1, 8)]
    urls = [f"http://farm.test/{s}/{draw.randrange(1000, 9999)}.html" for s in ("pills", "casino", "news") for _ in range(200)]
    urls += ["http://other.test/pills/8001.html", "http://farm.test/about"]
    for (host, path, rule, verdict) in _judged(spark, urls, rules):
        assert verdict == ("block" if host == "farm.test" and path.startswith(("/pills", "/casino")) else "allow"), (path, rule)


def test_no_pages_and_no_rules(spark):
    assert _judged(spark, []) == []
    assert _judged(spark, ["http://a.test/b"], []) == [("a.test", "/b", None, "allow")]
