import random
import re

from cifrario.llm.queries import url_verdicts
from cifrario.llm.url_filter import apply_url_rules
from cifrario.specification import build_expected_sql
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_sql

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_rule_match(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_url_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices(["x", "y", "/", "😀"], k=rng.randint(0, 5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(500)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)] + [
        "http://b.a.a/xx"
    ] * 1000
    result = apply_url_rules(
        make_df(spark, PAGES, enumerate(urls)), make_df(spark, RULES, rules)
    )
    assert collect_sorted(result) == [
        (n, *brute_force_rule_match(url, rules)) for n, url in enumerate(urls)
    ]
    assert not re.search(
        "Python|Arrow|Broadcast", result._jdf.queryExecution().toString()
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("NET", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("both.org", None, "allow"),
        ("both.org", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
    ]
    pages = [
        (None, "x://a.net/"),
        (1, None),
        (2, "example.net/en/"),
        (3, "HTTP://WWW.Example.NET/en/A?q=://b.net/#c"),
        (3, "HTTP://WWW.Example.NET/en/A?q=://b.net/#c"),
        (4, "http://example.net?/en/"),
        (5, "http://notexample.net/en/"),
        (6, "http://É.com/"),
        (7, "http://both.org"),
        (8, "http://a.net/" + "x" * 100_000),
    ]
    conflicting_columns_df = make_df(spark, PAGES, pages).selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS rule"
    )
    assert collect_sorted(
        apply_url_rules(conflicting_columns_df, make_df(spark, RULES, rules))
    ) == [
        (None, "a.net", "/", "net/", "block"),
        (1, "", "", None, "allow"),
        (2, "", "", None, "allow"),
        (3, "www.example.net", "/en/A", "example.net/en/", "allow"),
        (4, "example.net", "", None, "allow"),
        (5, "notexample.net", "/en/", "net/", "block"),
        (6, "É.com", "/", None, "allow"),
        (7, "both.org", "", "both.org", "block"),
        (8, "a.net", "/" + "x" * 100_000, "net/", "block"),
    ]


def test_handles_empty_rules_and_pages(spark):
    pages_df = make_df(spark, PAGES, [(1, "http://a/b")])
    empty_rules_df = make_df(spark, RULES, [])
    assert collect_sorted(
        apply_url_rules(pages_df, empty_rules_df, default="block")
    ) == [(1, "a", "/b", None, "block")]
    assert collect_sorted(apply_url_rules(pages_df.limit(0), empty_rules_df)) == []


def test_query_matches_reference_sql(spark, tables):
    assert assert_matches_sql(
        url_verdicts(spark, tables), build_expected_sql("url_verdicts"), tables
    )
