"""URL filter tests. All URLs are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from anaquel.llm.bloom_cascade import MAX_CASCADE_BYTES, CascadeTooLarge, build_cascade
from anaquel.llm.url_filter import classify_urls
from tests.llm.support import connect_to_corpus, write_corpus
from tests.support import make_df, collect_sorted_tuples

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"

LONG_HOST = "a." * 50_000 + "net"
LONG_PATH = "/b" * 50_000
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?to=/": ("a.net", "", None, "allow"),
    "HTTP://A.Example.NET/en/?q#f": (
        "a.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://net/#://org/fr/": ("net", "/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x?y://É😀\n..ORG/fr/é\n": ("É😀\n..org", "/fr/é\n", "org/fr/", "allow"),
    f"ftp://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/", "block"),
}


def reference_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("unknown", None))
    return rule, verdict


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr(
        "string(id % 30000) AS key", "id % 10 = 0 AS listed"
    )
    cascade = build_cascade(universe_df.filter("listed"), universe_df)
    assert len(cascade.levels) >= 3
    assert (
        universe_df.filter(
            cascade.levels[0].may_hold(F.col("key")) & ~F.col("listed")
        ).count()
        > 100
    )
    assert universe_df.filter(cascade.holds(F.col("key")) != F.col("listed")).isEmpty()
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 3_000
    with pytest.raises(CascadeTooLarge):
        build_cascade(universe_df.filter("listed"), universe_df, max_bytes=1_000)


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0])
def test_verdicts_match_brute_force(spark, max_bytes):
    rng = Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "ñ", "c"], k=rng.randint(2, max_length))
        )
        path = "/" + "".join(rng.choices("xé/", k=max_length))
        return host, path[: rng.randint(0, max_length)]

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["https://" + "".join(generate_host_and_path(6)) for _ in range(3_000)]
    pages_df = make_df(spark, PAGES, list(enumerate(urls)))
    classified_df = classify_urls(
        pages_df, make_df(spark, RULES, rules), "unknown", max_bytes
    )
    expected = [(n, *reference_verdict(url, rules)) for n, url in enumerate(urls)]
    assert {verdict for *_, verdict in expected} == {"allow", "block", "unknown"}
    assert (
        collect_sorted_tuples(classified_df, "page_id", "rule", "verdict") == expected
    )


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0])
def test_handles_invalid_rules_ties_and_column_name_collisions(spark, max_bytes):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("d", "/", None),
        ("d/", "x", "block"),
    ]
    tied_rules = [
        ("a.b", "/", "allow"),
        ("b", "/xy", "block"),
        ("c", "/", "allow"),
        ("c", "/", "block"),
    ]
    rules_df = make_df(
        spark,
        RULES,
        [*invalid_rules, *tied_rules, ("E", None, "block"), ("f", "f", "block")],
    )
    urls = [None, "x://a.b/xy", "x://c/", "x://d/x", "x://e", "x://ff"]
    colliding_columns = {
        name: F.lit(1) for name in ("Host", "path", "rule", "verdict", "key", "blocks")
    }
    pages_df = make_df(spark, PAGES, [(None, url) for url in urls]).withColumns(
        colliding_columns
    )
    classified_df = classify_urls(pages_df, rules_df, max_bytes=max_bytes)
    assert [name.lower() for name in classified_df.columns] == [
        name.lower() for name in pages_df.columns
    ]
    assert collect_sorted_tuples(classified_df, "url", "rule", "verdict", "key") == [
        (None, None, "allow", 1),
        ("x://a.b/xy", "a.b/", "allow", 1),
        ("x://c/", "c/", "block", 1),
        ("x://d/x", None, "allow", 1),
        ("x://e", "e", "block", 1),
        ("x://ff", None, "allow", 1),
    ]
