import pytest
from pyspark.sql.functions import col, count_if

from logwright.llm.bloom import BlockedBloomFilter, KeyList
from logwright.llm.urls import Rule, canonical_url, classify_urls, build_url_list
from logwright.sources.literals import create_literal_df
from tests.llm.support import with_placeholder_columns
from tests.support.compare import assert_rows

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "tie.org"),
    Rule("block", "tie.org"),
]


def make_urls_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked_df = BlockedBloomFilter(spark.range(20_000)).mark(
        spark.range(120_000), "id", "possible"
    )
    hit_counts = dict(
        marked_df.groupBy(col("id") < 20_000).agg(count_if("possible")).collect()
    )
    assert hit_counts[True] == 20_000 and 0 < hit_counts[False] < 300


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    keys = KeyList(spark.range(0, 3000, 3).selectExpr("nullif(id, 0)"), max_bytes=128)
    numbers = [*range(1, 3000), 3, 4, None]
    df = with_placeholder_columns(
        create_literal_df(spark, zip(numbers), "n int"),
        "possible",
        "listed_key",
        "number",
    )
    assert (
        keys.filter.blocks == 2
        and keys.filter.mark(df, "n", "hit").where("hit").count() > 2500
    )
    listed_keys = set(range(3, 3000, 3))
    assert_rows(
        keys.mark(df, "n", "hit"),
        [(n, "own", "own", "own", n in listed_keys) for n in numbers],
    )
    assert_rows(
        keys.listed(df, "n").select("n"), [(n,) for n in numbers if n in listed_keys]
    )
    assert_rows(
        keys.unlisted(df, "n").select("n"),
        [(n,) for n in numbers if n not in listed_keys],
    )


def test_canonicalizes_urls(spark):
    # The credentials below are fake.
    cases = [
        (
            " HTTPS://user:secret@WWW.Example.COM.:443//a/./B/?z=1&utm_source=x&&a=2#top ",
            "example.com/a/B?a=2&z=1",
        ),
        ("http://example.com:8080?ref=x&referrer=y", "example.com:8080?referrer=y"),
        ("http://example.com/#?a=1", "example.com"),
        ("example.com/a", None),
        ("http:///a", None),
        (None, None),
    ]
    assert_rows(
        make_urls_df(spark, [url for url, _ in cases]).withColumn(
            "canonical", canonical_url("url")
        ),
        cases,
    )


def test_rules_take_precedence_over_blocklist(spark):
    blocklist = [
        "http://www.bad.com/x/?utm_medium=m",
        "https://bad.com/x",
        "http://example.net/en/a",
        None,
        "",
        "junk",
    ]
    cases = [
        ("https://BAD.com/x#top", "bad.com", "/x", True, None, "block"),
        ("https://BAD.com/x#top", "bad.com", "/x", True, None, "block"),
        ("https://bad.com/X", "bad.com", "/X", False, None, "allow"),
        (
            "http://example.net/en/a",
            "example.net",
            "/en/a",
            True,
            "example.net/en/",
            "allow",
        ),
        (
            "http://A.Example.NET/en/?u=a://b",
            "a.example.net",
            "/en/",
            False,
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", False, "net/", "block"),
        ("http://example.net?/en/", "example.net", "", False, None, "allow"),
        ("http://İnternet/\n", "İnternet", "/\n", False, None, "allow"),
        (
            "://tie.org/" + "p" * 100_000,
            "tie.org",
            "/" + "p" * 100_000,
            False,
            "tie.org/",
            "block",
        ),
        *(
            (url, "", "", False, None, "allow")
            for url in (None, "", "junk", "example.net/")
        ),
    ]
    pages_df = with_placeholder_columns(
        make_urls_df(spark, [case[0] for case in cases]),
        "host",
        "listed",
        "verdict",
        "possible",
    )
    classified_df = classify_urls(
        pages_df, build_url_list(make_urls_df(spark, blocklist)), RULES
    )
    assert_rows(
        classified_df.select("url", "host", "path", "listed", "rule", "verdict"), cases
    )
    assert (
        len(set(classified_df.columns)) == len(classified_df.columns)
        and "possible" in classified_df.columns
    )


@pytest.mark.parametrize("pages", [[], ["http://a.com/"]])
def test_empty_blocklist_allows_all_urls(spark, pages):
    classified_df = classify_urls(
        make_urls_df(spark, pages), build_url_list(make_urls_df(spark, []))
    )
    assert_rows(classified_df.select("verdict"), [("allow",)] * len(pages))
