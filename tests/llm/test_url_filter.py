"""Test URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import re
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.bloom import BloomFilter
from ledgerflow.llm.frames import read_table
from ledgerflow.llm.url_filter import Rule, canonicalize_url, classify_urls
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import (
    as_dicts,
    index_by_key,
    get_physical_plan,
    session_conf,
    read_table_rows,
)

URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "x://É.example.com/de/\n://b.org/fr/",
        "É.example.com",
        "/de/\n://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    ("https://bad.example.org/fr/1", "bad.example.org", "/fr/1", "org/fr/", "allow"),
    (
        "http://WWW.bad.example.org/es/1/?utm_source=x#top",
        "www.bad.example.org",
        "/es/1/",
        None,
        "block",
    ),
    ("https://bad.example.org/es/2", "bad.example.org", "/es/2", None, "allow"),
    (
        "https://a.example.org/" + "x" * 200_000,
        "a.example.org",
        "/" + "x" * 200_000,
        None,
        "allow",
    ),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    ).coalesce(2)


def test_longest_matching_rule_wins_and_overrides_blocklist(spark):
    blocklist_df = make_pages_df(
        spark,
        [
            "https://bad.example.org/fr/1",
            *["https://bad.example.org/es/1"] * 2,
            None,
            "",
        ],
    )
    classified_df = queries.url_verdicts(
        make_pages_df(spark, [url for url, *_ in URL_CASES]), blocklist_df
    )
    assert not re.search(
        "EvalPython|Arrow|Pandas|NestedLoop", get_physical_plan(classified_df)
    )
    assert index_by_key(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(row[1:] for row in URL_CASES))


def test_first_rule_wins_when_lengths_tie(spark):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/x/")]
    pages_df = make_pages_df(spark, ["http://a.org/x/"])
    for ordered_rules in (rules, rules[::-1]):
        assert (
            classify_urls(pages_df, pages_df.limit(0), ordered_rules).first().verdict
            == ordered_rules[0].verdict
        )


def brute_force_url_filter(urls, blocklist):
    """Return the host, path, rule and verdict per page, using a set for the blocklist. URLs must be well-formed."""

    def canonicalize(url):
        parts = urlsplit(url)
        params = [
            param
            for param in parts.query.split("&")
            if param and not re.match("(utm_[a-z]+|gclid|fbclid|ref)=", param)
        ]
        port = None if parts.port in (80, 443) else parts.port
        return (
            parts.hostname.removeprefix("www.").removesuffix("."),
            port,
            parts.path.rstrip("/"),
            *sorted(params),
        )

    def classify(url):
        host = urlsplit(url).netloc.lower()
        path = urlsplit(url).path
        for rule in sorted(
            queries.URL_RULES, key=lambda rule: -len(rule.host + rule.path)
        ):
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path):
                return host, path, rule.host + rule.path, rule.verdict
        return (
            host,
            path,
            None,
            "block" if canonicalize(url) in canonical_blocklist else "allow",
        )

    canonical_blocklist = set(map(canonicalize, blocklist))
    return {page_id: classify(url) for page_id, url in urls.items()}


def test_sample_page_verdicts_match_brute_force_with_large_blocklist(spark, sample_dir):
    urls = index_by_key(read_table_rows(sample_dir, "pages"), "page_id", "url")
    blocklist = [
        url.replace("://", "://guest@") + "#seen" for url in list(urls.values())[::3]
    ]
    blocklist += [
        url.replace("://", f"://mirror{number}.")
        for url in urls.values()
        for number in range(20)
    ]
    classified_df = queries.url_verdicts(
        read_table(spark, sample_dir, "pages"), make_pages_df(spark, blocklist)
    )
    expected = brute_force_url_filter(urls, blocklist)
    assert {verdict for *_, rule, verdict in expected.values() if rule is None} == {
        "allow",
        "block",
    }
    assert (
        index_by_key(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443/A/?b=2&ref=x&a=1&&gclid=9#top": "example.org/A?a=1&b=2",
        "http://example.org:8080": "example.org:8080",
        "http://example.org/?": "example.org",
        "http://wwwx.example.org/p?reference=1": "wwwx.example.org/p?reference=1",
        "http:///path": None,
    }
    assert (
        index_by_key(
            make_pages_df(spark, expected).withColumn(
                "form", canonicalize_url(F.col("url"))
            ),
            "url",
            "form",
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked_df = BloomFilter.of(spark.range(20_000)).mark(
        spark.range(120_000), F.col("id"), "hit"
    )
    true_positives, false_positives = marked_df.selectExpr(
        "count_if(hit AND id < 20000)", "count_if(hit AND id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 1_000


def test_exact_join_removes_false_positives_with_saturated_bloom_filter_and_hot_key(
    spark,
):
    url_expr = "concat('http://example.org/', IF(id % 3 = 0, 0, id)) AS url"
    conflicting_columns = ("canonical", "hit", "found", "fields", "salt")
    pages_df = with_conflicting_columns(
        spark.range(0, 6_000, 1, 4).selectExpr("id", url_expr),
        "host",
        "verdict",
        *conflicting_columns,
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows = as_dicts(
            classify_urls(
                pages_df, spark.range(3_000).selectExpr(url_expr), max_filter_blocks=1
            )
        )
    assert index_by_key(rows, "id", "verdict") == {
        n: "block" if n < 3_000 or n % 3 == 0 else "allow" for n in range(6_000)
    }
    assert_columns_preserved(rows, *conflicting_columns)


def test_hot_blocked_url_is_spread_across_partitions_even_with_small_blocklist(spark):
    pages_df = spark.range(0, 9_000, 1, 16).selectExpr(
        "concat('http://example.org/', IF(id % 3 = 0, 0, id)) AS url"
    )
    with session_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        blocked_df = classify_urls(
            pages_df, make_pages_df(spark, ["http://example.org/0"])
        ).filter("verdict = 'block'")
        partition_sizes = [
            row["count"]
            for row in blocked_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 1_500


@pytest.mark.parametrize("urls", [[], ["http://example.org/"] * 2])
def test_empty_blocklist_allows_all_urls(spark, urls):
    classified_df = classify_urls(make_pages_df(spark, urls), make_pages_df(spark, []))
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(urls)
