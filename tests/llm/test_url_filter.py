"""Tests for URL filtering against a brute-force reference that checks every rule for every URL."""

import random
import re

import pytest

from kerbline.llm import queries
from kerbline.llm.recipe import URL_RULES
from kerbline.llm.url_filter import apply_url_rules
from tests.llm.support import assert_matches_statement, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan

# Synthetic URLs covering the edge cases the parser must handle.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "://net",
        "http://net/",
        "http://example.net",
        "http://example.net?/en/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/A?b#c",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://planet/",
    ),
    *(
        "http://example.net:80/en/",
        "http://example.net./en/",
        "http://.example..net/en/",
        "http://É.İ.ORG/fr/é",
    ),
    *(
        "a?b://example.com/de/x://org/fr/",
        "http://example.com#/de/",
        "http://x\n.net/\n",
        "http://me@x.org/fr/",
    ),
    "http://" + "a." * 3000 + "example.com/de/" + "𝄞" * 50_000,
]


def create_rules_df(spark, rules):
    return with_clashing_columns(
        spark.createDataFrame(rules, "host string, path string, verdict string")
    )


def expected_url_verdict(url, rules, default="allow"):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_url_verdicts_matches_reference_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )
    assert_matches_statement(verdicts_df, data_dir, "url_verdicts")


def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark, corpus, tmp_path):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        *[(None, "http://example.net/en/")] * 2,
        *[(5, "http://net/")] * 2,
    ]
    corpus("pages", pages)
    expected = [
        (page_id, *expected_url_verdict(url, URL_RULES)) for page_id, url in pages
    ]
    assert_same_rows(queries.url_verdicts(spark, str(tmp_path)), expected)


def test_handles_deeply_nested_rules_and_host_skew(spark, corpus, any_scale):
    rng = random.Random(1)

    def random_host_and_path(max_labels, max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("xé/", k=rng.randint(0, max_path_length))
        )

    rules = [
        (*random_host_and_path(3, 3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    rules += [
        ("deep", "/" + "x" * length, "block" if length % 3 else "allow")
        for length in range(150)
    ]
    urls = ["http://" + "".join(random_host_and_path(4, 5)) for _ in range(400)] + [
        "http://a.b/x"
    ] * 300
    urls += ["http://deep/" + "x" * length + "y" for length in range(0, 170, 7)]
    verdicts_df = apply_url_rules(
        corpus("pages", enumerate(urls)), create_rules_df(spark, rules), default="block"
    )
    assert_same_rows(
        verdicts_df,
        [
            (page_id, *expected_url_verdict(url, rules, "block"))
            for page_id, url in enumerate(urls)
        ],
    )


def test_ties_prefer_longer_host_then_block_and_invalid_rules_are_ignored(
    spark, corpus
):
    rules = [
        ("B", "/xx", "block"),
        ("a.b", "/", "allow"),
        ("c", None, "allow"),
        ("c", "", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "/", "block"),
        ("d", "/", None),
        ("d", "/", "maybe"),
    ]
    pages_df = corpus(
        "pages", enumerate(["http://a.b/xx", "http://b/xx", "http://c", "http://d/"])
    )
    assert_same_rows(
        apply_url_rules(pages_df, create_rules_df(spark, rules * 2)).select(
            "page_id", "rule", "verdict"
        ),
        [
            (0, "a.b/", "allow"),
            (1, "b/xx", "block"),
            (2, "c", "block"),
            (3, None, "allow"),
        ],
    )


def test_handles_empty_inputs_and_rejects_invalid_default(spark, corpus):
    pages_df = corpus("pages", [(1, "http://net/")])
    rules_df = create_rules_df(spark, URL_RULES)
    assert_same_rows(apply_url_rules(pages_df.limit(0), rules_df), [])
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)), [(1, "net", "/", None, "allow")]
    )
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages_df, rules_df, default="drop")
