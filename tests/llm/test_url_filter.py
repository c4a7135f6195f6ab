"""Test URL classification against a linear scan of the rules, and the exactness of the Bloom filter cascade."""

import re

import pytest
from pyspark.sql.functions import array, size

from shelfrank.llm import queries
from shelfrank.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade, CascadeTooLarge
from shelfrank.llm.url_filter import (
    RULE_SCHEMA,
    SUSPICIOUS_WORDS,
    classify_urls,
    find_suspicious_hosts,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings

PAGE_SCHEMA = "page_id bigint, url string"


def reference_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(h + p), a, h + p)
        for h, p, a in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    action, rule = max(matches)[1:] if matches else (None, None)
    return host, path, rule, action


def test_sample_is_classified_by_rule_with_hostname_fallback(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        host, path, rule, action = reference_verdict(page["url"], queries.URL_RULES)
        is_suspicious = set(re.split("[^a-z]", host)) & set(SUSPICIOUS_WORDS)
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule,
                action or ("block" if is_suspicious else "allow"),
            )
        )
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir).drop("listed_host"), expected
    )


@pytest.mark.parametrize(
    "plans",
    [{}, {**LARGE_DATA_CONF, MAX_CASCADE_BYTES.setting: 0}],
    ids=["cascade", "too large"],
)
def test_edge_case_urls_fall_back_to_join_only_if_cascade_is_too_large(
    spark, capsys, plans
):
    cases = {
        None: ("", "", None, "allow", None),
        "example.net/en/": ("", "", None, "allow", None),
        "://": ("", "", None, "allow", None),
        "http://x.net": ("x.net", "", None, "allow", None),
        "http://x.net?a=/b": ("x.net", "", None, "allow", None),
        "http://net/": ("net", "/", "net/", "block", None),
        "http://internet/": ("internet", "/", None, "allow", None),
        "HTTP://É.Example.NET/en/a#b/c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
            None,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block", None),
        "http://example.net:80/": ("example.net:80", "/", None, "allow", None),
        "a://b.org/fr/://c.net/\n": (
            "b.org",
            "/fr/://c.net/\n",
            "org/fr/",
            "allow",
            None,
        ),
        "a://www.bad.org/fr/": ("www.bad.org", "/fr/", "org/fr/", "allow", "bad.org"),
        "a://www.bad.org/de/": ("www.bad.org", "/de/", None, "block", "bad.org"),
        "a://tie.io": ("tie.io", "", "tie.io", "block", None),
        f"a://{'x.' * 50_000}net/": ("x." * 50_000 + "net", "/", "net/", "block", None),
    }
    edge_case_rules = [
        ("Tie.io", None, "allow"),
        ("tie.io", "", "block"),
        (None, "/", "block"),
        ("org", "/", None),
    ]
    rules = spark.createDataFrame(
        [*queries.URL_RULES, *queries.URL_RULES, *edge_case_rules], RULE_SCHEMA
    )
    blocklist = spark.createDataFrame([("bad.org",), ("",), (None,)], "host string")
    rows = [*enumerate(cases), (None, "http://net/"), (None, "http://net/")]
    rows += [(page_id, "a://www.bad.org/de/") for page_id in range(100, 150)]

    with settings(spark, plans):
        verdicts = classify_urls(
            with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
            rules,
            blocklist,
        )
        assert_same_rows(verdicts, [(page_id, *cases[url]) for page_id, url in rows])
    verdicts.explain()
    assert bool(re.search("Join|Exchange", capsys.readouterr().out)) == bool(plans)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "a://x.net/")], PAGE_SCHEMA)
    rules = spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    assert classify_urls(pages.limit(0), rules, rules.limit(0)).count() == 0
    assert classify_urls(pages, rules.limit(0), rules.limit(0)).collect() == [
        (1, "x.net", "/", None, "allow", None)
    ]


def test_suspicious_hosts_match_whole_words_only(spark):
    hosts = [
        "m.free-bets.example",
        "casino24.example",
        "roads.example",
        "adultery.example",
        "example.xxx",
    ]
    pages = spark.createDataFrame(
        [(0, f"http://{host}/") for host in hosts], PAGE_SCHEMA
    )
    assert_same_rows(
        find_suspicious_hosts(pages), [("free-bets.example",), ("casino24.example",)]
    )


def test_cascade_is_compact_and_exact_on_its_universe(spark):
    universe = spark.range(60_000).selectExpr("id", "concat('key', id) AS key")
    cascade = BloomCascade.build(
        universe.filter("id % 10 = 0"), universe.union(universe)
    )
    matched_df = universe.filter(size(cascade.members(spark, array("key"))) > 0)
    assert sorted(row["id"] for row in matched_df.collect()) == list(
        range(0, 60_000, 10)
    )
    assert len(cascade.levels) >= 3
    assert sum(bitset.nbytes for bitset, _ in cascade.levels) < 2 * 6000


def test_cascade_build_raises_if_too_large_to_broadcast(spark):
    keys = spark.range(1000).selectExpr("string(id) AS key")
    with settings(spark, {MAX_CASCADE_BYTES.setting: 64}), pytest.raises(
        CascadeTooLarge, match="leaves 64"
    ):
        BloomCascade.build(keys, keys)
