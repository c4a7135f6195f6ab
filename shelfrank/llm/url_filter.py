"""Classify URLs using allow/block rules and a host blocklist, without joining the corpus to either.

Each URL has a few candidate *keys*, each a host suffix followed by a path prefix, that cover every rule it could match.
A Bloom filter cascade built over all keys in the corpus gives an exact membership test. If the cascade is too large to
broadcast, a join is used as a fallback and produces the same results.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from shelfrank.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from shelfrank.plans.shaping import evaluate_once
from shelfrank.plans.skew import Skew
from shelfrank.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, action string"

# Hostname keywords that indicate adult content, gambling, drug spam or advertising.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A key's first character encodes its kind. Block rules sort after otherwise identical allow rules, so they win ties.
_ALLOW_RULE = "a"
_BLOCK_RULE = "b"
_LISTED_HOST = "h"


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if there is none."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def find_suspicious_hosts(
    pages: DataFrame, keywords: Sequence[str] = SUSPICIOUS_WORDS
) -> DataFrame:
    """Derive a blocklist for a corpus without one. Each ``host`` starts at the last label that contains a keyword."""
    keyword_pattern = (
        rf"(?:[^.]*[^a-z.])?(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    )
    hosts = pages.select(extract_host("url").alias("host")).distinct()
    domains = hosts.select(
        regexp_extract("host", rf"(?s)^(?:.*\.)?({keyword_pattern}[^.]*\..*)", 1).alias(
            "host"
        )
    )
    return domains.filter(col("host") != "")


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked. ``pages`` must be deterministic.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then to block. A URL with no
    matching rule is blocked if its ``host`` or a parent domain is in ``blocklist``, and is allowed otherwise.

    Returns ``page_id``, ``host``, ``path``, the winning ``rule`` (nullable), ``verdict`` and ``listed_host``
    (nullable). URLs that are null or lack ``://`` get an empty host and path and are allowed. Entries with no host or an
    unknown action are ignored, and a null path is treated as empty. Duplicate rows are preserved.
    """
    kind = when(col("action") == ALLOW, _ALLOW_RULE).when(
        col("action") == BLOCK, _BLOCK_RULE
    )
    entries = rules.select(kind, _ascii_lower("host"), coalesce("path", lit("")))
    entries = entries.union(
        blocklist.select(lit(_LISTED_HOST), _ascii_lower("host"), lit(""))
    )
    entries = entries.toDF("kind", "host", "path").dropna()
    entries = materialize(
        entries.filter(col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)"))
    )

    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    urls = evaluate_once(urls, _candidate_keys(entries).alias("keys"))
    matches = _with_matched_keys(
        urls, entries.select(concat("kind", "host", "path").alias("key"))
    )

    rule_key = _longest(F.filter("hits", lambda key: ~key.startswith(_LISTED_HOST)))
    host_key = _longest(F.filter("hits", lambda key: key.startswith(_LISTED_HOST)))
    verdict = when(
        ~coalesce(rule_key, host_key).startswith(_ALLOW_RULE), BLOCK
    ).otherwise(ALLOW)
    output_cols = {
        "rule": substr(rule_key, lit(2)),
        "verdict": verdict,
        "listed_host": substr(host_key, lit(2)),
    }
    return matches.withColumns(output_cols).drop("keys", "hits")


def _with_matched_keys(urls: DataFrame, entry_keys: DataFrame) -> DataFrame:
    """Add ``hits``, the subset of each row's ``keys`` found in ``entry_keys``. It may be null if nothing matches."""
    try:
        cascade = BloomCascade.build(
            entry_keys, urls.select(explode("keys").alias("key"))
        )
    except CascadeTooLarge:
        return _match_keys_with_salted_join(urls, entry_keys)
    return urls.withColumn("hits", cascade.members(urls.sparkSession, col("keys")))


def _match_keys_with_salted_join(urls: DataFrame, entry_keys: DataFrame) -> DataFrame:
    """Look up each distinct key array once. Both joins are salted against skew from common suffixes and large sites."""
    candidate_keys = materialize(
        urls.select("keys").distinct().select("keys", explode("keys").alias("key"))
    )
    matched_keys = Skew.of(candidate_keys, "key").lookup(
        candidate_keys, entry_keys.distinct(), "key", "left_semi"
    )
    hits = matched_keys.groupBy("keys").agg(collect_list("key").alias("hits"))
    return Skew.of(urls, "keys").lookup(urls, hits, "keys", "left")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _candidate_keys(entries: DataFrame) -> Column:
    """Build lookup keys from ``host`` and ``path``, limited to the kinds, path lengths and host depths in ``entries``."""
    label_count = size(split("host", r"\."))
    key_specs = (
        entries.groupBy("kind", length("path").alias("length"))
        .agg(F.max(label_count))
        .collect()
    )
    if not key_specs:
        return array().cast("array<string>")

    def build_keys(spec: Column) -> Column:
        prefix = left("path", spec["length"])
        depths = sequence(lit(1), least(label_count, spec["depth"]))
        suffixes = transform(
            depths,
            lambda n: call_function("substring_index", col("host"), lit("."), -n),
        )
        return transform(suffixes, lambda suffix: concat(spec["kind"], suffix, prefix))

    spec_literals = array(*(struct(*map(lit, spec)) for spec in key_specs))
    return flatten(
        transform(
            spec_literals.cast("array<struct<kind:string,length:int,depth:int>>"),
            build_keys,
        )
    )


def _longest(keys: Column) -> Column:
    def to_sort_key(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    return array_max(transform(keys, to_sort_key))["key"]
