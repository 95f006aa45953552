"""Tests that URL filtering and secret scanning match Python references and run no Python on the executors."""

import hashlib
import math
import random
import re
from collections import Counter
from fnmatch import fnmatchcase
from itertools import product

import pytest

from millwright.llm import queries
from millwright.llm.url_filter import index_rules, apply_url_rules
from millwright.session import create_small_dataframe
from tests.support import index_by_key

RULE_SCHEMA = "host string, path string, verdict string"


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_regex, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(text: str) -> float:
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def test_indexed_wildcard_rules_match_brute_force(spark, no_broadcast):
    hosts = [
        "ads.shop.com",
        "myads.com",
        "shop.com",
        "a.b.shop.org",
        "shop.com.evil.net",
        "x+y.org",
    ]
    paths = ["", "/", "/ad", "/ads/1.gif", "/x/ads/2.gif", "/Ads/", "/(a)", "/1xgif"]
    rules = [
        ("shop.com", "", "allow"),
        ("com", "/ad", "block"),
        ("*ads.com", "/", "block"),
        ("*", "/*.gif", "block"),
    ]
    rules += [
        ("Shop.*", "/x/", "allow"),
        ("x+y.org", "/(a)", "block"),
        ("x+y.org", "/(a)", "allow"),
    ]
    rules += [("a.*.org", None, "block"), ("com", "/ad", "block")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("net", "/", None),
        ("net", "/", "maybe"),
    ]
    host_path_pairs = list(product(hosts, paths))
    urls = [f"https://{host}{path}?q=/ad" for host, path in host_path_pairs]
    pages_df = create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    actual = index_by_key(
        apply_url_rules(
            pages_df,
            create_small_dataframe(spark, rules + invalid_rules, RULE_SCHEMA),
            "block",
        ),
        "page_id",
    )
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            (host_pattern.lower() + (path_prefix or ""), verdict)
            for host_pattern, path_prefix, verdict in rules
            if fnmatchcase(f".{host}", f"*.{host_pattern.lower()}")
            and fnmatchcase(path, f"{path_prefix or ''}*")
        ]
        expected = max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, "block"),
        )
        assert actual[page_id] == (page_id, host, path, *expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_small_dataframe(
        spark,
        enumerate(["com"] * 3 + ["shop"] * 2 + ["en"] + [""] * 3),
        "page_id long, token string",
    )
    rules = [
        ("shop.com", "/en/7", "block"),
        ("shop.com", "/en", "block"),
        ("*", "/", "allow"),
    ]
    token_by_rule = dict(
        index_rules(create_small_dataframe(spark, rules, RULE_SCHEMA), tokens_df)
        .select("rule", "token")
        .collect()
    )
    assert token_by_rule == {"shop.com/en/7": "en", "shop.com/en": "shop", "*/": ""}
