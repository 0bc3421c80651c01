import itertools
import re

import pytest

from metric_windows.llm.url_filter import apply_url_rules
from tests.llm.corpus import lowercase_ascii, sort_rows, table

# Hosts and paths are synthetic.
RULES = [
    ("block", "net", "/"),
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "EXAMPLE.com", "/de"),
    ("allow", "example.com", "/de"),
    ("allow", "a.example.com", "/"),
    ("block", "org", None),
    ("allow", "b.org", "/é"),
    ("maybe", "com", "/"),
    ("block", None, "/"),
    (None, "com", ""),
]
HOSTS = [
    "net",
    "x.NET",
    "internet",
    "a.b.c.example.net",
    "example.net:80",
    "a.example.com",
    "example.com",
    "b.org",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/1?a=/de/",
    "/EN/",
    "/design",
    "/été#/en/",
    "?x://net/",
    "/" + "long/" * 20_000,
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)] + [
    None,
    "",
    "example.net/en/",
]


def brute_force_match_url(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (lowercase_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    )
    valid_rules = [
        (verdict, lowercase_ascii(domain), path_prefix or "")
        for verdict, domain, path_prefix in RULES
        if domain and verdict in ("allow", "block")
    ]
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == "block",
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in valid_rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def create_rules_df(spark, rows):
    return table(spark, rows, verdict="string", host="string", path="string")


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
def test_verdicts_match_brute_force(session, request):
    spark = request.getfixturevalue(session)
    rows = [*enumerate(URLS), (None, URLS[1]), (1, URLS[1])]
    conflicting_columns = {"Host": "string", "site_host": "string"}
    pages_df = table(
        spark,
        [(*row, "old", "mine") for row in rows],
        page_id="int64",
        url="string",
        **conflicting_columns,
    )
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, RULES)).select(
        "page_id", "site_host", "host", "path", "rule", "verdict"
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        (page_id, "mine", *brute_force_match_url(url)) for page_id, url in rows
    )


def test_empty_tables(spark):
    pages_df = table(spark, [("http://a.net/",)], url="string")
    assert apply_url_rules(
        pages_df, create_rules_df(spark, []), default="block"
    ).select("rule", "verdict").collect() == [(None, "block")]
    assert (
        apply_url_rules(pages_df.limit(0), create_rules_df(spark, RULES)).collect()
        == []
    )
