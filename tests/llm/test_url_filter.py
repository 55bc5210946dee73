"""Test URL filter rules on synthetic URLs against hand-computed verdicts."""

import pytest
from pyspark.errors import PySparkException

from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from wattloom.llm import url_filter
from wattloom.llm.url_filter import index_rules, apply_url_rules

RULES_SCHEMA = "verdict string, host string, path string"
POLICY = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("allow", "tie.org", "/"),
    ("block", "tie.org", "/"),
    ("block", "tie.org", "/"),
    ("block", "ads*.org", None),
    ("block", "shop.com", "/ca"),
    ("block", "*", "/*(a+).p"),
]
EXPECTED_VERDICTS = {
    "https://M.Example.NET/en/x?q=/de/#top": (
        "m.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "a://net/": ("net", "/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://net.É.com/x.net/b://net/": ("net.É.com", "/x.net/b://net/", None, "allow"),
    "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
    "http://tiexorg/": ("tiexorg", "/", None, "allow"),
    "http://x.adserver7.org": ("x.adserver7.org", "", "ads*.org", "block"),
    "http://ads.org.uk/": ("ads.org.uk", "/", None, "allow"),
    "http://shop.com/cart": ("shop.com", "/cart", "shop.com/ca", "block"),
    "http://b.io/\n/x(a+).php": ("b.io", "/\n/x(a+).php", "*/*(a+).p", "block"),
    "http://a.net/" + "x/" * 50_000: ("a.net", "/" + "x/" * 50_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = with_conflicting_columns(
        frame(spark, "url string", 2 * [(url,) for url in EXPECTED_VERDICTS])
    )
    result = apply_url_rules(pages, frame(spark, RULES_SCHEMA, POLICY))
    assert set(result.columns) == {*pages.columns, "path"}
    expected = 2 * [(url, *verdict) for url, verdict in EXPECTED_VERDICTS.items()]
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = frame(
        spark, "token string", [(token,) for token in "com com com en en shop".split()]
    )
    rules = [
        ("block", "shop.com", "/en/x"),
        ("block", "com", "/en/*y/"),
        ("block", "a*", ""),
    ]
    index = index_rules(frame(spark, RULES_SCHEMA, rules), tokens).select(
        "rule", "token"
    )
    assert_same_rows(
        index, [("shop.com/en/x", "shop"), ("com/en/*y/", "en"), ("a*", "")]
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages = frame(spark, "url string", [("http://a.net/",)])
    assert collect_rows(
        apply_url_rules(pages, frame(spark, RULES_SCHEMA, []), "block")
    )[0][-2:] == (None, "block")
    assert apply_url_rules(pages.limit(0), frame(spark, RULES_SCHEMA, POLICY)).isEmpty()
    with pytest.raises(PySparkException, match="needs a host"):
        apply_url_rules(pages, frame(spark, RULES_SCHEMA, [("maybe", "net", "/")]))
