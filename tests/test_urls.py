import pytest
from pyspark.sql import functions as F

from placeharvest.cluster import local_table
from placeharvest.functions.urls import canonicalize_url, resolve_uri, parse_uri
from tests.support.frames import assert_rows

# Examples from RFC 3986, section 5.4, with fragments stripped from the results, plus extra cases.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "http:g": "http:g",
    "//g": "http://g",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "?": "http://a/b/c/d;p?",
    "g//../h": "http://a/b/c/g/h",
    "https://X/y/../z": "https://X/z",
    "//[::1]:80/g": "http://[::1]:80/g",
    "http://[cut": None,
}


@pytest.mark.parametrize(
    "base, targets",
    [
        ("http://a/b/c/d;p?q#f", URL_RESOLUTION_CASES),
        ("http://a", {"g": "http://a/g", "?q": "http://a?q"}),
    ],
)
def test_resolve_uri(spark, base, targets):
    hrefs_df = local_table(spark, zip(targets), "href string")
    resolved_uri = resolve_uri(parse_uri(F.lit(base)), parse_uri("href"))
    assert_rows(hrefs_df.select("href", resolved_uri.alias("target")), targets.items())


def test_canonicalize_url_is_idempotent(spark):
    expected_urls = {
        "\u3000HTTPS://A.Example:443?Q=%7e#x\n#y ": "https://a.example/?Q=%7e",
        "http://a:80//P/../": "http://a//P/../",
        "http://a:443": "http://a:443/",
        "http://a:8080/:80": "http://a:8080/:80",
        **dict.fromkeys(
            ["https://", "http://a:/", "http://u@a/", "http://店/", "ftp://a", "a/b"]
        ),
    }
    links_df = local_table(spark, zip(expected_urls), "link string")
    first_pass_df = links_df.withColumn("once", canonicalize_url("link"))
    second_pass_df = first_pass_df.withColumn("twice", canonicalize_url("once"))
    assert_rows(
        second_pass_df, [(link, url, url) for link, url in expected_urls.items()]
    )
