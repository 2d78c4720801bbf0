"""Tests for extracting data from malformed HTML. The malformed pages are synthetic."""

import random
import subprocess
import sys
import time
from pathlib import Path
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeharvest.cluster import local_table
from placeharvest.functions import xpath
from placeharvest.functions.markup import (
    ElementProjection,
    repair_html,
    to_well_formed_xml,
)
from placeharvest.functions.places import flatten_place
from placeharvest.functions.text import WHITE_SPACE
from placeharvest.operators import discovery, extraction
from placeharvest.operators.selectors import classify_xpath
from placeharvest.queries import pages as page_queries
from tests.support.frames import assert_rows, get_query_plan, rows
from tests.support.odd_tables import render_place_page

RECORD = ("枫叶 & 石", "东城", "南区", "长街 1 号", "0001-2", "茶饮")
PAGE = render_place_page(*RECORD)

FRAGMENTS = [
    *"<div> </div> <ul> </ul> <li> </li> <p> </p> <table> <tr> <td> </table> <b> </b>".split(),
    *"<br> <br/> <i/> <html> </html> <script> </script> <title> </title> <o:p>".split(),
    *"<!-- --> <?x ]]> < > \" ' = / a 甲 \x08 \uffff".split(),
    *"&amp &nbsp; &#0; &#13; &#xD800; &#99999999999; &bogus;".split(),
    *(
        "<div class='k'>",
        "<ul class=k>",
        "<A HREF='x' href=y @z 1=2 xmlns=u>",
        " ",
        "\r\n",
        "\x00",
    ),
]


def make_pages_df(spark, html_docs):
    return local_table(spark, enumerate(html_docs), "page_id bigint, html string")


def test_extracts_place_fields_from_layout_variants(spark):
    name, city, district, street, phone, place_type = RECORD
    variants = {
        PAGE: RECORD,
        PAGE.replace("<h1> ", "<h1>\u3000&nbsp;\t\n"): RECORD,
        PAGE.replace("</li>", ""): RECORD,
        PAGE.replace("/<br>", "/<!-- road -->"): RECORD,
        PAGE.replace("</a>/", "</a>\n").replace("</b>:<a>", "</b>\r\n<a>"): RECORD,
        PAGE.replace("长街", "长</span>&#x8857;"): RECORD,
        PAGE.replace('<ul class="POI_ulA">', "<UL CLASS=POI_ulA class=x>"): RECORD,
        PAGE.replace("</h1>", "</h1><h1>second</h1>"): RECORD,
        f"<!-- {render_place_page('x')} --><script>{render_place_page('y')}</script>{PAGE}": RECORD,
        PAGE.replace(district, ""): (name, city, "", street, phone, place_type),
        PAGE.replace(f"<a>{district}</a>", ""): (name, city, "", "", phone, place_type),
        PAGE.replace('"POILeftA"', '"POILeftA wide"'): ("", *RECORD[1:]),
        PAGE.replace("<h1> ", "<h1> <i>x</i>"): ("", *RECORD[1:]),
        PAGE.replace(phone, "无，").replace(place_type, "无，"): (
            *RECORD[:4],
            "",
            "无，",
        ),
        PAGE[: PAGE.index(" 1 号")]: (name, city, district, "长街", "", ""),
        "<p>gone": ("",) * 6,
        None: ("",) * 6,
    }
    places_df = extraction.extract_places(make_pages_df(spark, variants))
    assert places_df.select("poi.address.*").columns == ["city", "district", "street"]
    expected = [(page_id, *record) for page_id, record in enumerate(variants.values())]
    assert_rows(places_df.select("page_id", *flatten_place()), expected)


@pytest.mark.parametrize(
    "html, xml",
    [
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d",
            "<ul><li>a<ul><li>b</li><li>c</li></ul></li><li>d</li></ul>",
        ),
        (
            "<table><tr><td>a<td>b<tr>c",
            "<table><tr><td>a</td><td>b</td></tr><tr>c</tr></table>",
        ),
        ("<p><b>a<p>b<div>c", "<p><b>a</b></p><p>b</p><div>c</div>"),
        ("<dl><dt>a<dd>b<dt>c", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
        ("a</b>b < c &amp d &#65;", "ab &lt; c &amp; d A"),
        ("<title><b>&lt;</title>", "<title>&lt;b&gt;&lt;</title>"),
        ("<SCRIPT>&lt;</p></Script >a", "<script>&amp;lt;&lt;/p&gt;</script>a"),
        ("<a href=?a&copy=1&amp;b/>c", '<a href="?a&amp;copy=1&amp;b/">c</a>'),
        ("<a title='>\n\"'>", '<a title="&gt;&#10;&quot;"></a>'),
        ('a<a href="cut', "a"),
    ],
)
def test_repairs_malformed_html(html, xml):
    assert to_well_formed_xml(html) == f"<html>{xml}</html>"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map("".join)
)
def test_any_text_is_repaired_to_well_formed_xml(html):
    for projection in (
        None,
        ElementProjection("<(?:li|br|title)[ >]"),
        ElementProjection("<div", "<[pb]"),
    ):
        assert (
            ElementTree.fromstring(to_well_formed_xml(html, projection)).tag == "html"
        )


def test_extract_hrefs_matches_xpath_without_parsing_xml(spark):
    anchors = [
        '<a title="x href=" href=real>',
        "<A data-href=no HREF='a&amp;lt;b&quot;<>&#9;&#10;&#13;\u2028店' href=second>",
        "<a href>",
        "<a hreflang=zh>",
        "<abbr href=no>",
        """<a title='<a href="no">'>""",
        '<script><a href="no"></script>',
        '<!-- <a href="no"> -->',
        '<a href="?a=1&copy=2">',
    ]
    rng = random.Random(0)
    html_docs = [
        "".join(rng.choices(FRAGMENTS + anchors * 3, k=30)) for _ in range(500)
    ]
    html_docs += [
        *anchors,
        "",
        f"<a {' '.join(f'n{n}=1' for n in range(9_000))} href=last>",
    ]
    pages_df = extraction.repair_pages(
        make_pages_df(spark, html_docs), [discovery.HREF_XPATH]
    )
    xpath_hrefs = F.array_distinct(F.xpath("xml", F.lit(discovery.HREF_XPATH)))
    actual, expected = zip(
        *rows(pages_df.select(discovery.extract_hrefs(), xpath_hrefs))
    )
    assert actual == expected and ["real"] in actual and ["last"] in actual
    assert (
        "xpath"
        not in get_query_plan(pages_df.select(discovery.extract_hrefs())).lower()
    )


def test_element_projection_preserves_xpath_matches(spark):
    rng = random.Random(0)
    fragments = (
        FRAGMENTS
        + [tag for tag in FRAGMENTS if tag.strip("</")[:1] in set("dulpbA")] * 6
    )
    html_docs = ["".join(rng.choices(fragments, k=60)) for _ in range(1_500)]
    paths = [
        "//div[@class='k']//li[2]/text()",
        "//ul[contains(@class, 'k')]/li[last()]/text()[1]",
        "//a/@href",
        "//b[text()]/text()",
        "//li/following-sibling::li[1]//text()",
        "//p[text()]/following-sibling::*[2]/text()",
    ]
    comparison_cols = [
        F.struct(
            xpath.all_matches(
                repair_html("html", xpath.infer_projection([path])), path
            ),
            F.xpath(repair_html("html"), F.lit(path)),
            xpath.first_matches(
                repair_html("html", xpath.infer_projection(paths)), paths
            )[index],
        )
        for index, path in enumerate(paths)
    ]
    for column in zip(*rows(make_pages_df(spark, html_docs).select(*comparison_cols))):
        results = [tuple(result.values()) for result in column]
        assert any(expected for _, expected, _ in results)
        assert all(
            projected == expected and first == "".join(expected[:1])
            for projected, expected, first in results
        )


@pytest.mark.parametrize(
    "path",
    [
        "//li[2]/text()",
        "//a/../text()",
        "//a/b[//c]/text()",
        "/html/p/text()",
        "//html/text()",
        "//dt/preceding-sibling::dd/text()",
        "//a/text() | //b/text()",
    ],
)
def test_context_dependent_xpaths_disable_projection(path):
    assert xpath.infer_projection(["//h1/text()", path]) is None


def test_pathological_pages_are_fully_parsed_without_errors(spark):
    pages = [
        "<div>" * 20_000,
        f"<{'a' * 5_000} {'b' * 5_000}=1>",
        f"<p {' '.join(f'a{n}' for n in range(11_000))}>",
        f"&#{'9' * 5_000};" + "<" * 100_000 + " ",
        "<p>filler" * 50_000,
    ]
    pages_df = make_pages_df(spark, [page + "<h1>end</h1>" for page in pages])
    for path in ("//h1/text()", "//*[name()='h1']/text()"):
        assert_rows(
            extraction.extract_fields(pages_df, {"h": path}).select("h"),
            [("end",)] * len(pages),
        )


def test_extracts_complete_records_from_deeply_nested_pages(spark):
    nested_pages = ["<div>" * 5_000 + PAGE + "</div>" * 5_000, "<font>" * 5_000 + PAGE]
    # An XPath that can match anywhere forces the parser to process every nesting level.
    for paths in (
        extraction.PLACE_XPATHS,
        extraction.PLACE_XPATHS | {"any": "//*[1]/@x"},
    ):
        places_df = extraction.extract_places(make_pages_df(spark, nested_pages), paths)
        assert_rows(places_df.select(*flatten_place()), [RECORD] * 2)


def test_repair_time_is_linear_in_nesting_depth():
    def time_repair(depth):
        page = (
            "<p><table>"
            + "".join(f"<e{n}>" for n in range(depth))
            + "</x></p><hr>" * depth
        )
        start_time = time.process_time()
        to_well_formed_xml(page)
        return time.process_time() - start_time

    assert time_repair(50_000) < 40 * time_repair(5_000)


@pytest.mark.parametrize("limits_are_lifted", [True, False])
def test_preserves_attributes_and_names_referenced_by_xpath(
    spark, monkeypatch, limits_are_lifted
):
    monkeypatch.setattr(
        "placeharvest.session.lifts_xml_limits", lambda _: limits_are_lifted
    )
    long_name = "n" * 1_500
    page = f"<a {' '.join(f'a{n}' for n in range(11_000))} href=x><{long_name}a>1<{long_name}b {long_name}=3>2"
    paths = {
        "link": "//a/@href",
        "text": f"//{long_name}b/text()",
        "value": f"//{long_name}b/@{long_name}",
    }
    assert_rows(
        extraction.extract_fields(make_pages_df(spark, [page]), paths),
        [(0, "x", "2", "3")],
    )


def test_contains_empty_string_matches_element_without_class(spark):
    paths = {"text": "//div[contains(@class,'')]/text()"}
    assert_rows(
        extraction.extract_fields(make_pages_df(spark, ["<div>a"]), paths), [(0, "a")]
    )


def test_supports_large_xpath_expressions(spark):
    paths = {
        "union": " | ".join(f"//div[@class='c{n}']/h1/text()" for n in range(20)),
        "terms": f"//div[{' or '.join(f'@class="c{n}"' for n in range(40))}]/h1/text()",
        "groups": f"//div[{' and '.join(['(@class)'] * 11)}]/h1/text()",
    }
    fields_df = extraction.extract_fields(
        make_pages_df(spark, ["<div class=c19><h1>a"]), paths
    )
    assert_rows(fields_df, [(0, "a", "a", "a")])


def test_reports_unsplittable_xpath_exceeding_default_jvm_limits():
    script = """if True:
        from pyspark.sql import SparkSession
        from placeharvest.operators import selectors
        builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
        table = builder.getOrCreate().sql(
            "SELECT 7 selector_id, 'f' field, 1 priority, repeat('//a[@b]', 50) || '//@c' xpath"
        )
        print(selectors.judge_selectors(table)[0].verdict)
        selectors.usable_selectors(table)
    """
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, text=True
    )
    assert result.stdout.split()[-1] == "over_jvm_limit"
    assert "selectors [7] need JVMs started with -Djdk.xml" in result.stderr


def test_field_uses_first_xpath_with_non_empty_value(spark):
    pages_df = make_pages_df(spark, ["<h2>b</h2><h1>a", "<h1> </h1><h2>b", ""])
    fields_df = extraction.extract_fields(
        pages_df, {"name": ["//h1/text()", "//h2/text()"]}
    )
    assert_rows(fields_df, enumerate(["a", "b", ""]))


def test_extracts_more_fields_than_fit_in_one_xpath_expression(spark):
    predicates = ["[(@a and (@b or @c))or not(@d)]", "[position() > 0][. != '']", ""]
    paths = {f"f{n}": f"//ul/li[{n}]{predicates[n % 3]}/text()" for n in range(1, 61)}
    page = "<ul>" + "".join(f"<li>{n}" for n in range(1, 61))
    fields_df = extraction.extract_fields(make_pages_df(spark, [page]), paths)
    assert_rows(fields_df, [(0, *map(str, range(1, 61)))])


@pytest.mark.parametrize(
    "verdict, paths",
    {
        "missing": [None, "", " \u3000"],
        "invalid": [
            "//a[",
            "//a/txt()",
            "//a[$x]/text()",
            "//x:a/text()",
            "//a[current()]/text()",
            "//a[lower-case(.)]/text()",
            "//a[@b='c]/text()",
            "//a/text()/",
            "/ /a/text()",
            "//a[count(1)]/text()",
            "//a[@b and sum('c')]/text()",
            "//a/text(), //b/text()",
            "//a[@b=‘c’]/text()",
            "\u3000//a/text()",
        ],
        "not_text": [
            "//h1",
            "count(//a/@href)",
            "'text()'",
            "//a/text() | //b",
            "//a/@href/..",
            "//text",
            "//a/text() = //b/text()",
            "//a/node()",
            "(//a)[1]/text()",
            "//a[text()]",
        ],
        "usable": [
            "text()",
            " //a / @* ",
            "//a/attribute::href",
            "//a/text()|//b/@c",
            "//or[and or div]/@x",
            "//a[@b='$x:y(|]']/descendant::text()[last()]",
            "//a[b[c and(d)]]/../text ( )",
        ],
    }.items(),
)
def test_classify_xpath(spark, verdict, paths):
    assert {path: classify_xpath(spark, path) for path in paths} == dict.fromkeys(
        paths, verdict
    )


def test_rejects_unusable_xpath_before_reading_pages(spark):
    with pytest.raises(ValueError, match="headline"):
        extraction.extract_fields(make_pages_df(spark, []), {"headline": "//h1"})


def test_stored_markup_yields_same_records_without_python_udfs(
    spark, data_root, tmp_path
):
    page_queries.normalize_page_markup(spark, data_root / "sf0.001", tmp_path / "xml")
    places_df = extraction.extract_places(spark.read.parquet(str(tmp_path / "xml")))
    assert "Python" not in get_query_plan(places_df)
    expected = rows(page_queries.extract_poi(spark, data_root / "sf0.001"))
    assert_rows(places_df.select("response_id", "url", *flatten_place()), expected)


def test_decodes_only_status_200_and_replaces_invalid_bytes(spark):
    rng = random.Random(0)
    bodies = [
        bytes(rng.choices(b"a\x80\x9f\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff", k=5))
        for _ in range(500)
    ]
    responses = [
        *((200, body) for body in bodies),
        (200, None),
        (204, b"a"),
        (None, b"a"),
    ]
    decoded_df = extraction.decode_pages(
        local_table(spark, responses, "http_status int, body binary")
    )
    expected = [(200, body.decode("utf-8", "replace")) for body in bodies]
    assert_rows(decoded_df, [*expected, (200, ""), (204, None), (None, None)])


def test_white_space_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
