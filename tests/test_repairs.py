"""Recovery of misdecoded records and cleanup of stale link lists, on synthetic pages and sites."""

from placeharvest.cluster import local_table
from placeharvest.operators.list_cleaning import classify_links
from placeharvest.operators.page_audits import recover_misdecoded_records
from placeharvest.queries import pages, web
from placeharvest.sources.link_files import LinkFiles
from tests.support.frames import assert_rows, rows
from tests.support.model import place
from tests.support.odd_tables import START, render_place_page


def test_recovers_page_only_when_a_declared_charset_decodes_it(spark):
    cases = [
        ("gb2312", "charset=utf-8", "gb18030", "gb2312"),
        ("utf-8", "text/html; Charset='Big5'", "big5", "big5"),
        ("nonsense", "charset=ISO-8859-1", "gb18030", None),
        ("hex", None, "gb18030", None),
        ("gbk", "charset=gbk", "utf-8", None),
    ]
    responses = [
        (
            response_id,
            "u",
            200,
            header,
            render_place_page("東門").replace("utf-8", meta).encode(encoding),
        )
        for response_id, (meta, header, encoding, _) in enumerate(cases)
    ]
    schema = "response_id bigint, url string, http_status int, content_type string, body binary"
    recovered = recover_misdecoded_records(
        local_table(spark, responses * 2, schema)
    ).select("charset", "name")
    assert_rows(recovered, [(case[3], "東門") for case in cases if case[3]])


def test_recovers_gbk_encoded_stored_pages(spark, model):
    expected = [
        (page.response_id, page.url, "gbk", *place(text))
        for page in model.pages
        for body in [page.body or b""]
        for text in [body.decode("gb18030", "ignore")]
        if b'charset="gbk"' in body or "gbk" in (page.content_type or "").lower()
        if text.encode("gb18030") == body != body.decode("utf-8", "ignore").encode()
    ]
    assert_rows(pages.recover_garbled_places(spark, model.data_dir), expected)


def test_classifies_every_link_and_deduplicates_by_page(spark):
    responses_by_name = {
        "gone": (410, None),
        "old": (301, "http://s/new#top"),
        "to-gone": (302, "http://s/gone"),
        "to-front": (301, "http://s"),
        "loop": (301, "http://s/loop"),
        "busy": (503, None),
    }
    responses = local_table(
        spark,
        [
            (n, f"http://s/{name}", START, *response)
            for n, (name, response) in enumerate(responses_by_name.items())
        ],
        "response_id bigint, url string, fetched_at timestamp, http_status int, redirect_to string",
    )
    cases = [
        (" HTTP://S:80/a", "kept", "http://s/a"),
        ("http://s/a", "duplicate", None),
        ("http://s/old", "moved", "http://s/new"),
        ("http://s/new", "duplicate", None),
        ("http://s/busy", "kept", "http://s/busy"),
        *(
            (f"http://s/{name}", "dead", None)
            for name in ("gone", "to-gone", "to-front", "loop")
        ),
        *[("text", "no_url", None)] * 2,
    ]
    expected = [("x", row_no, *case) for row_no, case in enumerate(cases)]
    links = local_table(
        spark,
        [row[:3] for row in expected],
        "source_file string, row_no bigint, link string",
    )
    assert_rows(classify_links(links, responses), expected)


def test_cleaned_lists_contain_updated_links_in_order_without_duplicates(
    spark, model, tmp_path
):
    cleaned = sorted(rows(web.clean_link_lists(spark, model.data_dir, tmp_path)))
    assert [row[:3] for row in cleaned] == sorted(row[:3] for row in model.links)
    written = [
        link for *_, link in sorted(rows(LinkFiles.below(spark, [tmp_path]).load()))
    ]
    assert (
        written == [row[4] for row in cleaned if row[4]] == list(dict.fromkeys(written))
    )
