"""Small synthetic input tables with ties, duplicates, nulls and malformed data."""

import random
from datetime import UTC, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.schemas import TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)
HEADER = "name,city,district,street,phone_number,type"

_NAMES = [
    "甲乙 Cafe",
    "甲乙ＣＡＦＥ",
    "甲乙Cafés",
    '"丙", 丁',
    "𠮷野家",
    "～野家",
    "\ufffd店",
    "\u3000",
    "",
]
_CITIES = ["东城", "东 城", "西城", ""]
_STREETS = ["长街1号", "长街１号", "长街1号旁", "短巷\r\n2号", "短巷\n2号", ""]
_PHONES = [
    "无，",
    " 无， ",
    "无，1",
    "0001-234567",
    "０００１２３４５６７／(0002)7654321",
    "12;00027654321",
    "",
]
_TYPES = ["面食、小吃", "小吃、 小吃、", "NA", "茶饮", "书、画、琴、棋、花", ""]
_EDGE_CASE_LINKS = [
    *(
        None,
        "",
        " \u3000",
        "NA",
        " NA",
        "null",
        "\u200b",
        "https://",
        "not a url",
        'a,"b"\n',
    ),
    *(
        "HTTP://A.example:80",
        "http://a.example/#x\ny",
        "https://a.example:80?q",
        "http://a_b/",
    ),
    *(
        " http://a.example/\xa0",
        "http://a.example:/",
        "https://a.example/𠮷",
        "https://a.example/～",
    ),
]


def folder(kind: str, data_root: Path, tmp_path_factory) -> Path:
    sample_dir = data_root / "sf0.01"
    if kind == "sample":
        return sample_dir
    return write(
        tmp_path_factory.mktemp(kind),
        sample_dir,
        generate_tables(seed=1) if kind == "odd" else {},
    )


def write(target: Path, schema_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    for name in TABLES:
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return target


def render_place_page(
    name="", city="", district="", street="", phone_number="", place_type="", extra=""
) -> str:
    name, city, district, street, phone_number, place_type = map(
        escape, (name, city, district, street, phone_number, place_type)
    )
    return f"""<!DOCTYPE html><html><head><meta charset="utf-8"></head><body>
<div class="POILeftA"><h1> {name} </h1>
<ul class="POI_ulA">
<li>updated<br></li>
<li><b>address</b>:<a>{city}</a>/<a>{district}</a>/<br> {street} </li>
<li class="telCls">phone<b>:</b> {phone_number} </li>
<li><b>type</b> {place_type} </li>
</ul></div>{extra}</body></html>"""


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    urls = [f"https://{rng.choice('ab')}.example/p/{number}" for number in range(60)]
    redirect_chain = [f"https://c.example/hop/{number}" for number in range(45)]
    links = [*urls, *urls, *_EDGE_CASE_LINKS, *redirect_chain[12:17], *[urls[0]] * 40]
    responses = _responses(rng, urls, redirect_chain)
    link_rows = [
        (source, row_no, rng.choice(links), _random_timestamp(rng))
        for source, n_rows in {
            "q/a.csv": 150,
            "r/a.csv": 40,
            "../𠮷": 25,
            "/～": 25,
            "b": 3,
        }.items()
        for row_no in rng.sample(range(1, 2 * n_rows), n_rows)
    ]
    return {
        "link_rows": _add_duplicates(rng, link_rows),
        "run_ledger": _add_duplicates(rng, _ledger(rng, link_rows, urls)),
        "http_responses": _add_duplicates(rng, responses),
        "page_labels": [
            (row[0], rng.choice(["place", "gone", None])) for row in responses[::3]
        ],
        "match_labels": [
            (
                number,
                rng.choice(urls),
                rng.choice(urls),
                rng.choice([True, False, None]),
            )
            for number in range(40)
        ],
        "pages": [
            (1, None, None),
            (2, "u", ""),
            (
                3,
                "u",
                "<title> a &amp</title><article><h1>\n<i>b</i>c</h1><p><b>d<footer>&copy; e",
            ),
        ],
        "field_selectors": [
            *(
                (selector_id, field, 1, path)
                for selector_id, (field, path) in enumerate(PLACE_XPATHS.items())
            ),
            (10, "name", None, "//h1/text()"),
            (11, "name", -1, "//ul/li[4]/text()"),
            (12, "name", 1, "//li/text()"),
            (13, "Name", 1, "//a/@href"),
            (14, "bad", 1, "//a["),
            (15, "bad", 1, "//a"),
            (16, "bad", None, None),
        ],
        **_files(rng, links),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    seconds = rng.choice([0, 0, 60, 120.000001, 86_399])
    return START + timedelta(
        days=rng.choice([0, 1, 3, 6, 7, 8, 9, 15, 22]), seconds=seconds
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_place(rng: random.Random) -> list[str]:
    choices = (_NAMES, _CITIES, ["南区", ""], _STREETS, _PHONES, _TYPES)
    return [rng.choice(values) for values in choices]


def _random_body(rng: random.Random, url: str) -> bytes | None:
    hrefs = [
        f"../p/{rng.randrange(90)}",
        f" /new/{rng.randrange(9)}#x",
        "?a=1,2",
        "#",
        "mailto:x",
    ]
    anchors = "".join(f'<a href="{href}">more</a>' for href in rng.sample(hrefs, 2))
    page = render_place_page(
        *_random_place(random.Random(f"{url}{rng.random() < 0.3}")), extra=anchors
    )
    malformed_bodies = [
        None,
        b"",
        "<h1>已下线</h1>".encode(),
        page.encode("gb18030"),
        page.replace("</li>", "")
        .replace("\n", "\r\n")
        .replace("\r\r", "\r")
        .encode("utf-8-sig"),
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.3 else page.encode()


def _responses(
    rng: random.Random, urls: list[str], redirect_chain: list[str]
) -> list[tuple]:
    statuses = [
        200,
        200,
        200,
        200,
        204,
        301,
        304,
        308,
        403,
        404,
        410,
        429,
        500,
        503,
        None,
        None,
    ]
    redirect_targets = [*urls, "", None, "https://nowhere.example/"]
    exchanges = [
        (url, rng.choice(statuses), rng.choice(redirect_targets))
        for url in [*rng.choices(urls[:55], k=330), *[urls[0]] * 160]
    ]
    exchanges += [
        (url, 302, target) for url, target in zip(redirect_chain, redirect_chain[1:])
    ]
    exchanges += [
        (redirect_chain[-1], 200, None),
        (urls[55], 301, urls[56]),
        (urls[56], 307, urls[56]),
    ]
    response_ids = rng.sample(range(-50, 5_000), len(exchanges))
    content_types = [
        None,
        "text/html",
        "a; CHARSET = x; Charset=' GBK\"; charset=y",
        "charset=É",
    ]
    return [
        (
            response_id,
            url,
            rng.choice([url.split("/")[2]] * 9 + [None]),
            _random_timestamp(rng),
            status,
            None if status else "timeout",
            target,
            rng.choice([None, rng.randrange(900)]),
            rng.choice(content_types),
            _random_body(rng, url),
        )
        for response_id, (url, status, target) in zip(response_ids, exchanges)
    ]


def _ledger(rng: random.Random, link_rows: list[tuple], urls: list[str]) -> list[tuple]:
    rows = [row[:3] for row in rng.sample(link_rows[:-3], 130)]
    rows += [
        ("old/a.csv", row_no, f"https://old.example/{row_no}")
        for row_no in range(1, 120)
    ]
    rows += [("r/a.csv", 10**12, urls[0])]
    entries = []
    for source, row_no, link in rows:
        for run_id in rng.sample([1, 2, 5, 9], rng.randint(1, 3)):
            name, *address, phone, place_type = (
                rng.choice([v] * 9 + [None]) for v in _random_place(rng)
            )
            poi = rng.choice(
                [(name, tuple(address), phone, place_type)] * 9
                + [(name, None, None, place_type), None]
            )
            outcome = rng.choice(["ok", "ok", "ok", "failed", "OK"]), rng.choice(
                [200, 404, None]
            )
            logged_link = link if link and rng.random() < 0.9 else rng.choice(urls)
            details = (
                rng.randint(1, 3),
                rng.choice([None, "timeout"]),
                poi,
                _random_timestamp(rng),
            )
            entries.append((source, row_no, logged_link, run_id, *outcome, *details))
    return entries


def _files(rng: random.Random, links: list[str | None]) -> dict[str, list[tuple]]:
    def make_csv_lines(count: int, newline: str = "\n") -> str:
        cells = (
            '"' + (link or "").replace('"', '""') + '"'
            for link in rng.choices(links, k=count)
        )
        return "".join(
            f"{n},{cell}{rng.choice(['', ',x', newline + ' '])}{newline}"
            for n, cell in enumerate(cells)
        )

    link_lists = {
        "in/a.csv": "id,link\n" + make_csv_lines(60),
        "in/deep/er/a.csv": "\ufeff\r\n\t\r\nid,link,link\r\n"
        + make_csv_lines(20, "\r\n")
        + "short",
        "in/_b [1]+%20=.gz": "id,link\r" + make_csv_lines(12, "\r"),
        "in/.hidden/c": '"two\nlines","li"nk\n' + make_csv_lines(12),
        "in/header only": "link",
        "in/empty": "",
        "in/blank": "\ufeff \n",
        "in/cut": 'link\nx\n"y\n',
        "in/cut header": '"link',
        "in/other": "Link, link\nx,y\n",
        "inner/outside.csv": "id,link\n" + make_csv_lines(3),
    }
    contents = {path: text.encode() for path, text in link_lists.items()} | {
        "in/deep/c": b"link\n\xff"
    }
    logs = {
        "a.csv": "1\n1\r\n 9\xa0\n3\n007\r\n",
        "c": "4\n\n",
        "_b [1]+%20=.gz": "2\r5",
        "gone": "",
    }
    details = {
        "detail_a.csv": f'\ufeff{HEADER}\r\n,,,,,\r\n\ufeff{HEADER}\r\na,"b\nc",NA,,无，,f\r\na,"b',
        "detail_c": "a,b\n\na,b,c,d,e,f,g\na,b,c,d,e,f",
        "detail_none": "",
        "notes": "a,b,c,d,e,f\n",
    }
    appends = [
        ("in/a.csv", make_csv_lines(5)),
        ("in/deep/er/a.csv", "\n" + make_csv_lines(5)),
        ("in/.hidden/c", '1,"open'),
        ("in/cut", '"\n'),
        ("new/d", "id,link\n"),
        ("new/d", make_csv_lines(5)),
    ]
    roots = ["in", "in//", "in/deep", "new", "IN", "in/a.csv", "./in", "/", "", None]
    return {
        "scan_roots": [(root,) for root in roots],
        "link_files": [
            (path, _random_timestamp(rng), content)
            for path, content in contents.items()
        ],
        "link_appends": [
            (n, path, START, text.encode()) for n, (path, text) in enumerate(appends)
        ],
        "done_logs": [
            *((f"done_{n}.log", text) for n, text in logs.items()),
            ("done_.log", "1"),
        ],
        "detail_files": [(name, text.encode()) for name, text in details.items()],
    }
