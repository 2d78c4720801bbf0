"""Pure-Python reference implementation that computes expected job outputs row by row."""

import re
import unicodedata
from collections import defaultdict, namedtuple
from functools import cache, cached_property
from urllib.parse import urljoin

import pyarrow.parquet as pq

from placeharvest.functions.urls import MISSING_VALUES
from placeharvest.operators.extraction import PLACE_XPATHS
from placeharvest.schemas import PLACE_FIELDS
from tests.support import html_tree

Outcome = namedtuple("Outcome", "status http_status attempts response")
Record = namedtuple("Record", ["link", "row_no", "logged_at", *PLACE_FIELDS])

NULL_RECORD = (None,) * 6


def is_valid_link(link: str | None) -> bool:
    return bool(link and link.strip() and link not in MISSING_VALUES)


def fold(text: str) -> str:
    non_whitespace = (c for c in unicodedata.normalize("NFKC", text) if not c.isspace())
    return "".join(c.lower() if c.isascii() else c for c in non_whitespace)


def extract_phone_numbers(text: str) -> list[str]:
    parts = re.split("[,;/、]", unicodedata.normalize("NFKC", text))
    numbers = ["".join(c for c in part if c in "0123456789") for part in parts]
    return list(dict.fromkeys(number for number in numbers if 7 <= len(number) <= 15))


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def is_redirect(response) -> bool:
    return response.http_status in (301, 302, 303, 307, 308) and bool(
        response.redirect_to
    )


def decode_body(response) -> str:
    return (response.body or b"").decode("utf-8", "replace")


@cache
def matches(html: str, xpath: str) -> list[str]:
    return html_tree.select(_tree(html), xpath)


def first_match(html: str, xpath: str) -> str:
    return next(iter(matches(html, xpath)), "").strip()


@cache
def place(html: str) -> tuple:
    fields = {field: first_match(html, xpath) for field, xpath in PLACE_XPATHS.items()}
    return tuple(
        "" if (field, value) == ("phone_number", "无，") else value
        for field, value in fields.items()
    )


def extract_record(outcome: Outcome) -> tuple:
    return (
        place(decode_body(outcome.response)) if outcome.status == "ok" else NULL_RECORD
    )


def parse_csv_records(text: str) -> tuple[list[list[str]], bool]:
    """Return the complete CSV records and whether the text ends inside a quoted field."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for character in text.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character in "\r\n":
            records += [fields] if raw_record.strip(" \t") else []
            fields, raw_record, state = [""], "", "start"
            continue
        else:
            fields[-1], state = fields[-1] + character, "plain"
        raw_record += character
    return records, state == "quoted"


def parse_link_file(content: bytes) -> tuple[str | None, list[str | None]]:
    """Return `(None, links)` for a valid link file, otherwise `(rejection_reason, [])`."""
    if content.decode("utf-8", "ignore").encode() != content:
        return "not_utf8", []
    records, has_unclosed_quote = parse_csv_records(content.decode())
    if has_unclosed_quote or not records:
        return "open_quote" if has_unclosed_quote else "empty", []
    if "link" not in records[0]:
        return "no_link_column", []
    index = records[0].index("link")
    return None, ["".join(record[index : index + 1]) or None for record in records[1:]]


_tree = cache(html_tree.parse)


class ReferenceModel:
    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def table(self, name: str) -> list:
        table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    @cached_property
    def links(self) -> list:
        rows_by_key = {row[:2]: row for row in self.table("link_rows")}
        return [row for row in rows_by_key.values() if is_valid_link(row.link)]

    @cached_property
    def current_entries(self) -> dict:
        entries = sorted(self.table("run_ledger"), key=lambda entry: entry.run_id)
        return {entry[:2]: entry for entry in entries}

    @cached_property
    def pending(self) -> list:
        return [row for row in self.links if row[:2] not in self.current_entries]

    @cached_property
    def next_run_id(self) -> int:
        return (
            max((entry.run_id for entry in self.current_entries.values()), default=0)
            + 1
        )

    @cached_property
    def records(self) -> list[Record]:
        """Return the latest successful record for each link."""
        latest_by_link = {}
        for entry in sorted(
            self.current_entries.values(), key=lambda e: (e.run_id, e.logged_at, e[:2])
        ):
            if entry.status == "ok":
                values = {
                    **(entry.poi or {}),
                    **((entry.poi or {}).get("address") or {}),
                }
                if (values.get("phone_number") or "").strip() == "无，":
                    del values["phone_number"]
                fields = (values.get(field) or "" for field in PLACE_FIELDS)
                latest_by_link[entry.link] = Record(
                    entry.link, entry.row_no, entry.logged_at, *fields
                )
        return list(latest_by_link.values())

    @cached_property
    def responses(self) -> list:
        return sorted(
            set(self.table("http_responses")),
            key=lambda r: (r.fetched_at, r.response_id),
        )

    @cached_property
    def pages(self) -> list:
        return [response for response in self.responses if response.http_status == 200]

    @cached_property
    def named_visits(self) -> dict:
        return group_by_key(
            (page for page in self.pages if place(decode_body(page))[0]),
            lambda p: p.url,
        )

    @cached_property
    def page_links(self) -> list[tuple]:
        """Return a (page, target URL) pair for each outgoing link."""
        return [
            (page, target)
            for page in self.pages
            for href in matches(decode_body(page), "//a/@href")
            for target in [urljoin(page.url, href.strip()).partition("#")[0]]
            if target.startswith(("http://", "https://")) and target != page.url
        ]

    @cached_property
    def _by_url(self) -> dict:
        return group_by_key(self.responses, lambda response: response.url)

    def fetch(self, link: str, attempts: range = range(1, 4)) -> Outcome:
        for attempt in attempts:
            http_status, response = self._request(link, attempt)
            if http_status == 200:
                break
        return Outcome(
            "ok" if http_status == 200 else "failed", http_status, attempt, response
        )

    def scraped(self, link: str) -> tuple:
        """Return the status, HTTP status, attempt count and six place fields for a link."""
        outcome = self.fetch(link)
        return *outcome[:3], *extract_record(outcome)

    def _request(self, url: str, attempt: int) -> tuple:
        for _ in range(31):
            if url not in self._by_url:
                return 404, None
            response = self._by_url[url][:attempt][-1]
            if not is_redirect(response):
                return response.http_status, response
            url = response.redirect_to
        return None, None
