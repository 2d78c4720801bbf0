"""Schemas of the tables that the jobs read and write."""

PLACE_FIELDS = ("name", "city", "district", "street", "phone_number", "type")
ROW_KEY = ("source_file", "row_no")
VISIT_ORDER = ("fetched_at", "response_id")

PLACE_SCHEMA = (
    "struct<name: string, address: struct<city: string, district: string, street: string>,"
    " phone_number: string, type: string>"
)

LINK_ROWS_SCHEMA = "source_file string, row_no bigint, link string, listed_at timestamp"
RUN_LEDGER_SCHEMA = (
    "source_file string, row_no bigint, link string, run_id bigint, status string,"
    f" http_status int, attempts int, error string, poi {PLACE_SCHEMA}, logged_at timestamp"
)
HTTP_RESPONSES_SCHEMA = (
    "response_id bigint, url string, host string, fetched_at timestamp, http_status int,"
    " error string, redirect_to string, elapsed_ms int, content_type string, body binary"
)

TABLES = {
    "scan_roots": "root_dir string",
    "field_selectors": "selector_id bigint, field string, priority int, xpath string",
    "link_files": "path string, modified_at timestamp, content binary",
    "link_appends": "append_id bigint, path string, appended_at timestamp, content binary",
    "done_logs": "log_name string, content string",
    "detail_files": "file_name string, content binary",
    "link_rows": LINK_ROWS_SCHEMA,
    "run_ledger": RUN_LEDGER_SCHEMA,
    "http_responses": HTTP_RESPONSES_SCHEMA,
    "page_labels": "response_id bigint, kind string",
    "match_labels": "pair_id bigint, link_a string, link_b string, same_place boolean",
    "pages": "page_id bigint, url string, html string",
}
