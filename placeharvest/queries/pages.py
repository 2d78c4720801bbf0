"""Extraction from stored pages, and extraction quality checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions import xpath
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.places import flatten_place
from placeharvest.functions.text import REPLACEMENT_CHARACTER
from placeharvest.learning import layouts, page_kinds, selector_induction
from placeharvest.operators import extraction, history, page_audits, selectors
from placeharvest.operators.ledger import get_latest_records
from placeharvest.operators.membership import deduplicate_by_key
from placeharvest.sources.tables import read_table_for_parsing, read_table

ARTICLE_XPATHS = {
    "title": "//title/text()",
    "headline": "//article/h1/text()",
    "second_nav": "//nav//li[2]/a[1]/text()",
    "ad": "//div[@class='ad']/text()",
    "footer": "//footer/text()",
}


def decode_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write decoded pages, and return their lengths, replacement character counts and checksums."""
    responses = deduplicate_by_key(
        read_table(spark, data_dir, "http_responses"), "response_id"
    )
    decoded = extraction.decode_pages(
        responses.select("response_id", "url", "http_status", "body")
    )
    stored = cluster.write_table(decoded, cluster.resolve_output_folder(spark, out_dir))
    replacement = F.lit(REPLACEMENT_CHARACTER)
    n_replacements = F.when(~F.contains("html", replacement), 0).otherwise(
        F.regexp_count("html", replacement)
    )
    return stored.select(
        "response_id",
        "http_status",
        F.char_length("html").cast("bigint").alias("n_chars"),
        n_replacements.cast("bigint").alias("n_replacements"),
        F.sha2("html", 256).alias("html_sha256"),
    )


def normalize_page_markup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every page as well-formed ``xml``, and return its size and node counts.

    The extraction operators accept this table in place of raw pages, which avoids Python UDFs.
    """
    responses = read_table(spark, data_dir, "http_responses")
    pages = extraction.responses_to_pages(responses, "url", "host", "fetched_at")
    pages = deduplicate_by_key(pages, "response_id")
    repaired = extraction.repair_pages(cluster.use_all_cores(pages, scan=responses))
    stored = cluster.write_table(
        repaired, cluster.resolve_output_folder(spark, out_dir)
    )
    counts = prevent_inlining(xpath.match_counts(F.col("xml"), ["//*", "//text()"]))
    return stored.withColumn("counts", counts).select(
        "response_id",
        "url",
        F.char_length("xml").cast("bigint").alias("n_chars"),
        F.get("counts", 0).alias("n_elements"),
        F.get("counts", 1).alias("n_text_nodes"),
        F.sha2("xml", 256).alias("xml_sha256"),
    )


def extract_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six-field place record from every stored page."""
    places = extraction.responses_to_places(
        read_table_for_parsing(spark, data_dir), "url"
    )
    return places.select("response_id", "url", *flatten_place())


def extract_fields(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = ARTICLE_XPATHS
) -> DataFrame:
    """Extract fields from the generic ``pages`` table, using a mapping of field name to XPath."""
    pages = read_table_for_parsing(spark, data_dir, "pages")
    return extraction.extract_fields(pages.select("page_id", "html"), paths)


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all matches of each valid selector from each stored page, in document order."""
    valid_selectors = selectors.usable_selectors(
        read_table(spark, data_dir, "field_selectors")
    )
    matches = extraction.extract_matches(_read_pages(spark, data_dir), valid_selectors)
    return matches.select("response_id", "selector_id", "position", "field", "value")


def extract_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from old and new page layouts by trying selectors in priority order."""
    valid_selectors = selectors.usable_selectors(
        read_table(spark, data_dir, "field_selectors")
    )
    return extraction.extract_with_fallback(
        _read_pages(spark, data_dir), valid_selectors
    )


def validate_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a field map before a run, reporting invalid selectors and what valid ones match."""
    validated = selectors.judge_selectors(
        read_table(spark, data_dir, "field_selectors")
    )
    return page_audits.selector_report(_read_pages(spark, data_dir), validated)


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days when name extraction starts failing for a host, e.g. after a redesign."""
    return page_audits.detect_selector_drift(read_table_for_parsing(spark, data_dir))


def blank_record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the content of pages whose extracted fields are all empty."""
    return page_audits.summarize_blank_pages(read_table_for_parsing(spark, data_dir))


def charset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts with UTF-8 decoding errors, and whether the declared charset explains them."""
    return page_audits.charset_audit(read_table(spark, data_dir, "http_responses"))


def recover_garbled_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from pages with UTF-8 decoding errors, using their declared charset."""
    return page_audits.recover_misdecoded_records(
        read_table(spark, data_dir, "http_responses")
    )


def place_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each place, with validity intervals."""
    versions = history.place_versions(
        extraction.named_visits(read_table_for_parsing(spark, data_dir))
    )
    return cluster.write_table(versions, cluster.resolve_output_folder(spark, out_dir))


def classify_page_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as a place, a listing, a removal notice or an access-blocked page."""
    labels = read_table(spark, data_dir, "page_labels")
    return page_kinds.classify_pages(_read_pages(spark, data_dir), labels)


def group_page_layouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each page's layout, and return a summary that flags layouts the selectors miss."""
    page_layouts = layouts.assign_layouts(
        _read_pages(spark, data_dir, "host", "fetched_at")
    )
    stored = cluster.write_table(
        page_layouts, cluster.resolve_output_folder(spark, out_dir)
    )
    return layouts.summarize_layouts(stored)


def learn_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn replacement selectors for redesigned pages from the ledger's earlier records."""
    records = get_latest_records(read_table(spark, data_dir, "run_ledger"))
    return selector_induction.learn_selectors(
        _read_pages(spark, data_dir, "url"), records
    )


def _read_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return extraction.responses_to_pages(
        read_table_for_parsing(spark, data_dir), *columns
    )
