"""From HTTP responses to fields: decode, repair the markup, and apply XPath.

Bodies are parsed where they are read. Repeated responses are dropped only afterwards, when the
rows are narrow, so no page crosses a shuffle.

A table of *pages* has an ``html`` column, or an ``xml`` column if it was repaired beforehand.
Its other columns are passed through.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest.functions import xpath
from placeharvest.functions.evaluation import prevent_inlining
from placeharvest.functions.markup import repair_html
from placeharvest.functions.places import (
    NO_PHONE,
    clear_placeholders,
    build_place_struct,
)
from placeharvest.functions.status import has_page
from placeharvest.functions.text import decode_utf8, null_to_empty, strip
from placeharvest.operators.selectors import (
    FieldMap,
    Selector,
    sort_by_priority,
    validate_xpaths,
)
from placeharvest.schemas import PLACE_FIELDS

# Where the site's place pages hold each field.
PLACE_XPATHS = {
    "name": "//div[@class='POILeftA']/h1/text()",
    "city": "//ul[@class='POI_ulA']//li[2]/a[1]/text()",
    "district": "//ul[@class='POI_ulA']//li[2]/a[2]/text()",
    "street": "//ul[@class='POI_ulA']//li[2]/text()[4]",
    "phone_number": "//li[@class='telCls']/text()[2]",
    "type": "//ul[@class='POI_ulA']/li[4]/text()",
}


def decode_pages(responses: DataFrame) -> DataFrame:
    """Replace ``body`` by ``html``: UTF-8 whatever is declared, and null unless status is 200."""
    return responses.withColumn(
        "html", F.when(has_page(), decode_utf8(F.col("body")))
    ).drop("body")


def responses_to_pages(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """The pages among ``responses``, with their ``response_id`` and any further ``columns``."""
    html = decode_utf8(F.col("body")).alias("html")
    return responses.filter(has_page()).select("response_id", *columns, html)


def repair_pages(pages: DataFrame, for_paths: Sequence[str] = ()) -> DataFrame:
    """Replace ``html`` by well-formed ``xml``, unless that has been done.

    If it is wanted only ``for_paths``, the parts that they can't reach may be left out.
    """
    if "html" not in pages.columns:
        return pages
    xml = repair_html(
        "html",
        xpath.infer_projection(for_paths),
        xpath.extract_referenced_names(for_paths),
    )
    return pages.withColumn("xml", xml).drop("html")


def extract_fields(pages: DataFrame, paths: FieldMap) -> DataFrame:
    """A column per field: its path's first match, stripped, or empty if there is none.

    A field with several paths takes the first that gives a value. Raises ``ValueError`` for an
    unusable path before any page is read.
    """
    choices = validate_xpaths(pages.sparkSession, paths)
    distinct = list(dict.fromkeys(chain.from_iterable(choices.values())))
    values = {
        path: strip(F.get("_found", index)) for index, path in enumerate(distinct)
    }
    fields = {
        field: null_to_empty(
            F.get(F.array_remove(F.array(*map(values.get, own)), ""), 0)
        )
        for field, own in choices.items()
    }
    found = prevent_inlining(xpath.first_matches(F.col("xml"), distinct))
    with_matches = repair_pages(pages, distinct).withColumn("_found", found).drop("xml")
    return with_matches.withColumns(fields).drop("_found")


def extract_places(pages: DataFrame, paths: FieldMap = PLACE_XPATHS) -> DataFrame:
    """The nested record ``poi`` of each page. Entries of ``paths`` beyond its six stay flat."""
    phone_number = clear_placeholders(F.col("phone_number"), NO_PHONE)
    fields = extract_fields(pages, paths).withColumn("phone_number", phone_number)
    return fields.withColumn("poi", build_place_struct()).drop(*PLACE_FIELDS)


def responses_to_places(
    responses: DataFrame, *columns: Column | str, paths: FieldMap = PLACE_XPATHS
) -> DataFrame:
    """One ``poi`` per distinct response with a page, beside any further ``columns``."""
    return extract_places(responses_to_pages(responses, *columns), paths).distinct()


def named_visits(responses: DataFrame) -> DataFrame:
    """The visits that showed a named place. Error and notice pages say nothing about it."""
    return responses_to_places(responses, "url", "fetched_at").filter(
        F.col("poi.name") != ""
    )


def count_matches(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """``selector_id`` and ``n_matches`` for each distinct page and each selector."""
    paths = [selector.xpath for selector in selectors]
    counts = prevent_inlining(xpath.match_counts(F.col("xml"), paths))
    found = repair_pages(pages, paths).withColumn("_found", counts)
    return _explode_selector_results(found, selectors, "n_matches")


def extract_matches(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Every match on each distinct page: ``selector_id``, ``field``, ``position``, ``value``.

    In a session without ``session.SETTINGS``, a predicate sees 10,000 attributes of an element at
    most. Where that may have cost a match, a last row with a null ``value`` says so.
    """
    xml = F.col("xml")
    paths = [selector.xpath for selector in selectors]
    # Most selectors match once or not at all. Only the others need a parse of their own.
    whole = [path for path in paths if not xpath.split_up(path)]
    glance = xpath.counts_and_first_matches(xml, whole)

    def matches_of(path: str) -> Column:
        found = xpath.all_matches(xml, path)
        if path in whole:
            count = F.get("_glance", whole.index(path)).cast("int")
            at_most_one = F.slice("_glance", len(whole) + whole.index(path) + 1, count)
            found = F.when(count > 1, found).otherwise(at_most_one)
        if xpath.depends_on_all_attributes(path):
            found = F.when(
                xpath.has_attribute_overflow(xml), F.array_append(found, None)
            ).otherwise(found)
        return found

    matches = list(map(matches_of, paths))
    found = (
        repair_pages(pages, paths)
        .withColumn("_glance", prevent_inlining(glance))
        .withColumn(
            "_found", prevent_inlining(F.array(*matches).cast("array<array<string>>"))
        )
        .drop("_glance")
    )
    return (
        _explode_selector_results(found, selectors, "values")
        .select("*", F.posexplode("values").alias("position", "value"))
        .withColumn("position", F.col("position") + 1)
        .drop("values")
    )


def extract_with_fallback(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Per distinct page and ``field``, the ``value`` of the first selector that gives one.

    Selectors are tried by priority, those without one last. ``selector_id`` names the winner.
    """
    ranked = sort_by_priority(selectors)
    results: dict[str, list[Column]] = {}
    for index, selector in enumerate(ranked):
        value = F.get("_found", index)
        result = F.struct(
            value.alias("value"), _selector_id_literal(selector).alias("selector_id")
        )
        results.setdefault(selector.field, []).append(F.when(value != "", result))
    winners = F.array(
        *(F.struct(F.lit(f), F.coalesce(*tried)) for f, tried in results.items())
    )
    winners = winners.cast(
        "array<struct<field: string, winner: struct<value: string, selector_id: bigint>>>"
    )
    paths = [selector.xpath for selector in ranked]
    firsts = F.transform(xpath.first_matches(F.col("xml"), paths), strip)
    found = repair_pages(pages, paths).withColumn("_found", firsts).drop("xml")
    return (
        found.distinct()
        .select("*", F.inline(winners))
        .select("*", null_to_empty("winner.value").alias("value"), "winner.selector_id")
        .drop("_found", "winner")
    )


def _explode_selector_results(
    pages: DataFrame, selectors: Sequence[Selector], name: str
) -> DataFrame:
    """Turn ``_found``, with an element per selector, into a row per distinct page and selector."""
    ids = F.array(*map(_selector_id_literal, selectors)).cast("array<bigint>")
    fields = F.lit([selector.field for selector in selectors]).cast("array<string>")
    return (
        pages.drop("xml")
        .distinct()
        .select("*", F.posexplode("_found").alias("_index", name))
        .withColumns(
            {"selector_id": F.get(ids, "_index"), "field": F.get(fields, "_index")}
        )
        .drop("_found", "_index")
    )


def _selector_id_literal(selector: Selector) -> Column:
    return F.lit(selector.selector_id).cast("bigint")
