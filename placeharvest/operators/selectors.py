"""Validate user-supplied XPath selectors before reading any pages, so they cannot fail a job."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import session
from placeharvest.functions import node_order, xpath
from placeharvest.functions.text import WHITE_SPACE

# Maps each field to an XPath, or to several to try in order.
FieldMap = Mapping[str, str | Sequence[str]]

USABLE = "usable"
MISSING = "missing"
INVALID = "invalid"
NOT_TEXT = "not_text"
# The path exceeds the JVM's limits and can't be split. Never occurs with ``session.SPARK_CONF``.
OVER_JVM_LIMIT = "over_jvm_limit"

# The names that XPath 1.0 allows before a parenthesis: core functions, node tests, operators.
_XPATH_FUNCTIONS = frozenset(
    "boolean ceiling concat contains count false floor id lang last local-name name namespace-uri"
    " normalize-space not number position round starts-with string string-length substring"
    " substring-after substring-before sum translate true"
    " comment node processing-instruction text"
    " and div mod or".split()
)

_NAME = r"[^\W\d][\w.-]*+"
_FUNCTION_CALL = re.compile(rf"({_NAME})\s*\(")
_FORBIDDEN_SYNTAX = re.compile(r"[^\w \t\r\n'()\[\].@,:/|+=!<>*-]|(?<!:):(?!:)|/\s+/")
_INNERMOST_PREDICATE = re.compile(r"\[([^\[\]]*)\]")
_SHORT_CIRCUIT = re.compile(r"(?:(?<=[\w*.])\s+|(?<=[)'])\s*)(?:and|or)(?![\w.-])")

_NODE_TEST = (
    rf"(?:\*|(?:comment|node|processing-instruction|text)\s*\([\s']*\)|{_NAME})"
)
_STEP = rf"\s*(?:\.\.?|(?:@|{_NAME}\s*::)?\s*+{_NODE_TEST})\s*+"
_TEXT_STEP = (
    rf"\s*(?:(?:{_NAME}\s*::\s*)?text\s*\(\s*\)|(?:@|attribute\s*::)\s*{_NODE_TEST})\s*"
)
_PATH_TO_TEXT = re.compile(rf"\s*+(?://?)?(?:{_STEP}//?)*{_TEXT_STEP}")

_LIMIT_ERROR_CODE = "JAXP080100"

_valid_xpath_cache: set[str] = set()


class Selector(NamedTuple):
    selector_id: int
    field: str
    priority: int | None
    xpath: str | None
    verdict: str


def judge_selectors(field_selectors: DataFrame) -> list[Selector]:
    """Collect and classify selectors on the driver, since Spark requires XPaths as literals."""
    spark = field_selectors.sparkSession
    rows = field_selectors.select("selector_id", "field", "priority", "xpath").collect()
    return [Selector(*row, classify_xpath(spark, row.xpath)) for row in rows]


def usable_selectors(field_selectors: DataFrame) -> list[Selector]:
    """Return the usable selectors.

    Raises ``ValueError`` rather than dropping a selector that fails only on this JVM's limits.
    """
    selectors = judge_selectors(field_selectors)
    if over_limit_ids := [
        s.selector_id for s in selectors if s.verdict == OVER_JVM_LIMIT
    ]:
        raise ValueError(
            f"selectors {over_limit_ids} need JVMs started with {session.XML_JVM_OPTIONS}"
        )
    return [selector for selector in selectors if selector.verdict == USABLE]


def sort_by_priority(selectors: Iterable[Selector]) -> list[Selector]:
    """Sort by ascending priority, nulls last, breaking ties by ``selector_id``."""
    return sorted(
        selectors, key=lambda s: (s.priority is None, s.priority, s.selector_id)
    )


def build_field_map(selectors: Iterable[Selector]) -> dict[str, list[str]]:
    paths: dict[str, list[str]] = {}
    for selector in sort_by_priority(selectors):
        paths.setdefault(selector.field, []).append(selector.xpath)
    return paths


def validate_xpaths(spark: SparkSession, paths: FieldMap) -> dict[str, list[str]]:
    """Return each field's XPaths as a list, raising ``ValueError`` if any is unusable."""
    validated = {}
    for field, field_paths in paths.items():
        validated[field] = (
            [field_paths]
            if isinstance(field_paths, str)
            else list(field_paths or [None])
        )
        for path in validated[field]:
            verdict = classify_xpath(spark, path)
            if verdict != USABLE:
                raise ValueError(
                    f"a path for {field!r} is unusable ({verdict}): {path!r}"
                )
    return validated


def classify_xpath(spark: SparkSession, path: str | None) -> str:
    """Return ``usable`` for XPath 1.0 location paths to text or attributes, else the error type."""
    if path in _valid_xpath_cache:
        return USABLE
    if path is None or not path.strip(WHITE_SPACE):
        return MISSING
    stripped = xpath.strip_literals(path)
    # Reject syntax the JVM would accept: stray characters, prefixes, a split // and XSLT functions.
    if _FORBIDDEN_SYNTAX.search(stripped) or not _XPATH_FUNCTIONS.issuperset(
        _FUNCTION_CALL.findall(stripped)
    ):
        return INVALID
    base_path, predicates = _split_predicates(stripped)
    # Predicates are evaluated lazily, so test each one separately and without short-circuiting.
    probes = [_SHORT_CIRCUIT.sub(" = ", predicate) for predicate in predicates]
    selects_text = all(
        _PATH_TO_TEXT.fullmatch(branch) for branch in base_path.split("|")
    )
    if selects_text and (parts := xpath.split_up(path)):
        error = _find_xpath_error(spark, [*parts, *probes])
    else:
        error = _find_xpath_error(
            spark, [path, *probes], counted=[path] if selects_text else []
        )
    if error == OVER_JVM_LIMIT and not selects_text:
        error = _find_xpath_error(
            spark,
            [*(f"{branch}|/" for branch in node_order.split_union(path)), *probes],
        )
    if error:
        return error
    if not selects_text:
        return NOT_TEXT
    _valid_xpath_cache.add(path)
    return USABLE


def _split_predicates(path: str) -> tuple[str, list[str]]:
    predicates = []
    while matches := _INNERMOST_PREDICATE.findall(path):
        predicates += matches
        path = _INNERMOST_PREDICATE.sub(" ", path)
    return path, [f"/html[{predicate}]" for predicate in predicates]


def _find_xpath_error(
    spark: SparkSession, probes: list[str], counted: Sequence[str] = ()
) -> str | None:
    """Check expressions for errors with Spark's own XPath engine, without triggering a job."""
    page = F.col("page")
    results = [F.xpath_boolean(page, F.lit(probe)) for probe in probes]
    try:
        empty_page = spark.sql("VALUES ('<html/>') AS pages(page)")
        empty_page.select(*results, xpath.match_counts(page, counted)).first()
    except (Py4JJavaError, PySparkException) as error:
        return OVER_JVM_LIMIT if _LIMIT_ERROR_CODE in str(error) else INVALID
    return None
