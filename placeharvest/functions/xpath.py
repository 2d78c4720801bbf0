"""Evaluate XPath expressions in batches to avoid reparsing each page.

Every Spark ``xpath`` call reparses its document, which costs more than evaluating the path.
Multiple paths are therefore combined into a single ``concat()`` whose result is then split.
Content that no path can reach can also be pruned from the document.

Unless the JVM's XML limits are lifted, oversized unions are evaluated in parts and merged by
``node_order``. So are attribute wildcards, as an element may exceed the JVM's attribute limit.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from placeharvest import session
from placeharvest.functions import node_order
from placeharvest.functions.markup import (
    OVERFLOW_ATTRIBUTE,
    ElementProjection,
    to_jvm_safe_name,
)

# XML forbids this character, so it cannot appear in a value.
_SEPARATOR = "\x01"

# Unless its limits are lifted, the JVM allows at most 100 operators and 10 groups per expression.
_MAX_OPERATORS = 95
_MAX_GROUPS = 9
_OPERATOR = re.compile(r"//|::|[/\[(@|*+<>=!.$-]|\b(?:and|or|div|mod)\b(?![\[/])")
_GROUP = re.compile(r"(?:(?<![\w-])|\b(?:and|or|div|mod))\(")

_LITERAL = re.compile(r""""[^"]*"|'[^']*'""")
_NAME_OR_LITERAL = re.compile(rf"([^\W\d][\w.-]*)|{_LITERAL.pattern}")
# Match a descendant search by element name, with an optional non-positional predicate, and the
# steps local to that element. String literals are blanked before these patterns are applied.
_PREDICATE = r"(?:@[\w-]+|text\(\))(?:='')?|contains\(@[\w-]+, ?''\)"
_DESCENDANT_SEARCH = re.compile(rf"//([a-z][a-z0-9]*)(?:\[(?:{_PREDICATE})\])?(?=/)")
_STEP = rf"(?:text\(\)|@?(?:\*|[\w-]+))(?:\[(?:[0-9]+|last\(\)|{_PREDICATE})\])*"
_LOCAL_PATH = re.compile(
    rf"{_DESCENDANT_SEARCH.pattern}(/following-sibling::{_STEP})?(?://?{_STEP})+"
)
_ATTRIBUTE_PREDICATE = re.compile(
    r"""//\w+\[(?:contains\()?@([\w-]+)[=, ]+(['"])([\w .:/-]+)\2"""
)
_ANY_ATTRIBUTE = re.compile(r"(?:@|attribute\s*::)\s*(?:\*|node\s*\(\s*\))")


def first_matches(xml: Column, paths: Sequence[str]) -> Column:
    """Return an array with the text of each path's first match, or an empty string if none."""
    return _glance(xml, [(path, False) for path in paths])


def match_counts(xml: Column, paths: Sequence[str]) -> Column:
    """Return an array with the number of nodes that each path selects."""
    return _glance(xml, [(path, True) for path in paths]).cast("array<int>")


def counts_and_first_matches(xml: Column, paths: Sequence[str]) -> Column:
    """Return a string array of ``match_counts`` followed by ``first_matches``."""
    return _glance(
        xml, [(path, is_count) for is_count in (True, False) for path in paths]
    )


def all_matches(xml: Column, path: str) -> Column:
    """Return the text nodes or attribute values that a path selects, in document order."""
    if marker_paths := split_up(path):
        return node_order.union_matches(node_order.add_order_markers(xml), marker_paths)
    return F.xpath(xml, F.lit(_use_descendant_axis(path)))


def split_up(path: str) -> list[str]:
    """Return the marker paths to evaluate instead of ``path``, or an empty list to run it as is."""
    is_simple = _is_within_limits(
        f"count({_use_descendant_axis(path)})"
    ) and not _has_attribute_wildcard(path)
    if is_simple or session.lifts_xml_limits(SparkSession.active()):
        return []
    branches = [
        node_order.to_marker_path(_use_descendant_axis(branch))
        for branch in node_order.split_union(path)
    ]
    return (
        []
        if None in branches
        else ["|".join(batch) for batch in _batch_expressions(branches, "|")]
    )


def depends_on_all_attributes(path: str) -> bool:
    """Check whether a predicate or later step depends on all attributes of an element."""
    branches = node_order.split_union(strip_literals(path))
    return any(
        match.end() < len(branch)
        for branch in branches
        for match in _ANY_ATTRIBUTE.finditer(branch)
    )


def has_attribute_overflow(xml: Column) -> Column:
    """Check whether markup repair packed any attributes into the overflow attribute."""
    return xml.rlike(f' {OVERFLOW_ATTRIBUTE}="[0-9a-f]++">')


def infer_projection(paths: Iterable[str]) -> ElementProjection | None:
    """Infer which elements of a page the paths need, or return None if any may be non-local.

    This is projection as in Marian and Simeon, "Projecting XML Documents" (2003).
    """
    elements, with_siblings = [], []
    for path in paths:
        path_match = _LOCAL_PATH.fullmatch(strip_literals(path))
        if not path_match or path_match[1] == "html":
            return None
        predicate = _ATTRIBUTE_PREDICATE.match(path)
        attribute_pattern = (
            f'[^>]* {predicate[1]}="[^"]*{re.escape(predicate[3])}' if predicate else ""
        )
        (with_siblings if path_match[2] else elements).append(
            f"<{path_match[1]}(?=[ >]){attribute_pattern}"
        )
    projection = ElementProjection(
        *("|".join(sorted(set(tags))) for tags in (elements, with_siblings))
    )
    return projection if any(projection) else None


def extract_referenced_names(paths: Iterable[str]) -> set[str]:
    """Return every element or attribute name that the paths may reference."""
    return {
        to_jvm_safe_name(name)
        for path in paths
        for name in _NAME_OR_LITERAL.findall(path)
    }


def strip_literals(path: str) -> str:
    return _LITERAL.sub("''", path)


def _use_descendant_axis(path: str) -> str:
    """Rewrite a leading ``//`` to the cheaper descendant axis if the step is non-positional."""
    path = _NAME_OR_LITERAL.sub(
        lambda match: to_jvm_safe_name(match[1]) if match[1] else match[0], path
    )
    return (
        "/descendant::" + path[2:]
        if _DESCENDANT_SEARCH.match(strip_literals(path))
        else path
    )


def _has_attribute_wildcard(path: str) -> bool:
    return bool(_ANY_ATTRIBUTE.search(strip_literals(path)))


def _glance(xml: Column, queries: Sequence[tuple[str, bool]]) -> Column:
    """Evaluate each (path, is_count) query to its match count or first match, as a string."""
    results = []
    for is_split, group in groupby(queries, lambda query: bool(split_up(query[0]))):
        if is_split:
            matches = ((all_matches(xml, path), is_count) for path, is_count in group)
            values = (
                F.size(m).cast("string") if is_count else F.get(m, 0)
                for m, is_count in matches
            )
            results.append(F.array(*(F.coalesce(value, F.lit("")) for value in values)))
        else:
            templates = (
                ("count({})" if is_count else "{}", path) for path, is_count in group
            )
            results.append(
                _evaluate_as_strings(
                    xml,
                    [
                        template.format(_use_descendant_axis(path))
                        for template, path in templates
                    ],
                )
            )
    return F.concat(*results) if results else F.array().cast("array<string>")


def _evaluate_as_strings(xml: Column, expressions: Sequence[str]) -> Column:
    delimiter = f",'{_SEPARATOR}',"
    batched_exprs = [
        batch[0] if len(batch) == 1 else f"concat({delimiter.join(batch)})"
        for batch in _batch_expressions(expressions)
    ]
    return F.concat(
        *(
            F.split(F.xpath_string(xml, F.lit(expr)), _SEPARATOR)
            for expr in batched_exprs
        )
    )


def _batch_expressions(
    expressions: Sequence[str], delimiter: str = ","
) -> Iterator[list[str]]:
    has_xml_limits = not session.lifts_xml_limits(SparkSession.active())
    batch: list[str] = []
    for expression in expressions:
        if (
            batch
            and has_xml_limits
            and not _is_within_limits(delimiter.join([*batch, expression]))
        ):
            yield batch
            batch = []
        batch.append(expression)
    if batch:
        yield batch


def _is_within_limits(expression: str) -> bool:
    stripped = strip_literals(expression)
    n_operators = len(_OPERATOR.findall(stripped))
    n_groups = len(_GROUP.findall(stripped))
    return n_operators <= _MAX_OPERATORS and n_groups <= _MAX_GROUPS
