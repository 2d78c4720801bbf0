"""Evaluate each branch of an XPath union separately and merge the matches in document order.

Spark's XPath functions return only node values, so each text node and attribute in a repaired page
gets a *marker*: a processing instruction holding its sequence number and value. Each branch is
rewritten to select its nodes' markers, which can be sorted and deduplicated. Markers don't alter
text content, and paths that could match them by accident are rewritten to exclude them.

Markers also expose attributes that were packed into ``OVERFLOW_ATTRIBUTE`` to meet JVM limits.
"""

import re
from collections.abc import Iterable
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.markup import OVERFLOW_ATTRIBUTE, to_jvm_safe_name

_DIGITS = 10
_TAG_OR_TEXT = re.compile(r"<[^/!][^>]*>|(?<=>)[^<]+")
_ATTRIBUTE = re.compile(r' ([^ =]+)="([^"]*)"')

_LITERAL = r""""[^"]*"|'[^']*'"""
_BRACKET_OR_BAR = re.compile(rf"{_LITERAL}|[\[\]()|]")
_LAST_STEP = re.compile(
    r"(?:(?P<text>text\s*\(\s*\))|(?:@|attribute\s*::)\s*(?:(?P<name>[\w.-]+)|\*|node\s*\(\s*\)))"
    r"(?P<predicates>(?:\s*\[\s*\])*)\s*\Z"
)
_NOT_MARKER_PREDICATE = "[not(self::processing-instruction())]"
_MARKER_NODE_TEST = re.compile(
    rf"(?<![\w.-])(?:(?P<node>node\s*\(\s*\))|(?P<mark>processing-instruction\s*\(\s*"
    rf"(?:{_LITERAL})?\s*\)))|(?P<search>//(?=\s*(?:\.|[\w-]+\s*::)))|{_LITERAL}"
)


def split_union(xpath: str) -> list[str]:
    """Split an XPath union into its top-level branches. A non-union path is a single branch."""
    separator_positions = [
        i for i, char in enumerate(_mask_brackets_and_literals(xpath)) if char == "|"
    ]
    return [
        xpath[start + 1 : end].strip()
        for start, end in zip(
            [-1, *separator_positions], [*separator_positions, len(xpath)]
        )
    ]


def to_marker_path(branch: str) -> str | None:
    """Rewrite a branch to select the markers of its nodes.

    Return None if the last step is unsupported, such as an attribute wildcard with a predicate.
    """
    last_step = _LAST_STEP.search(_mask_brackets_and_literals(branch))
    if last_step is None or (
        last_step["predicates"] and not (last_step["text"] or last_step["name"])
    ):
        return None
    node_path = _MARKER_NODE_TEST.sub(_exclude_markers, branch)
    if last_step["text"]:
        return f"{node_path}/following-sibling::node()[1]"
    if last_step["name"]:
        return f"{node_path}/../processing-instruction('{_marker_target(last_step['name'])}')"
    return f"{node_path}[1]/../processing-instruction()[name()!='t']"


def add_order_markers(xml: Column) -> Column:
    def add_markers_to_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [page and insert_markers(page) for page in pages.to_pylist()], pages.type
        )

    cluster.ship_package(SparkSession.active())
    return F.arrow_udf(add_markers_to_batch, "string")(xml)


def union_matches(marked_xml: Column, marker_paths: Iterable[str]) -> Column:
    """Return the values matched by any marker path, deduplicated by node and in document order."""
    markers = F.concat(*(F.xpath(marked_xml, F.lit(path)) for path in marker_paths))
    sorted_markers = F.sort_array(F.array_distinct(markers))
    return F.transform(
        sorted_markers,
        lambda m: F.unhex(F.substr(m, F.lit(_DIGITS + 1))).cast("string"),
    )


def insert_markers(xml: str) -> str:
    """Insert a marker after each text node, and one per attribute after each start tag.

    Attribute markers are sorted by name to match the JVM's attribute order.
    """
    counter = count()

    def build_marker(target: str, value: str) -> str:
        return (
            f"<?{target} {next(counter):0{_DIGITS}}{unescape(value).encode().hex()}?>"
        )

    def append_markers(node: re.Match) -> str:
        if not node[0].startswith("<"):
            return node[0] + build_marker("t", node[0])
        attrs = dict(_ATTRIBUTE.findall(node[0]))
        attrs.update(
            _ATTRIBUTE.findall(
                bytes.fromhex(attrs.pop(OVERFLOW_ATTRIBUTE, "")).decode()
            )
        )
        return node[0] + "".join(
            build_marker(_marker_target(name), attrs[name]) for name in sorted(attrs)
        )

    return _TAG_OR_TEXT.sub(append_markers, xml)


def _marker_target(attribute: str) -> str:
    return to_jvm_safe_name(f"a-{attribute}")


def _mask_brackets_and_literals(xpath: str) -> str:
    """Replace string literals and the contents of brackets and parentheses with spaces."""
    chars, depth, start = list(xpath), 0, 0
    for token in _BRACKET_OR_BAR.finditer(xpath):
        if token[0] in "[(":
            depth, start = depth + 1, start if depth else token.end()
        elif token[0] in "])":
            depth -= 1
            if not depth:
                chars[start : token.start()] = " " * (token.start() - start)
        elif token[0] != "|":
            chars[token.start() : token.end()] = " " * len(token[0])
    return "".join(chars)


def _exclude_markers(step: re.Match) -> str:
    """Rewrite an XPath step to skip markers.

    Excluding all processing instructions is safe because repaired pages have none of their own.
    """
    if step["search"]:
        return f"/descendant-or-self::node(){_NOT_MARKER_PREDICATE}/"
    return step[0] + (_NOT_MARKER_PREDICATE if step["node"] or step["mark"] else "")
