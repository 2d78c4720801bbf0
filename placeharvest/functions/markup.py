"""Convert malformed HTML into well-formed XML that Spark's XPath functions can parse.

Selectors such as ``li[2]/text()[4]`` index text nodes by position, so the repair preserves those
positions: whitespace and comment nodes are retained, and entities never split a node.
"""

import hashlib
import operator
import re
from collections.abc import Iterable, Iterator, Set
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placeharvest import cluster, session

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style")
_ESCAPABLE_TEXT_TAGS = ("textarea", "title")
_LIST_TAGS = frozenset("dl menu ol ul".split())
_CELL_TAGS = frozenset("caption td th".split())
_ROW_GROUP_TAGS = frozenset("colgroup tbody tfoot thead".split())
_BLOCK_TAGS = _LIST_TAGS | frozenset(
    "address article aside blockquote center dd details div dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr li main nav p pre section table".split()
)

# Rules for omitted end tags: (start tags, open elements they close, scope boundary elements).
_IMPLIED_END_TAGS = (
    (_BLOCK_TAGS | {"body"}, {"head"}, {"body"}),
    (_BLOCK_TAGS, {"p"}, _CELL_TAGS | {"button", "table"}),
    ({"li"}, {"li"}, _LIST_TAGS | _CELL_TAGS),
    ({"dd", "dt"}, {"dd", "dt"}, _LIST_TAGS | _CELL_TAGS),
    (_CELL_TAGS | _ROW_GROUP_TAGS | {"tr"}, _CELL_TAGS, {"table"}),
    (_ROW_GROUP_TAGS | {"tr"}, {"colgroup", "tr"}, {"table"}),
    (_ROW_GROUP_TAGS, _ROW_GROUP_TAGS, {"table"}),
    ({"optgroup", "option"}, {"option"}, {"select"}),
    ({"a"}, {"a"}, _BLOCK_TAGS | _CELL_TAGS),
)

# Default JVM XML parser limits. Exceeding either causes the entire document to be rejected.
_JVM_MAX_NAME_LENGTH = 1000
_JVM_MAX_ATTRIBUTES = 10_000
# Holds the attributes over the limit. XPath doesn't treat a namespace declaration as an attribute.
OVERFLOW_ATTRIBUTE = "xmlns:folded"

_MAX_CACHED_LENGTH = 400
_MAX_CACHED_TAGS = 16_384

# Matches the rest of a tag after its name. Quoted values may contain ">".
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+[^>=]*+)*+"""
# Matches a text-only element's start tag and content, up to its end tag.
_TEXT_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]){_TAG_REST}(?<!/)>(?:[^<]++|<(?!/{name}[\s/>]))*+"
    for name in _RAW_TEXT_TAGS + _ESCAPABLE_TEXT_TAGS
)
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"
_FLAGS = re.ASCII | re.DOTALL
# Matches an end tag, text element, start tag or comment, possibly truncated at the end of input.
_MARKUP = re.compile(
    rf"(<(?:/[^>]*+>?|(?=[stST])(?i:{_TEXT_ELEMENT})|[a-zA-Z]{_TAG_REST}>?|{_COMMENT}))",
    _FLAGS,
)
_PROLOG = re.compile(
    rf"\ufeff?(?:\s++|<(?:{_COMMENT}))*+(?:<(?i:html)(\s{_TAG_REST})?>)?", _FLAGS
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_REST})>(.*)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(
    r"&(?:#0*\d{1,8}(?!\d)|#[xX][\da-fA-F]+|([a-zA-Z]\w{,31}))[;=]?", _FLAGS
)
_NOT_XML_TEXT = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_NOT_XML_NAME = re.compile(r"^[^a-z_]|^x(?=mlns)|[^a-z0-9_.-]")


class ElementProjection(NamedTuple):
    """XML start tag patterns for elements to keep, alone or with their following siblings."""

    elements: str
    with_siblings: str = ""


class _MarkupToken(NamedTuple):
    """A parsed tag or comment, with its XML and the elements it closes (``ends``) or ``opens``."""

    xml: str
    ends: tuple[tuple[Set[str], Set[str]], ...] = ()
    opens: str | None = None
    is_wanted: bool = False
    wants_siblings: bool = False


def repair_html(
    html: Column | str,
    projection: ElementProjection | None = None,
    queried_attrs: Iterable[str] = (),
) -> Column:
    """Convert any input to well-formed XML with a single ``html`` root, treating null as empty.

    Without ``session.SPARK_CONF``, the parser rejects elements with over 10,000 attributes. In that
    case the excess is packed into ``OVERFLOW_ATTRIBUTE``, always leaving ``queried_attrs`` intact.
    """
    spark = SparkSession.active()
    protected_attrs = (
        None if session.lifts_xml_limits(spark) else frozenset(queried_attrs)
    )

    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in (
            chunk for batch in batches for chunk in cluster.slice_batch(batch)
        ):
            encoded = pages.fill_null("").dictionary_encode()
            xml = [
                to_well_formed_xml(page, projection, protected_attrs)
                for page in encoded.dictionary.to_pylist()
            ]
            yield pa.array(xml, pages.type).take(encoded.indices)

    cluster.ship_package(spark)
    return F.arrow_udf(repair, StringType())(html)


def extract_attribute_values(xml: Column, element: str, attribute: str) -> Column:
    """Extract ``//element/@attribute`` values from ``repair_html`` output without parsing it.

    A regex is sufficient because the repair normalizes start tags and escapes every ``<`` in text
    and attribute values.
    """
    element = re.escape(element)
    attribute = re.escape(attribute)
    tag_pattern = (
        f'<{element}(?: (?!{attribute}=)[^=]++="[^"]*+")*+ {attribute}="([^"]*+)"'
    )

    def unescape_value(value: Column) -> Column:
        unescaped = value
        for char in '<>"\t\n\r&':
            unescaped = F.replace(
                unescaped, F.lit(_escape_attribute_value(char)), F.lit(char)
            )
        return F.when(value.contains("&"), unescaped).otherwise(value)

    return F.transform(F.regexp_extract_all(xml, F.lit(tag_pattern)), unescape_value)


def to_well_formed_xml(
    html: str,
    projection: ElementProjection | None = None,
    protected_attrs: frozenset | None = None,
) -> str:
    """Balance a page's tags and escape its text, in linear time regardless of nesting depth."""
    html = _sanitize_xml_chars(html.replace("\r\n", "\n").replace("\r", "\n"))
    prolog = _PROLOG.match(html)
    leading_text, *segments = _MARKUP.split(html[prolog.end() :])
    tags = [f"<html{_serialize_attributes(prolog[1] or '', protected_attrs)}>"]
    texts = ["" if projection else leading_text]
    # ``stack`` holds the open elements; the outermost ``n_pruned`` are omitted from the output.
    # ``depth_by_tag`` maps each tag name to the depth of its innermost open element, or 0.
    # ``previous_depths`` holds the values to restore as those elements close.
    stack, n_pruned, depth_by_tag, previous_depths = (
        ["html"],
        1 if projection else 0,
        {},
        [],
    )
    depth = 1
    get_depth = depth_by_tag.get
    token_cache = _get_markup_cache(projection, protected_attrs)
    for markup, text in batched(segments, 2):
        xml, close_rules, opened_tag, is_selected, include_siblings = token_cache[
            markup
        ]
        end_tags = ""
        for tags_to_close, scope_boundaries in close_rules:
            if stack[-1] in tags_to_close:
                target_depth = depth - 1
            elif not any(map(get_depth, tags_to_close)):
                continue
            else:
                target_depth = max(get_depth(name, 0) for name in tags_to_close)
                if any(get_depth(name, 0) > target_depth for name in scope_boundaries):
                    continue
            while depth > target_depth:
                depth -= 1
                name = stack.pop()
                depth_by_tag[name] = previous_depths.pop()
                if depth >= n_pruned:
                    end_tags += f"</{name}>"
        if opened_tag:
            stack.append(opened_tag)
            previous_depths.append(get_depth(opened_tag, 0))
            depth_by_tag[opened_tag] = depth
        if projection and depth <= n_pruned:
            if include_siblings:
                # Emit the parent from this point on. The root start tag has already been emitted.
                n_pruned = depth - 1
                xml = f"<{stack[n_pruned]}>{xml}" if n_pruned else xml
            elif is_selected:
                n_pruned = depth
            else:
                xml, n_pruned = "", len(stack)
        depth = len(stack)
        if depth > n_pruned or end_tags or xml:
            tags.append(end_tags + xml)
            texts.append(text if depth > n_pruned else "")
    # Sanitized text has no NULs, so NUL is a safe delimiter for escaping all text in one pass.
    body = "".join(map(operator.add, tags, _to_xml_text("\0".join(texts)).split("\0")))
    return body + "".join(
        f"</{name}>" for name in reversed(["html", *stack[max(n_pruned, 1) :]])
    )


def to_jvm_safe_name(name: str) -> str:
    """Hash names that exceed the JVM length limit. Used for both pages and XPath expressions."""
    is_within_limit = len(name) <= _JVM_MAX_NAME_LENGTH
    return name if is_within_limit else f"_{hashlib.sha256(name.encode()).hexdigest()}"


def _read(
    markup: str, projection: ElementProjection | None, protected_attrs: frozenset | None
) -> _MarkupToken:
    tag_match = _TAG.match(markup)
    if tag_match is None:
        return _MarkupToken("<!---->" if markup[1] in "!?" else "")
    slash, name, attributes, content = tag_match.groups()
    name = _to_xml_name(name)
    if name == "html":
        return _MarkupToken("")
    if slash:
        return _MarkupToken("", (({name}, _LIST_TAGS if name == "li" else {"table"}),))
    xml, opened_tag = (
        f"<{name}{_serialize_attributes(attributes, protected_attrs)}>",
        None,
    )
    if name in _RAW_TEXT_TAGS:
        xml = f"{xml}{_escape(content)}</{name}>"
    elif (
        name in _ESCAPABLE_TEXT_TAGS
        or name in _VOID_TAGS
        or attributes[-2:] in ("/", " /", '"/', "'/")
    ):
        xml = f"{xml}{_to_xml_text(content)}</{name}>"
    else:
        opened_tag = name
    close_rules = tuple(
        (tags_to_close, scope_boundaries)
        for start_tags, tags_to_close, scope_boundaries in _IMPLIED_END_TAGS
        if name in start_tags
    )
    return _MarkupToken(
        xml,
        close_rules,
        opened_tag,
        *(bool(pattern and re.match(pattern, xml)) for pattern in projection or ()),
    )


class _MarkupCache(dict):
    """A bounded cache of ``_read`` results, since pages from one site repeat the same tags."""

    def __init__(
        self, projection: ElementProjection | None, protected_attrs: frozenset | None
    ):
        self._options = projection, protected_attrs

    def __missing__(self, markup: str) -> tuple:
        # A plain tuple unpacks faster than a NamedTuple.
        token = tuple(_read(markup, *self._options))
        if len(markup) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHED_TAGS:
                self.clear()
            self[markup] = token
        return token


_get_markup_cache = lru_cache(maxsize=8)(_MarkupCache)


def _serialize_attributes(source: str, protected_attrs: frozenset | None) -> str:
    values: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        values.setdefault(
            _to_xml_name(name), double_quoted or single_quoted or unquoted
        )
    serialized = {
        name: f' {name}="{_escape_attribute_value(value)}"'
        for name, value in values.items()
    }
    if protected_attrs is not None and len(serialized) > _JVM_MAX_ATTRIBUTES:
        overflow_names = sorted(serialized.keys() - protected_attrs)[
            _JVM_MAX_ATTRIBUTES - len(serialized) - 1 :
        ]
        serialized[OVERFLOW_ATTRIBUTE] = (
            f' {OVERFLOW_ATTRIBUTE}="{"".join(map(serialized.pop, overflow_names)).encode().hex()}"'
        )
    return "".join(serialized.values())


def _escape_attribute_value(value: str) -> str:
    if "&" in value:
        value = _ENTITY.sub(_decode_attribute_entity, value)
    return (
        _escape(value)
        .replace('"', "&quot;")
        .replace("\n", "&#10;")
        .replace("\t", "&#9;")
    )


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity, preserving query string parameters such as ``&copy=1`` and ``&region``."""
    is_literal = entity[1] is not None and entity[0][1:] not in html5
    return entity[0] if is_literal else _decode_text_entity(entity)


def _decode_text_entity(entity: re.Match) -> str:
    return _decode_entity(entity[0])


@lru_cache(maxsize=16_384)
def _decode_entity(entity: str) -> str:
    return _sanitize_xml_chars(unescape(re.sub(r"^&#0+(?=[0-9])", "&#", entity)))


def _to_xml_text(text: str) -> str:
    return _escape(_ENTITY.sub(_decode_text_entity, text))


def _escape(text: str) -> str:
    text = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return text.replace("\r", "&#13;")


def _sanitize_xml_chars(text: str) -> str:
    """Remove characters that are invalid in XML, replacing invalid whitespace with a space."""
    return _NOT_XML_TEXT.sub(lambda match: " " if match[0].isspace() else "", text)


@lru_cache(maxsize=512)
def _to_xml_name(name: str) -> str:
    return to_jvm_safe_name(_NOT_XML_NAME.sub("_", name.lower()))
