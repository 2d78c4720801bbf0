"""A simple, unoptimized HTML parser and evaluator for the XPath subset used in the tests."""

import re
from functools import cached_property
from html.parser import HTMLParser
from itertools import count

_VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
_PARAGRAPH_CLOSING_TAGS = {
    "article",
    "div",
    "dl",
    "footer",
    "form",
    "h1",
    "h2",
    "h3",
    "p",
    "table",
    "ul",
}
_XPATH_STEP_PATTERN = re.compile(
    r"(//?)((?:following-sibling::)?)([^/\[]+)((?:\[[^\]]*\])*)"
)


class Node:
    _numbers = count()

    def __init__(self, name: str, parent=None, value: str | None = None):
        self.name = name
        self.parent = parent
        self.value = value
        self.children: list[Node] = []
        self.number = next(self._numbers)
        if parent:
            parent.children.append(self)

    def named(self, name: str) -> list:
        return [child for child in self.children if child.name == name]

    @cached_property
    def parents_within(self) -> list:
        descendants = (node for child in self.children for node in child.parents_within)
        return [self, *descendants] if self.children else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = self.root = Node("")

    def close_up_to(
        self, tags: set[str], boundary_tags: set[str] = frozenset()
    ) -> None:
        node = self.current
        while node.parent and node.name not in tags | boundary_tags:
            node = node.parent
        if node.name in tags:
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in _PARAGRAPH_CLOSING_TAGS:
            self.close_up_to({"p"})
        if tag in ("li", "td", "tr"):
            self.close_up_to({tag}, {"ul", "table"})
        element = Node(tag, self.current)
        for name, value in dict(reversed(attrs)).items():
            Node(f"@{name}", element, value or "")
        if tag not in _VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self.close_up_to({tag})

    def handle_data(self, data):
        siblings = self.current.children
        if siblings and siblings[-1].name == "text()":
            siblings[-1].value += data
        else:
            Node("text()", self.current, data)

    def handle_comment(self, data):
        Node("comment()", self.current)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html.replace("\r\n", "\n"))
    builder.close()
    return builder.root


def select(root: Node, xpath: str) -> list[str]:
    nodes = [root]
    for separator, sibling_axis, name, predicates in _XPATH_STEP_PATTERN.findall(xpath):
        context_nodes = (
            {n for node in nodes for n in node.parents_within}
            if separator == "//"
            else nodes
        )
        nodes = set()
        for context_node in context_nodes:
            matches = context_node.named(name)
            if sibling_axis:
                matches = [
                    n
                    for n in context_node.parent.named(name)
                    if n.number > context_node.number
                ]
            for predicate in re.findall(r"\[([^\]]*)\]", predicates):
                matches = _filter_nodes(matches, predicate)
            nodes.update(matches)
    return [node.value for node in sorted(nodes, key=lambda node: node.number)]


def _filter_nodes(nodes: list[Node], predicate: str) -> list[Node]:
    if predicate.isdigit():
        return nodes[int(predicate) - 1 : int(predicate)]
    if predicate == "last()":
        return nodes[-1:]
    name, text = re.search(r"(@[\w-]+|text\(\))[=,]'(.*)'", predicate).groups()
    compare = str.__contains__ if predicate.startswith("contains") else str.__eq__
    return [
        node
        for node in nodes
        if any(compare(child.value, text) for child in node.named(name))
    ]
