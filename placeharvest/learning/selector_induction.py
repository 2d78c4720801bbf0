"""Learn new selectors after a site redesign, from places whose field values are already known.

Each page where the current selectors extract no name votes for the XPaths that select its known
values. Paths are anchored on an element's full class attribute or on a single class name. Each page
picks the nearest anchor shared with another URL, so even rare layouts get a candidate, while
page-specific classes get none. Candidates are then evaluated on all missed pages, including those
that did not vote, by joining them with each page's own paths.
"""

import re
from collections import Counter
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions import xpath
from placeharvest.functions.text import WHITE_SPACE, strip
from placeharvest.learning.classifiers import HOLD_OUT_EVERY
from placeharvest.operators.extraction import PLACE_XPATHS, repair_pages
from placeharvest.operators.membership import BloomFilter, deduplicate_by_key
from placeharvest.operators.ordering import with_position
from placeharvest.operators.skew import min_row_per_key, skew_join, with_key_aggregates
from placeharvest.schemas import PLACE_FIELDS

_VOTES_SCHEMA = (
    "response_id bigint, url string, field string, node int, distance int, xpath string"
)
_VALUES_SCHEMA = "response_id bigint, xpath string, value string"
_SELECTOR_KEY = ["field", "xpath"]
# Number of nearest ancestors with a class to use as anchors, in addition to the root.
_N_NEAREST_ANCHORS = 3


def learn_selectors(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return selector table rows, with ``priority`` 1 for each field's most often correct path.

    ``pages`` needs ``response_id`` and ``url``; ``records`` has one flat record per ``link``.
    ``agreement`` is the fraction of a path's values that match the known value. Places change, so
    even a correct path stays below 1. Among missed pages with a known value, ``coverage`` is the
    fraction where the path extracts a value, and ``field_coverage`` is where any path does.
    """
    examples = cluster.stash(_build_missed_examples(pages, records))
    candidates = _select_candidates(examples.filter(~F.col("held_out")))
    known_values = examples.select(
        "response_id", "held_out", F.explode("known").alias("field", "known")
    )
    known_values = known_values.filter("known != ''")
    extracted = cluster.map_rows(examples, _extract_first_values, _VALUES_SCHEMA)
    prefiltered = BloomFilter(candidates.select("xpath")).candidates(extracted)
    candidate_values = skew_join(prefiltered, candidates, ["xpath"])
    evaluations = cluster.stash(
        candidate_values.join(known_values, ["response_id", "field"])
    )
    is_correct = (F.col("value") == F.col("known")).cast("int")
    held_out = F.col("held_out")
    scores = evaluations.groupBy(_SELECTOR_KEY).agg(
        F.sum(F.when(~held_out, is_correct)).alias("n_agreeing"),
        F.avg(F.when(~held_out, is_correct)).alias("agreement"),
        F.count_if(held_out).alias("n_held_out"),
        F.avg(F.when(held_out, is_correct)).alias("held_out_agreement"),
        F.count("*").alias("n_values"),
    )
    valid_selectors = scores.filter("n_agreeing > 0").withColumn(
        "falling", -F.col("n_agreeing")
    )
    coverage_counts = evaluations.groupBy("field").agg(
        F.count_distinct("response_id").alias("n_covered")
    )
    field_no = F.array_position(F.lit(list(PLACE_FIELDS)), F.col("field"))
    return (
        with_position(valid_selectors, ["field"], ["falling", "xpath"])
        .join(
            coverage_counts.join(known_values.groupBy("field").count(), "field"),
            "field",
        )
        .select(
            ((F.col("position") - 1) * len(PLACE_FIELDS) + field_no).alias(
                "selector_id"
            ),
            "field",
            F.col("position").cast("int").alias("priority"),
            *scores.columns[1:-1],
            (F.col("n_values") / F.col("count")).alias("coverage"),
            (F.col("n_covered") / F.col("count")).alias("field_coverage"),
        )
    )


def _build_missed_examples(pages: DataFrame, records: DataFrame) -> DataFrame:
    field_map = F.map_from_arrays(F.lit(list(PLACE_FIELDS)), F.array(*PLACE_FIELDS))
    known_values = (
        records.filter(F.col("name") != "")
        .select("link", field_map)
        .toDF("url", "known")
    )
    known_values = cluster.stash(known_values)
    name = xpath.first_matches(F.col("xml"), [PLACE_XPATHS["name"]])
    # Split by URL so that held-out places never leak into the training votes.
    held_out = F.pmod(F.xxhash64("url"), F.lit(HOLD_OUT_EVERY)) == 0
    # Apply the name selector before any shuffle, so only missed pages are joined to known values.
    missed_pages = cluster.stash(
        repair_pages(BloomFilter(known_values.select("url")).candidates(pages))
        .withColumn("name", F.explode(name))
        .filter(strip("name") == "")
    )
    examples = skew_join(
        deduplicate_by_key(missed_pages, "response_id"), known_values, ["url"]
    )
    return examples.select(
        "response_id", "url", "xml", "known", held_out.alias("held_out")
    )


def _select_candidates(examples: DataFrame) -> DataFrame:
    votes = cluster.stash(cluster.map_rows(examples, _generate_votes, _VOTES_SCHEMA))
    shared_paths = with_key_aggregates(
        votes, _SELECTOR_KEY, n_urls=F.count_distinct("url")
    ).filter("n_urls > 1")
    sort_keys = [-F.col("n_urls"), F.length("xpath"), "xpath"]
    nearest_paths = min_row_per_key(
        shared_paths, ["response_id", "field", "node"], ["distance", *sort_keys]
    )
    best_paths = min_row_per_key(nearest_paths, ["response_id", "field"], sort_keys)
    return cluster.stash(best_paths.select(_SELECTOR_KEY).distinct())


def _generate_votes(examples: Iterator[dict]) -> Iterator[tuple]:
    for example in examples:
        for node_index, (text, path_groups) in enumerate(
            _iter_text_paths(example["xml"])
        ):
            for field in (
                field for field, value in example["known"] if text and value == text
            ):
                vote_key = example["response_id"], example["url"], field, node_index
                yield from (
                    (*vote_key, distance, path)
                    for distance, paths in enumerate(path_groups)
                    for path in paths
                )


def _extract_first_values(examples: Iterator[dict]) -> Iterator[tuple]:
    for example in examples:
        texts = reversed(list(_iter_text_paths(example["xml"])))
        first_values = {
            path: text
            for text, path_groups in texts
            for paths in path_groups
            for path in paths
        }
        yield from (
            (example["response_id"], path, text)
            for path, text in first_values.items()
            if text
        )


def _iter_text_paths(xml: str) -> Iterator[tuple[str, list[list[str]]]]:
    """Yield each stripped text or attribute value with its XPaths, in document order.

    The paths are grouped by anchor, nearest first.
    """
    parser = ElementTree.XMLParser(target=ElementTree.TreeBuilder(insert_comments=True))
    stack = [(ElementTree.fromstring(xml, parser), [["/html"]])]
    while stack:
        node, path_groups = stack.pop()
        if isinstance(node, str):
            yield node.strip(WHITE_SPACE), path_groups
            continue
        if anchors := _build_anchor_paths(node):
            path_groups = [
                anchors,
                *path_groups[:-1][: _N_NEAREST_ANCHORS - 1],
                path_groups[-1],
            ]
        for step, child in reversed(list(_iter_children(node))):
            stack.append(
                (child, [[f"{path}/{step}" for path in paths] for paths in path_groups])
            )


def _build_anchor_paths(element: ElementTree.Element) -> list[str]:
    class_attr = element.get("class")
    if not class_attr or "'" in class_attr:
        return []
    class_names = re.findall(r"[^ \t\r\n]+", class_attr)
    predicates = (
        f"contains(concat(' ', normalize-space(@class), ' '), ' {name} ')"
        for name in class_names
    )
    return [
        f"//{element.tag}[{predicate}]"
        for predicate in (f"@class='{class_attr}'", *predicates)
    ]


def _iter_children(
    element: ElementTree.Element,
) -> Iterator[tuple[str, ElementTree.Element | str]]:
    yield from ((f"@{name}", value) for name, value in element.items())
    sibling_counts: Counter = Counter()
    for child in (
        element.text,
        *(node for subelement in element for node in (subelement, subelement.tail)),
    ):
        node_test = getattr(child, "tag", "text()")
        if child not in (None, "") and node_test is not ElementTree.Comment:
            sibling_counts[node_test] += 1
            yield f"{node_test}[{sibling_counts[node_test]}]", child
