"""XPath expressions that must be split to fit the JVM's default limits, on synthetic pages."""

import json
import random
import subprocess
import sys
from pathlib import Path

from placeharvest.cluster import local_table
from placeharvest.functions import xpath
from placeharvest.operators import extraction
from placeharvest.operators.selectors import USABLE, Selector
from tests.support.frames import assert_rows, rows

XPATH_BRANCHES = [
    "//p/text()",
    "//b//text()[2]",
    "//*[text()='x' or .='|]']/text()",
    "//a/@href",
    "//*/attribute::id[.!='1']",
    "//b/@*",
    "//p[b|a]/node()[2]/self::text()",
    "//a//preceding-sibling::text()",
    "//*[count(node())=1][not(processing-instruction('t'))]/@z",
    "//b/following-sibling::text()[last()]",
    "//@id",
]
HTML_FRAGMENTS = [
    "<p id=1>",
    "</p>",
    "<b z=2 id=''>",
    "</b>",
    "<a z='&#13;?>' href=' &amp;\"'>",
    "</a>",
]
HTML_FRAGMENTS += ["x", "x", " ", "|]", "甲&amp;lt;", "<!-- -->", "<br>"]


def test_merged_branch_results_match_unsplit_union(spark, monkeypatch):
    rng = random.Random(1)
    htmls = ["".join(rng.choices(HTML_FRAGMENTS, k=n % 40)) for n in range(150)]
    pages = local_table(
        spark, enumerate([*htmls, None]), "response_id bigint, html string"
    )
    paths = [
        *XPATH_BRANCHES,
        *(" | ".join(rng.choices(XPATH_BRANCHES, k=k)) for k in (2, 3, 20)),
    ]
    selectors = [Selector(n, f"f{n}", 1, path, USABLE) for n, path in enumerate(paths)]
    extractors = (
        extraction.extract_matches,
        extraction.count_matches,
        extraction.extract_with_fallback,
    )
    unsplit_results = [rows(extractor(pages, selectors)) for extractor in extractors]
    assert {row[1] for row in unsplit_results[0]} == set(range(len(paths)))

    monkeypatch.setattr("placeharvest.session.lifts_xml_limits", lambda _: False)
    monkeypatch.setattr(xpath, "_MAX_OPERATORS", 0)
    assert all(map(xpath.split_up, paths))
    for extractor, expected in zip(extractors, unsplit_results):
        assert_rows(extractor(pages, selectors), expected)


def test_evaluates_large_unions_and_preserves_attributes_under_default_limits():
    script = """if True:
        import json
        from pyspark.sql import SparkSession
        from placeharvest.cluster import local_table
        from placeharvest.operators import extraction, selectors
        from placeharvest.schemas import TABLES

        builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
        spark = builder.config("spark.sql.shuffle.partitions", 1).getOrCreate()
        union = " | ".join(f"//div[@class='c{n}']/h1/text()" for n in range(20))
        paths = [union, "//a/@*", "//a/@*[.='0']", f"{union} | //p", f"{union} | //p[/text()"]
        listed = [(n, "f", 1, path) for n, path in enumerate(paths)]
        table = local_table(spark, listed, TABLES["field_selectors"])
        page = "".join(f"<div class=c{n}><h1>{n}</h1></div>" for n in (19, 0, 7, 19, 20))
        page += f"<a {' '.join(f'a{n:05}={n}' for n in range(10_050))}>"
        pages = local_table(spark, [(page,)], "html string")
        found = extraction.extract_matches(pages, selectors.usable_selectors(table))
        found = found.orderBy("position").collect()
        verdicts = [selector.verdict for selector in selectors.judge_selectors(table)]
        print(json.dumps([verdicts, *([r.value for r in found if r[0] == n] for n in range(3))]))
    """
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[-3000:]
    verdicts, union_matches, attributes, filtered = json.loads(
        result.stdout.splitlines()[-1]
    )
    assert verdicts == ["usable", "usable", "usable", "not_text", "invalid"]
    assert union_matches == ["19", "0", "7", "19"]
    assert attributes == [str(n) for n in range(10_050)]
    assert filtered == ["0", None]
