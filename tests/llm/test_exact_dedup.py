import hashlib
import random
import re
from collections import defaultdict

import pytest

from placeharvest.llm import exact_dedup
from tests.llm.corpus import EDGE_CASE_ROWS, by_id, generate_text, table
from tests.support.frames import assert_rows, rows


def brute_force(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=by_id)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


def corpus():
    rng = random.Random(1)
    prefix = generate_text(rng, 20)
    long_text = generate_text(rng, 60_000)
    texts = [generate_text(rng, 3) for _ in range(60)] + [
        f"{prefix} {n % 40}" for n in range(100)
    ]
    texts += ["the hot text", "the\thot\r\n text"] * 60
    texts += [long_text, long_text.replace(" ", "  "), long_text + "."]
    texts += [" x", "x", "x ", "X", "x\x0b\x0c", "x ", "x\x1f", "\x00", "漢字", "😀"]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_duplicate_groups_match_brute_force_for_any_range_count(spark, n_ranges):
    result_df = exact_dedup.find_exact_duplicates(table(spark, corpus()), n_ranges)
    assert_rows(result_df.drop("text_hash"), brute_force(corpus()))


def test_skewed_duplicate_group_is_spread_across_ranges(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', hex(id)) AS text"
    )
    runs_df = exact_dedup._find_sorted_runs(
        docs_df, exact_dedup._sample_range_bounds(docs_df, 12)
    )
    assert max(n for _, n in rows(runs_df.groupBy("range").count())) < 1000


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = table(spark, [(7, "a  b"), (3, "a\nb"), (None, "a b"), *EDGE_CASE_ROWS])
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    dropped_rows = {(9002, ""), (None, None)}
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {(3, "a\nb"), *EDGE_CASE_ROWS} - dropped_rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(exact_dedup.find_exact_duplicates(table(spark, [])), [])
