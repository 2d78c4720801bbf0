"""Tests for passing rows to Python functions in Spark tasks."""

import gc

from placeharvest import cluster
from tests.support.frames import rows


def test_map_rows_deserializes_wide_rows_in_small_batches_and_preserves_order(spark):
    def count_live_rows(partition):
        for row in partition:
            live_objects = gc.get_objects() if row["id"] % 500 == 0 else ()
            yield row["id"], sum(
                type(obj) is dict and "wide_cells" in obj for obj in live_objects
            )

    wide_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "id", "array(repeat('x', 10000)) AS wide_cells"
    )
    ids, live_counts = zip(
        *rows(cluster.map_rows(wide_df, count_live_rows, "id bigint, n_held bigint"))
    )
    assert ids == tuple(range(2_000))
    assert 0 < max(live_counts) < 100
