"""Test Python memory usage during HTML repair, using synthetic pages."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.markup import repair_html


def test_repair_html_bounds_peak_memory_on_large_batch(spark, monkeypatch):
    texts = [f"{n} {'店' * 1000}" for n in range(5_000)]
    texts[100], texts[200] = None, "x" * (cluster.SLICE_BYTES + 1)
    batch = pa.array(texts)
    monkeypatch.setattr(F, "arrow_udf", lambda func, _type: func)
    repaired = (
        xml for chunk in repair_html(iter([batch])) for xml in chunk.to_pylist()
    )
    tracemalloc.start()
    try:
        for text, xml in zip(texts, repaired, strict=True):
            assert xml == f"<html>{text or ''}</html>"
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 5
