import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placeharvest.llm import batches
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support.frames import configured


@pytest.mark.parametrize("rows_per_batch", ["3", "10000"])
def test_chunked_results_align_with_input_rows(spark, rows_per_batch):
    rows = [*EDGE_CASE_ROWS, *((n, "é" * (n * 7 % 40)) for n in range(60))]

    def echo(texts: pa.Array, ids: pa.Array) -> list:
        return [texts, ids, [len(texts)] * len(texts)]

    schema = "seen_text string, seen_id bigint, chunk_rows int"
    docs = table(spark, rows).coalesce(1)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        actual = batches.add_computed_columns(
            docs, echo, schema, F.col("doc_id"), chunk_bytes=100
        ).collect()

    assert [(row.doc_id, row.text) for row in actual] == rows
    assert [(row.seen_id, row.seen_text) for row in actual] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert max(row.chunk_rows for row in actual) < 10


def test_chunks_cover_each_row_once_without_splitting_long_text():
    texts = pa.array(["", "a" * 500, "bb", "", "c" * 9, "dd"])
    chunks = [
        texts[row_slice].to_pylist() for row_slice in batches.chunk_by_bytes(texts, 10)
    ]
    assert chunks == [["", "a" * 500], ["bb", "", "c" * 9], ["dd"]]
    assert not list(batches.chunk_by_bytes(texts[:0], 10))
