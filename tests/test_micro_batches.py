"""Test the configuration used to start streaming queries."""

from placeharvest.streaming import micro_batches
from tests.support.frames import rows

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_stream_uses_small_arrow_batches_and_preserves_session_config(spark, tmp_path):
    def take_first_ids(batches):
        return (batch.select(["id"])[:1] for batch in batches)

    wide_df = spark.range(0, 1_000, 1, 1).selectExpr("id", "repeat('x', 10000) AS body")
    wide_df.write.parquet(str(tmp_path / "in"))
    stream_df = micro_batches.read_file_stream(
        spark, tmp_path / "in", "id bigint, body string", 10
    )
    batch_starts = []
    original_limit = spark.conf.get(BATCH_BYTES_KEY)
    micro_batches.start(
        stream_df.mapInArrow(take_first_ids, "id bigint"),
        lambda batch_df, _version: batch_starts.extend(
            start for (start,) in rows(batch_df)
        ),
        f"file:{tmp_path}/state",
        every=None,
    ).awaitTermination()
    assert (
        max(end - start for start, end in zip(batch_starts, [*batch_starts[1:], 1_000]))
        < 150
    )
    assert spark.conf.get(BATCH_BYTES_KEY) == original_limit
