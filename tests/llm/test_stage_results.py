import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from placeharvest import cluster
from placeharvest.llm.stage_results import StageResults
from placeharvest.sources import filesystem
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support.frames import Stop, assert_rows, stop


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_completed_result_is_reused_without_recomputing(spark, tmp_path, rows):
    docs_df = table(spark, rows)
    output_dir = str(tmp_path / "out [1]")
    StageResults(spark, output_dir).obtain("copy", lambda: docs_df)
    reloaded_df = StageResults(spark, output_dir).obtain("copy", stop)
    assert reloaded_df.columns == docs_df.columns
    assert_rows(reloaded_df.select("doc_id", "text"), rows)


def test_failed_write_leaves_no_result(spark, tmp_path):
    results = StageResults(spark, str(tmp_path))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        results.obtain("numbers", lambda: failing_df)
    with pytest.raises(FileNotFoundError):
        results.read("numbers")
    assert_rows(results.obtain("numbers", lambda: spark.range(2)), [(0,), (1,)])


def test_intermediate_stage_tables_are_cleaned_up(spark, tmp_path):
    def list_shared_entries() -> set[str]:
        return {
            entry.name
            for entry in filesystem.list_folder(cluster.get_shared_folder(spark))
        }

    entries_before = list_shared_entries()
    actual_df = StageResults(spark, str(tmp_path)).obtain(
        "one", lambda: cluster.stash(spark.range(1))
    )
    assert list_shared_entries() == entries_before
    assert_rows(actual_df, [(0,)])


def test_interrupted_pipeline_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(first_stage, second_stage):
        stages = [
            ("one", lambda *args: first_stage(*args)),
            ("two", lambda *args: second_stage(*args)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    docs_df = cluster.local_table(
        spark, [(1, "a"), (2, "b"), (3, "c")], "doc_id bigint, text string"
    )
    for name in ("documents", "benchmark"):
        docs_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Stop):
        run_pipeline(lambda _spark, df, _dir: df.filter("doc_id > 1"), stop)
    assert_rows(
        run_pipeline(stop, lambda _spark, df, _dir: df.filter("doc_id < 3")), [(2, "b")]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(ValueError, match="other input"):
        run_pipeline(stop, stop)
