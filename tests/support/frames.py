"""Build, read and compare small DataFrames."""

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeharvest import cluster, session
from placeharvest.schemas import TABLES


class Stop(Exception):
    """Raised to simulate a job crash."""


def stop(*_args, **_kwargs):
    raise Stop


def local_session() -> SparkSession:
    conf = session.SPARK_CONF | {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        # This zone's March DST transition exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stored_sizes():
    """Yield a list that records the row count of each table written within the context."""
    row_counts, write_table = [], cluster.write_table

    def write_and_count(df: DataFrame, location: str) -> DataFrame:
        written_df = write_table(df, location)
        row_counts.append(written_df.count())
        return written_df

    with patch.object(cluster, "write_table", write_and_count):
        yield row_counts


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in arrow_table.columns))
    ]


def assert_rows(actual_df: DataFrame, expected) -> None:
    actual_counts = Counter(rows(actual_df))
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(statement))
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""
    return sum(
        scan.longMetric("numOutputRows").value() for scan in _get_parquet_scans(df)
    )


def get_scanned_split_sizes(df: DataFrame) -> list[int]:
    """Execute the query and return the size in bytes of each file split assigned to a task."""
    partitions_by_scan = (
        scan.inputRDD().filePartitions() for scan in _get_parquet_scans(df)
    )
    splits = (
        split
        for partitions in partitions_by_scan
        for i in range(partitions.size())
        for split in partitions.apply(i).files()
    )
    return [split.length() for split in splits]


def write_tree(root_dir: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root_dir)


def _get_parquet_scans(df: DataFrame) -> list:
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return [scan for scan in scans if "parquet" in scan.nodeName()]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return round(value, 9) if isinstance(value, float) else value
