"""Read the input tables, each stored as ``NAME.parquet`` in a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession

from placeharvest import cluster
from placeharvest.schemas import TABLES
from placeharvest.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    location = filesystem.join(os.fspath(data_dir), f"{name}.parquet")
    return cluster.read_parquet(spark, TABLES[name], location)


def read_table_for_parsing(
    spark: SparkSession, data_dir: str, name: str = "http_responses"
) -> DataFrame:
    """Read a table of pages, partitioned to use all cores.

    Spark sizes partitions by bytes, which greatly underestimates the cost of parsing pages.
    """
    return cluster.use_all_cores(read_table(spark, data_dir, name))


def read_roots(spark: SparkSession, data_dir: str) -> list[str | None]:
    return [row.root_dir for row in read_table(spark, data_dir, "scan_roots").collect()]
