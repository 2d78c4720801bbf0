"""Read and write detail files, the scraper's output: one six-column CSV of places per link list."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.csv_text import LINE_END, csv_header, csv_line
from placeharvest.functions.text import base_name, safe_folder_name
from placeharvest.schemas import PLACE_FIELDS
from placeharvest.sources import filesystem
from placeharvest.sources.csv_files import CsvFiles
from placeharvest.sources.listing import list_folder_files
from placeharvest.sources.text_files import file_ends, write_files

DETAIL_PREFIX = "detail_"
DETAIL_HEADER = csv_header(PLACE_FIELDS)


def detail_name(source_file: Column | str) -> Column:
    return F.concat(F.lit(DETAIL_PREFIX), base_name(source_file))


def detail_location(out_location: str) -> Column:
    """Build the path ``<out_location>/<hash of the source's folder>/detail_<base name>``.

    The hash avoids collisions between equal base names and keeps every path in the output folder.
    """
    parts = (safe_folder_name("source_file"), detail_name("source_file"))
    return F.concat_ws("/", F.lit(out_location.rstrip("/")), *parts)


def detail_lines(records: DataFrame, out_dir: str) -> DataFrame:
    """Format flat records as CSV lines for ``write_files``, with the source file as ``file``."""
    return records.select(
        F.col("source_file").alias("file"),
        detail_location(filesystem.qualify_path(records.sparkSession, out_dir)).alias(
            "location"
        ),
        F.col("row_no").alias("line_no"),
        csv_line(PLACE_FIELDS).alias("text"),
    )


def write_details(
    records: DataFrame,
    out_dir: str,
    materialize: Callable[[DataFrame], DataFrame] = cluster.checkpoint,
) -> DataFrame:
    """Write one file per ``source_file``, in ``row_no`` order, and return their manifest."""
    return write_files(detail_lines(records, out_dir), DETAIL_HEADER, store=materialize)


def append_details(records: DataFrame, out_dir: str, existing: DataFrame) -> DataFrame:
    """Append to ``<out_dir>/detail_<base name>``. Sources with the same base name share a file."""
    out_dir = filesystem.qualify_path(records.sparkSession, out_dir).rstrip("/")
    lines = records.select(
        detail_name("source_file").alias("file"),
        F.concat_ws("/", F.lit(out_dir), detail_name("source_file")).alias("location"),
        F.col("source_file").alias("section"),
        F.col("row_no").alias("line_no"),
        csv_line(PLACE_FIELDS).alias("text"),
    )
    return write_files(lines, DETAIL_HEADER, existing)


def find_append_positions(files: DataFrame) -> DataFrame:
    """Return the append position of each detail file.

    ``seam`` closes any unterminated quote so that appended records aren't parsed as part of it.
    """
    quote_status = CsvFiles(files).facts().select("file", "open_quote")
    separator = F.when(F.col("open_quote"), f'"{LINE_END}').otherwise(F.col("seam"))
    positions = file_ends(files, LINE_END).join(quote_status, "file")
    return positions.withColumn("seam", separator).drop("open_quote")


def read_details(manifest: DataFrame) -> DataFrame:
    """Read ``write_details`` output as ``source_file``, ``position`` and the six place fields."""
    records = CsvFiles(manifest).records().filter(F.col("record_no") > 1)
    position = (F.col("record_no") - 1).alias("position")
    return records.select(
        F.col("file").alias("source_file"),
        position,
        *_to_place_columns(F.col("fields")),
    )


def import_folder(spark: SparkSession, detail_dir: str, out_dir: str) -> DataFrame:
    """Load detail files into the ``records`` and ``quarantine`` tables and return their union."""
    out_dir = filesystem.qualify_path(spark, out_dir)
    classified = classify_records(list_folder_files(spark, detail_dir))
    is_valid = F.col("verdict") == "ok"
    malformed = classified.filter(~is_valid).drop(*PLACE_FIELDS)
    records = cluster.write_table(
        classified.filter(is_valid), filesystem.join(out_dir, "records")
    )
    quarantine = cluster.write_table(malformed, filesystem.join(out_dir, "quarantine"))
    return records.unionByName(quarantine, allowMissingColumns=True)


def classify_records(files: DataFrame) -> DataFrame:
    """Parse and validate the records in the files returned by ``list_folder_files``.

    Return ``file_name``, ``position``, ``verdict`` and the six place fields, skipping header rows
    anywhere in a file. The fields are null unless the verdict is ``ok``. Partial or concatenated
    records get ``wrong_width``, and a record truncated inside a quoted field gets ``open_quote``.
    """
    details = CsvFiles(
        files.withColumnRenamed("file_name", "file"), ignored=PLACE_FIELDS
    )
    truncated_files = details.facts().filter("open_quote")
    records = details.records().unionByName(
        truncated_files.select("file", (F.col("n_records") + 1).alias("record_no")),
        allowMissingColumns=True,
    )
    fields = F.col("fields")
    has_expected_width = F.size(fields) == len(PLACE_FIELDS)
    verdict = (
        F.when(fields.isNull(), "open_quote")
        .when(has_expected_width, "ok")
        .otherwise("wrong_width")
    )
    return records.select(
        F.col("file").alias("file_name"),
        F.col("record_no").alias("position"),
        verdict.alias("verdict"),
        *_to_place_columns(F.when(has_expected_width, fields)),
    )


def _to_place_columns(fields: Column) -> list[Column]:
    return [F.get(fields, index).alias(name) for index, name in enumerate(PLACE_FIELDS)]
