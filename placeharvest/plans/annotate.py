"""Export link lists with all original columns, plus each row's status and extracted record.

Detail files contain neither links nor row numbers, so they can't be joined back to their lists.
"""

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.csv_text import csv_line_from_array
from placeharvest.functions.places import export_fields
from placeharvest.functions.status import FAILED, OK, is_ok
from placeharvest.functions.text import base_name, safe_folder_name, null_to_empty
from placeharvest.functions.urls import is_valid_link
from placeharvest.operators.ledger import current_entries
from placeharvest.schemas import PLACE_FIELDS, ROW_KEY
from placeharvest.sources import filesystem
from placeharvest.sources.csv_files import CsvFiles
from placeharvest.sources.link_files import LinkFiles
from placeharvest.sources.text_files import write_files

ADDED_COLUMNS = ["status", *PLACE_FIELDS]


def annotate_lists(link_files: LinkFiles, ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write an annotated copy of each usable list to ``<out_dir>/<directory hash>/<file name>``.

    No HTTP requests are made. Records are padded or truncated to the header's width, then
    ``ADDED_COLUMNS`` are appended. The status is ``skipped`` for rows without a valid link,
    ``pending`` for rows missing from the ledger, and otherwise the ledger status. The other added
    columns are empty unless the status is ``ok``.

    Returns ``n_rows``, ``n_ok``, ``n_failed`` and ``sha256``, read back from each output file.
    """
    spark = ledger.sparkSession
    output_root = F.lit(filesystem.qualify_path(spark, out_dir).rstrip("/"))
    output_path = F.concat_ws(
        "/", output_root, safe_folder_name("source_file"), base_name("source_file")
    )
    ledger_status = F.coalesce("status", F.lit("pending"))
    status = F.when(is_valid_link(F.col("link")), ledger_status).otherwise("skipped")
    place_cols = (
        null_to_empty(F.when(is_ok(), F.col(field))) for field in PLACE_FIELDS
    )
    added_fields = F.when(F.col("row_no") == 0, F.lit(ADDED_COLUMNS)).otherwise(
        F.array("status", *place_cols)
    )
    with cluster.scratch_space(spark):
        lines = (
            link_files.records()
            .join(
                current_entries(ledger, "status", *export_fields()),
                list(ROW_KEY),
                "left",
            )
            .withColumn("status", status)
            .select(
                "source_file",
                output_path,
                "row_no",
                csv_line_from_array(F.concat("fields", added_fields)),
            )
        )
        output_files = write_files(
            lines.toDF("file", "location", "line_no", "text"), codecs.BOM_UTF8
        )
        return cluster.keep(_with_file_stats(output_files))


def _with_file_stats(output_files: DataFrame) -> DataFrame:
    status = F.element_at("fields", -len(ADDED_COLUMNS))
    records = CsvFiles(output_files).records()
    counts = records.groupBy("file").agg(
        (F.count("*") - 1).alias("n_rows"),
        F.count_if(status == OK).alias("n_ok"),
        F.count_if(status == FAILED).alias("n_failed"),
    )
    file_stats = counts.join(output_files.select("file", "sha256"), "file")
    return file_stats.withColumnRenamed("file", "source_file")
