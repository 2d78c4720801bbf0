"""Write repaired copies of link lists that are not UTF-8, are truncated or have a misnamed column."""

import codecs
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.csv_text import csv_line_from_array
from placeharvest.functions.text import WHITE_SPACE, base_name, safe_folder_name
from placeharvest.operators.skew import skew_join
from placeharvest.sources import filesystem
from placeharvest.sources.csv_files import CsvFiles
from placeharvest.sources.link_files import LINK_COLUMN, UNREADABLE, LinkFiles
from placeharvest.sources.text_files import write_files

# Accepted link column names, in order of preference.
_LINK_COLUMN_PATTERNS = [
    rf"\A[{WHITE_SPACE}]*{name}[{WHITE_SPACE}]*\z"
    for name in ("[Ll][Ii][Nn][Kk]", "[Uu][Rr][Ll]")
]
_DECODED_SCHEMA = (
    "file string, location string, n_bytes bigint, encoding string, reason string"
)


def repair_lists(link_files: LinkFiles, out_dir: str) -> DataFrame:
    """Write repaired copies of rejected ``link_files`` to ``<out_dir>/lists``, a new input root.

    Each copy is UTF-8, names its link column ``link`` and omits a final record truncated inside
    quotes. The originals are not modified. The table ``<out_dir>/beyond_repair`` records the
    ``reason`` for each unrecoverable file. Returns the link rows read back from the copies, with
    the original ``source_file``, its ``encoding`` and the name of its ``link_column``.
    """
    spark = link_files.files.sparkSession
    out_dir = filesystem.qualify_path(spark, out_dir)
    rejected = link_files.rejected_inputs().filter("kind = 'file'").drop("kind")
    invalid_files = link_files.files.join(
        rejected.toDF("source_file", "reason"), "source_file"
    )
    invalid_files = invalid_files.repartition(cluster.task_count(spark))
    with cluster.scratch_space(spark) as folder:
        decoded = cluster.stash(
            cluster.map_rows(
                invalid_files, partial(_decode_files, folder), _DECODED_SCHEMA
            )
        )
        csv_files = CsvFiles(
            decoded.filter("reason IS NULL"), wanted=_LINK_COLUMN_PATTERNS
        )
        files = cluster.keep(
            _detect_link_columns(decoded.join(csv_files.facts(), "file", "left"))
        )
        unrecoverable = files.filter("reason IS NOT NULL").selectExpr(
            "file AS source_file", "reason"
        )
        cluster.write_table(unrecoverable, filesystem.join(out_dir, "beyond_repair"))
        records = skew_join(
            csv_files.records(), files.filter("reason IS NULL"), ["file"]
        )
        copies = write_files(
            _to_csv_lines(records, filesystem.join(out_dir, "lists")), codecs.BOM_UTF8
        )
    link_rows = LinkFiles(copies.withColumnRenamed("file", "source_file")).load()
    source_metadata = files.selectExpr("file AS source_file", "encoding", "link_column")
    return skew_join(link_rows, source_metadata, ["source_file"])


def _detect_link_columns(files: DataFrame) -> DataFrame:
    """Return each file's ``link_column`` and its ``index``, or the ``reason`` none was found."""
    is_empty = F.col("n_records") == 0
    index = F.col("index")
    header_error = F.when(is_empty, "no_header").when(index.isNull(), "no_link_column")
    return files.select(
        "file",
        "encoding",
        "index",
        F.col("name").alias("link_column"),
        F.coalesce("reason", header_error).alias("reason"),
    )


def _to_csv_lines(records: DataFrame, folder: str) -> DataFrame:
    def rename_link_header(field: Column, index: Column) -> Column:
        is_link_header = (F.col("record_no") == 1) & (index == F.col("index"))
        return F.when(is_link_header, LINK_COLUMN).otherwise(field)

    return records.select(
        "file",
        F.concat_ws(
            "/", F.lit(folder), safe_folder_name("file"), base_name("file")
        ).alias("location"),
        F.col("record_no").alias("line_no"),
        csv_line_from_array(F.transform("fields", rename_link_header)).alias("text"),
    )


def _decode_files(folder: str, files: Iterator[dict]) -> Iterator[tuple]:
    """Stream non-UTF-8 files into ``folder`` as UTF-8. GB 18030 must be decoded from the start."""
    for file in files:
        if file["reason"] not in ("not_utf8", UNREADABLE):
            yield file["source_file"], file["location"], file["n_bytes"], "utf-8", None
            continue
        out_path = filesystem.join(folder, uuid.uuid4().hex)
        n_bytes, encoding, reason = 0, "utf-8", None
        try:
            try:
                n_bytes = _transcode(file, encoding, out_path)
            except UnicodeError:
                first_bytes = b"".join(filesystem.read_range(file["location"], 0, 2))
                is_utf16 = first_bytes in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
                encoding = "utf-16" if is_utf16 else "gb18030"
                n_bytes = _transcode(file, encoding, out_path)
        except UnicodeError:
            reason = "undecodable"
        except (FileNotFoundError, PermissionError):
            reason = UNREADABLE
        yield file["source_file"], out_path, n_bytes, encoding, reason


def _transcode(file: dict, encoding: str, out_path: str) -> int:
    chunks = codecs.iterdecode(
        filesystem.read_range(file["location"], 0, file["n_bytes"]), encoding
    )
    with filesystem.create_file(out_path) as stream:
        return sum(stream.write(chunk.encode()) for chunk in chunks)
