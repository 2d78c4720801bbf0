"""Read and write ``done_<base name>.log`` progress logs: one row number per line, per attempt."""

import codecs
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.text import WHITE_SPACE, base_name, decode_utf8, strip
from placeharvest.sources import blocks, filesystem
from placeharvest.sources.listing import list_folder_files
from placeharvest.sources.text_files import write_files

_LOG_NAME_PATTERN = r"(?s)\Adone_(.+)\.log\z"
_MAX_DIGITS = 18
_ROW_NUMBER_PATTERN = rf"\A[0-9]{{1,{_MAX_DIGITS}}}\z"
_LINE_END = r"\r\n|[\r\n]"
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_CHUNK_BYTES = 1 << 16


def list_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """List the logs in a folder, each with the ``base_name`` of its link list."""
    files = list_folder_files(spark, log_dir).withColumn(
        "base_name", F.regexp_extract("file_name", _LOG_NAME_PATTERN, 1)
    )
    return files.filter(F.col("base_name") != "")


def read_offsets(logs: DataFrame) -> DataFrame:
    """Return ``base_name``, ``last_row`` and ``readable`` based on each log's last line.

    ``last_row`` is 0 if that line is malformed. Only the tail of each log is read.
    """
    partitioned_logs = logs.repartition(
        cluster.task_count(logs.sparkSession), "location"
    )
    last_lines = cluster.map_rows(
        partitioned_logs, _read_last_lines, "base_name string, line binary"
    )
    row_no = _parse_row_number(decode_utf8(F.col("line")))
    last_row = F.coalesce(row_no, F.lit(0)).alias("last_row")
    return last_lines.select(
        "base_name", last_row, row_no.isNotNull().alias("readable")
    )


def read_attempts(logs: DataFrame) -> DataFrame:
    """Count log lines per ``base_name`` and ``row_no`` as ``logged_attempts``."""
    schema = "base_name string, lines binary"
    block_contents = cluster.map_rows(
        blocks.split_into_blocks(logs), _read_blocks, schema, batch_rows=8
    )
    line = F.explode(F.split(decode_utf8(F.col("lines")), _LINE_END)).alias("line")
    attempts = (
        block_contents.select("base_name", line)
        .select("base_name", _parse_row_number(F.col("line")).alias("row_no"))
        .filter(F.col("row_no").isNotNull())
        .groupBy("base_name", "row_no")
        .agg(F.count("*").alias("logged_attempts"))
    )
    return cluster.stash(attempts)


def log_name(source_file: Column | str) -> Column:
    return F.concat(F.lit("done_"), base_name(source_file), F.lit(".log"))


def append_attempts(entries: DataFrame, log_dir: str, existing: DataFrame) -> DataFrame:
    """Append one line per attempt of each ledger entry, with the highest row number last."""
    log_dir = filesystem.qualify_path(entries.sparkSession, log_dir).rstrip("/")
    line = F.format_string("%d\n", "row_no")
    lines = (
        entries.groupBy(log_name("source_file").alias("file"), "row_no")
        .agg(F.max("attempts").alias("attempts"))
        .select(
            "file",
            F.concat_ws("/", F.lit(log_dir), "file").alias("location"),
            F.col("row_no").alias("line_no"),
            F.repeat(line, F.col("attempts")).alias("text"),
        )
    )
    return write_files(lines, existing=existing)


def _parse_row_number(line: Column) -> Column:
    return F.when(
        strip(line).rlike(_ROW_NUMBER_PATTERN), strip(line).try_cast("bigint")
    )


def _read_blocks(log_blocks: Iterator[dict]) -> Iterator[tuple]:
    """Yield each block's lines, condensing the last since only it can extend past the block."""
    for block in log_blocks:
        location, (start, end) = block["location"], blocks.find_line_range(block)
        if start < end:
            last_line_start = blocks.find_line_start(location, block["end"])
            lines = b"".join(filesystem.read_range(location, start, last_line_start))
            yield block["base_name"], lines + _read_condensed_line(
                location, last_line_start, end
            )


def _read_last_lines(logs: Iterator[dict]) -> Iterator[tuple]:
    for log in logs:
        yield log["base_name"], _read_last_line(log["location"], log["n_bytes"])


def _read_last_line(location: str, n_bytes: int) -> bytes:
    tail = b"".join(filesystem.read_range(location, max(n_bytes - 2, 0), n_bytes))
    end = n_bytes - len(tail) + len(tail.removesuffix(b"\n").removesuffix(b"\r"))
    return (
        _read_condensed_line(location, blocks.find_line_start(location, end), end)
        if end
        else b""
    )


def _read_condensed_line(location: str, start: int, end: int) -> bytes:
    """Read a line of any length, collapsing whitespace and truncating it.

    The result parses to the same row number as the full line, or is invalid if the full line is.
    """
    line, max_length = "", _MAX_DIGITS + 2
    chunks = filesystem.read_range(location, start, end, _CHUNK_BYTES)
    for text in codecs.iterdecode(chunks, "utf-8", "replace"):
        line = _SPACES.sub(" ", line + text)[: max_length + 1]
        if len(line) > max_length:
            break
    return line.encode()
