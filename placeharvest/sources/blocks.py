"""Split files into blocks, so that multiple tasks can read a large file in parallel."""

import re

from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.sources import filesystem

BLOCK_BYTES = 8 << 20
# Maximum distance a block boundary can shift to align with a line boundary.
REACH_BYTES = 1 << 16

_LINE_END = re.compile(rb"[\r\n]")
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{,3}")
_LOOK_AHEAD_BYTES = 1 << 16


def split_into_blocks(files: DataFrame, first_byte: Column | int = 0) -> DataFrame:
    """Return one row per block (``start``, ``end``), repartitioned. Empty files get one block."""
    size = F.col("n_bytes")
    first_offset = F.col("first_byte")
    block_starts = F.sequence(
        first_offset, F.greatest(size - 1, first_offset), F.lit(BLOCK_BYTES)
    )
    return (
        files.withColumns(
            {"first_byte": F.lit(first_byte), "reach": F.lit(REACH_BYTES)}
        )
        .withColumn("start", F.explode(block_starts))
        .withColumn("end", F.least(F.col("start") + BLOCK_BYTES, size))
        .repartition(cluster.task_count(files.sparkSession), "location", "start")
    )


def read_block(block: dict) -> tuple[int, bytes, bool]:
    """Return a block's offset, its bytes, and whether it starts at a line boundary.

    Each boundary advances to the next line start within ``reach`` bytes, or otherwise to the next
    UTF-8 character boundary. This bounds the block size, and ensures that the file is valid UTF-8
    if and only if all its blocks are.
    """
    with filesystem.open_file(block["location"]) as file:
        (start, is_line_start), (end, _) = (
            _align_boundary(file, block, side) for side in ("start", "end")
        )
        return start, file.read_at(end - start, start), is_line_start


def find_line_range(block: dict) -> tuple[int, int]:
    """Return the byte range covering all lines that start within a block.

    Bytes past the listed file size are ignored, so a retried task reads the same lines even if the
    file has since grown.
    """
    with filesystem.open_file(block["location"]) as file:
        start = _next_line_start(file, block["start"], block["end"])
        if start == block["end"]:
            return start, start
        return start, _next_line_start(file, block["end"], block["n_bytes"])


def find_line_start(location: str, position: int) -> int:
    """Return the offset after the last line break before ``position``, or 0 if there is none."""
    with filesystem.open_file(location) as file:
        for end in range(position, 0, -_LOOK_AHEAD_BYTES):
            start = max(end - _LOOK_AHEAD_BYTES, 0)
            chunk = file.read_at(end - start, start)
            if (last_newline := max(chunk.rfind(b"\r"), chunk.rfind(b"\n"))) >= 0:
                return start + last_newline + 1
    return 0


def _align_boundary(file: NativeFile, block: dict, side: str) -> tuple[int, bool]:
    position = block[side]
    max_shift = block["reach"]
    n_remaining = block["n_bytes"] - block[side]
    if position == block["first_byte"] or not n_remaining:
        return position, True
    chunk = file.read_at(min(max_shift + 3, n_remaining) + 1, position - 1)
    if line_end := _LINE_END.search(chunk, 0, max_shift + 1):
        return position + line_end.start(), True
    shift = (
        n_remaining
        if n_remaining <= max_shift
        else len(_UTF8_CONTINUATION_BYTES.match(chunk, 1)[0])
    )
    return position + shift, False


def _next_line_start(file: NativeFile, position: int, limit: int) -> int:
    if position in (0, limit):
        return position
    for offset in range(position - 1, limit, _LOOK_AHEAD_BYTES):
        line_end = _LINE_END.search(
            file.read_at(min(_LOOK_AHEAD_BYTES, limit - offset), offset)
        )
        if line_end:
            return offset + line_end.end()
    return limit
