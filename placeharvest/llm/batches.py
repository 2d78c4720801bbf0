"""Process texts within a task as flat Arrow and NumPy arrays, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest import cluster
from placeharvest.llm.documents import unique_column_name, text_or_empty

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def sanitize_text() -> Column:
    """Return the full text, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, so each executor receives it only once."""
    cluster.ship_package(spark)
    return spark.sparkContext.broadcast(model)


def add_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute(texts, *extra_cols)`` on each chunk.

    Each chunk's results are yielded immediately, as they may be several times the input size.
    """
    cluster.ship_package(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_partition(partition: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in partition:
            for row_slice in chunk_by_bytes(batch.field(0), chunk_bytes):
                computed = compute(*batch[row_slice].flatten())
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(computed, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The UDF is deterministic, but is marked otherwise so Spark won't re-evaluate it in filters.
    result = F.arrow_udf(process_partition, result_type).asNondeterministic()(
        F.struct(sanitize_text(), *extra_cols)
    )
    temp_col = unique_column_name(docs, "_result")
    new_cols = {field: F.col(temp_col)[field] for field in result_type.names}
    return docs.withColumn(temp_col, result).withColumns(new_cols).drop(temp_col)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` each. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence wherever its cumulative size crosses a multiple of ``target_size``."""
    boundaries = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return each item's start offset, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    dtype = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return sums


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets([len(text) for text in texts])


def tokenize_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the tokens and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_nonempty = pc.not_equal(token_lists.values, "")
    offsets = sizes_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    return token_lists.values.filter(is_nonempty), offsets


def tokenize_alphanumeric(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like ``tokenize_whitespace``, but split on any non-alphanumeric ASCII character."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return tokenize_whitespace(pa.array(cleaned, pa.binary()).view(pa.string()))


def mix64(value):
    """Apply the SplitMix64 finalizer to an unsigned 64-bit array or a Python integer."""
    mask = (1 << 64) - 1
    value = value & mask
    value = (value ^ (value >> 30)) * 0xBF58476D1CE4E5B9 & mask
    value = (value ^ (value >> 27)) * 0x94D049BB133111EB & mask
    return value ^ (value >> 31)
