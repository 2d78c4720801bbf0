"""Apply PCA whitening to embeddings with MLlib's ``BlockMatrix``.

The centred vectors are indexed and split into row blocks to form a matrix X. The scatter matrix
``X.T @ X`` is decomposed on the driver, since its size depends only on the embedding dimension.
The result is X multiplied by the whitening matrix.

MLlib partitions a matrix product into a square grid with one task per cell, and each task holds all
its input blocks in memory. A tall-and-skinny matrix would use one column of that grid, and its
scatter matrix a single cell. To spread the load, the row blocks are staggered across several block
columns, with only one block in each block row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.documents import unique_column_name

# Matrix entries per block, per task and per product. MLlib lists a product's blocks on the driver.
BLOCK_CELLS = 1 << 20
TASK_CELLS = 1 << 22
SLAB_CELLS = 1 << 35

_BLOCK_SCHEMA = StructType().add("block", "integer").add("matrix", MatrixUDT())
# monotonically_increasing_id() puts the row number in the low bits and the partition id above them.
_ROW_BITS = 33
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class WhiteningModel:
    """The principal ``components`` (columns) of ``n`` vectors, sorted by descending ``variances``.

    Variances within rounding error of zero are set to 0. Each component's largest-magnitude entry
    is positive. Components with equal variance are an arbitrary orthonormal basis of their
    eigenspace.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if all vectors are equal."""
        return self.variances / (self.variances.sum() or 1)

    def matrix(self, n_components: int | None = None) -> np.ndarray:
        """Return the whitening matrix for centred rows. Zero-variance components map to 0."""
        std_devs = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (self.components / std_devs)[:, :n_components]


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and non-empty, with no null, NaN or infinite entries."""
    entries = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    # Spark sorts NaN above infinity, and a null entry makes array_contains return null on a miss.
    all_finite = (F.array_max(entries) < math.inf) & ~F.array_contains(
        entries, -math.inf
    )
    return all_finite.eqNullSafe(True)


def fit_whitening(df: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a model from the population covariance of all valid vectors, including duplicates.

    Valid vectors are finite and have the most common dimension, with ties going to the larger
    dimension. If there are none, the model has no components.
    """
    n, mean, covariance = _compute_moments(df, column)
    variances, components = (np.flip(part, -1) for part in np.linalg.eigh(covariance))
    tol = variances.max(initial=0) * len(mean) * np.finfo(float).eps
    signs = [np.sign(max(component, key=abs)) for component in components.T]
    return WhiteningModel(
        n, mean, np.where(variances > tol, variances, 0), components * signs
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    n_components: int | None = None,
) -> DataFrame:
    """Add a ``whitened`` column with the first ``n_components`` coordinates (default: all).

    All rows are preserved. Vectors that are not finite or don't match the model's dimension
    produce null.
    """
    width = len(model.mean)
    temp_col = unique_column_name(df, "_whitened")
    is_valid = is_finite(column) & F.size(column).eqNullSafe(width)
    valid_df = _with_row_ids(df.where(is_valid).select(F.struct("*").alias("row")))
    parts = [
        df.where(~is_valid).withColumn(temp_col, F.lit(None).cast("array<double>"))
    ]
    for batch in _split_into_batches(valid_df, F.col("row")[column], width):
        projected = batch.project(model.mean, model.matrix(n_components)).toDF(
            "index", temp_col
        )
        parts.append(batch.rows.join(projected, "index").select("row.*", temp_col))
    return (
        reduce(DataFrame.union, parts)
        .withColumn("whitened", F.col(temp_col))
        .drop(temp_col)
    )


def identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The error is near 0 on the training data and measures drift on other data. Components with zero
    variance in the model are expected to have variance 0 rather than 1.
    """
    _, mean, covariance = _compute_moments(whitened_df, "whitened")
    return float(
        np.abs(covariance - np.diag(model.variances[: len(mean)] > 0)).max(initial=0)
    )


def scaled_deviation(train_df: DataFrame, column: str, n: int) -> Column:
    """Return an integer vector's squared distance from the training mean, times n squared.

    ``n`` is the number of vectors in ``train_df``. The result is an exact decimal because it
    overflows 64 bits at a few million vectors. It is null if the vector has a different dimension,
    or if even n times the squared distance overflows 64 bits.
    """
    entries = train_df.select(F.posexplode(column))
    sums = sorted(entries.groupBy("pos").agg(F.try_sum("col")).collect())
    if any(total is None for _, total in sums):
        return F.lit(None).cast("decimal(38, 0)")
    divmods = [divmod(total, n) for _, total in sums]
    means = F.lit([list(pair) for pair in divmods]).cast("array<array<bigint>>")
    count = F.lit(n).cast("bigint")
    zero = F.lit(0).cast("bigint")

    # With a mean of q + r/n and y = x - q, a term is n * y * (n*y - 2*r) + r*r. The outer factor
    # and the last summand are applied once per row to avoid per-entry decimal arithmetic.
    def compute_term(entry: Column, mean: Column) -> Column:
        y = F.try_subtract(entry, mean[0])
        return F.try_multiply(y, F.try_subtract(F.try_multiply(count, y), 2 * mean[1]))

    term_sum = F.aggregate(F.zip_with(column, means, compute_term), zero, F.try_add)
    squared_remainder_sum = F.lit(str(sum(r * r for _, r in divmods))).cast(
        "decimal(38, 0)"
    )
    return (
        term_sum.cast("decimal(19, 0)") * count.cast("decimal(18, 0)")
        + squared_remainder_sum
    )


class _RowBatch:
    """A batch of ``rows`` sized for one matrix product, with a contiguous zero-based ``index``."""

    def __init__(
        self, rows: DataFrame, vector: Column, n_rows: int, width: int
    ) -> None:
        self.rows = rows
        self.n_rows = n_rows
        self._vector = vector
        self._width = width
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._side = math.ceil(math.sqrt(max(n_rows * width / TASK_CELLS, parallelism)))
        self._height = min(
            math.ceil(BLOCK_CELLS / width), math.ceil(n_rows / self._side**2)
        )

    def sums(self) -> np.ndarray:
        entries = self.rows.select(F.posexplode(self._vector.cast("array<double>")))
        return np.array(
            [total for _, total in sorted(entries.groupBy("pos").sum("col").collect())]
        )

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix around ``mean``.

        The two operands are staggered differently so that every grid cell computes a partial sum.
        """
        left = F.col("block")
        right = F.expr(f"block div {self._side}")
        partial_sums = (
            self._centred(mean, left).transpose().multiply(self._centred(mean, right))
        )
        return partial_sums.blocks.map(lambda block: block[1].toArray()).treeReduce(
            np.add, depth=3
        )

    def project(self, mean: np.ndarray, matrix: np.ndarray) -> DataFrame:
        """Multiply each centred row by ``matrix`` and materialize the result with its ``index``."""
        spark = self.rows.sparkSession
        shape = matrix.shape
        projection = DenseMatrix(*shape, matrix.ravel("F"))
        block_ids = spark.sparkContext.parallelize(range(self._side), self._side)
        size = (self._side * length for length in shape)
        diagonal = BlockMatrix(
            block_ids.map(lambda n: ((n, n), projection)), *shape, *size
        )
        product = self._centred(mean, F.col("block")).multiply(diagonal).blocks
        serialized = product.map(
            lambda block: (block[0][0], block[1].toArray().tobytes())
        )
        blocks = spark.createDataFrame(serialized, "block bigint, values binary")
        to_rows = partial(_blocks_to_rows, self._height, shape[1])
        return cluster.stash(
            cluster.map_rows_to_batches(
                blocks, to_rows, "index bigint, row array<double>"
            )
        )

    def _centred(self, mean: np.ndarray, stagger_key: Column) -> BlockMatrix:
        block_id = F.expr(f"int(index div {self._height})").alias("block")
        blocks = (
            self.rows.select(block_id, "index", self._vector.alias("vector"))
            .repartitionById(self._side**2, "block")
            .groupBy("block")
            .applyInArrow(lambda rows: _build_centred_block(rows, mean), _BLOCK_SCHEMA)
        )
        coords = F.struct(
            F.col("block").cast("bigint"), (stagger_key % self._side).cast("bigint")
        )
        shape = (self._height, self._width)
        size = (self.n_rows, self._side * self._width)
        # Call MLlib directly: the constructor would first pickle an RDD element by element.
        matrix = callMLlibFunc(
            "createBlockMatrix", blocks.select(coords, "matrix"), *shape, *size
        )
        return BlockMatrix(matrix, *shape)


def _compute_moments(df: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of the valid vectors."""
    with cluster.stepwise(df.sparkSession):
        vectors = df.where(is_finite(column)).select(F.col(column).alias("vector"))
        indexed_df = _with_row_ids(vectors)
        width_counts = indexed_df.groupBy(F.size("vector").alias("width")).count()
        top_widths = width_counts.sort(["count", "width"], ascending=False).take(2)
        if not top_widths:
            return 0, np.zeros(0), np.zeros((0, 0))
        width, n = top_widths[0]
        if len(top_widths) > 1:
            indexed_df = _with_row_ids(indexed_df.where(F.size("vector") == width))
        row_batches = list(_split_into_batches(indexed_df, F.col("vector"), width))
        mean = sum(batch.sums() for batch in row_batches) / n
        return n, mean, sum(batch.scatter(mean) for batch in row_batches) / n


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add an increasing ``serial`` id and materialize it, so ids are stable across task retries."""
    return cluster.stash(df.withColumn("serial", F.monotonically_increasing_id()))


def _split_into_batches(
    df: DataFrame, vector: Column, width: int
) -> Iterator[_RowBatch]:
    """Yield row batches with contiguous indices, collecting only one count per partition."""
    spark, row_id = df.sparkSession, F.col("serial")
    cluster.ship_package(spark)
    df = df.withColumn("task", F.shiftright(row_id, _ROW_BITS))
    tasks, counts = (
        np.array(sorted(df.groupBy("task").count().collect()), int).reshape(-1, 2).T
    )
    for part in batches.slice_by_size(counts * width, SLAB_CELLS):
        task_ids = tasks[part].tolist()
        offsets = batches.sizes_to_offsets(counts[part]).tolist()
        offsets_df = cluster.local_table(
            spark, zip(task_ids, offsets), "task bigint, first bigint"
        )
        batch_df = (
            df.where(
                row_id.between(
                    task_ids[0] << _ROW_BITS, (task_ids[-1] + 1) << _ROW_BITS
                )
            )
            .join(F.broadcast(offsets_df), "task")
            .withColumn("index", F.col("first") + row_id % (1 << _ROW_BITS))
        )
        yield _RowBatch(batch_df, vector, offsets[-1], width)


def _build_centred_block(rows: pa.Table, mean: np.ndarray) -> pa.Table:
    vectors = rows.sort_by("index")["vector"].combine_chunks().flatten().to_numpy()
    centred = vectors.reshape(len(rows), -1) - mean
    schema = to_arrow_schema(_BLOCK_SCHEMA)
    field_values = {
        "type": [_DENSE_MATRIX_TYPE],
        "numRows": [len(rows)],
        "numCols": [len(mean)],
        "values": [centred.ravel()],
        "isTransposed": [True],
    }
    fields = list(schema.field("matrix").type)
    columns = [
        pa.array(field_values.get(field.name, [None]), field.type) for field in fields
    ]
    matrix = pa.StructArray.from_arrays(columns, fields=fields)
    return pa.table([rows["block"][:1], matrix], schema=schema)


def _blocks_to_rows(
    rows_per_block: int, width: int, blocks: Iterator[dict]
) -> Iterator[list]:
    for block in blocks:
        values = np.frombuffer(block["values"])
        rows = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width), values)
        yield [block["block"] * rows_per_block + np.arange(len(rows)), rows]
