"""Cluster utilities for shared storage, package distribution and parallelism."""

import atexit
import io
import os
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeharvest.sources import filesystem

# Maximum Arrow bytes to convert at once, since Python objects use several times more memory.
SLICE_BYTES = 1 << 18

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_applied_settings: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    A local session without that setting gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and _applied_settings.get(sc) != checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
        _applied_settings[sc] = checkpoint_dir
    elif sc.getCheckpointDir() is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="placeharvest-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return the fully qualified ``path``, defaulting to a new path in the shared directory."""
    if path is not None:
        return filesystem.qualify_path(spark, path)
    return filesystem.join(get_shared_folder(spark), f"output-{uuid.uuid4().hex}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a shared scratch directory, deleted on exit with any tables written by ``stash``."""
    with filesystem.temporary_folder(get_shared_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield scratch_dir
        finally:
            _scratch_folder.reset(token)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_space`` with eager shuffle cleanup, for jobs that materialize each step.

    A materialized step no longer needs its shuffle files, so they are deleted as soon as it
    finishes instead of waiting for garbage collection.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(spark, cleanup_conf), scratch_space(spark):
        yield


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so the cluster doesn't idle between their jobs.

    Wait for all steps to finish before returning results or raising an error.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table, giving the planner accurate size stats.

    By contrast, ``checkpoint`` inherits a size estimate. For rows read in Python, that estimate is
    far too low and would trigger a broadcast join; in iterative joins it grows without bound.
    """
    parent_dir = _scratch_folder.get() or get_shared_folder(rows.sparkSession)
    return write_table(rows, filesystem.join(parent_dir, f"table-{uuid.uuid4().hex}"))


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``stash``, but retain them after ``scratch_space`` exits."""
    return write_table(rows, resolve_output_folder(rows.sparkSession))


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Write a new Parquet table and read it back. Existing tables are never overwritten."""
    rows.write.parquet(location)
    return read_parquet(rows.sparkSession, rows.schema, location)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(filesystem.literal_glob, locations))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package = Path(__file__).parent
    # A package imported from an archive has already been distributed via --py-files.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        zip_path = filesystem.join(
            get_shared_folder(spark), f"{package.name}-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_bytes(zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


@contextmanager
def package_on_path(spark: SparkSession) -> Iterator[None]:
    """Ship the package and add it to ``PYTHONPATH`` for streaming sources registered in the block.

    Spark runs these sources in a separate driver-side process that can't import shipped files.
    """
    ship_package(spark)
    sc = spark.sparkContext
    original_env = sc.environment
    paths = filter(
        None, [original_env.get("PYTHONPATH"), str(Path(__file__).resolve().parents[1])]
    )
    sc.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
    try:
        yield
    finally:
        sc.environment = original_env


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages that adaptive execution can't size, such as file reads."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def use_all_cores(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` if ``scan`` is too small to use all cores; otherwise avoid a shuffle."""
    scan = rows if scan is None else scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = scan.rdd.getNumPartitions() <= cores and len(scan.inputFiles()) < cores
    return rows.repartition(cores) if is_small else rows


def local_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as config values."""
    spark_schema = StructType.fromDDL(schema)
    batch = _to_record_batch(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)


def slice_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield zero-copy slices of up to ``SLICE_BYTES``. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= SLICE_BYTES:
        yield batch
    else:
        yield from slice_batch(batch[: len(batch) // 2])
        yield from slice_batch(batch[len(batch) // 2 :])


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Stream each partition through a generator, using Arrow batches for input and output."""
    row_type = pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))

    def transform_to_columns(input_rows: Iterator[dict]) -> Iterator[list[pa.Array]]:
        for chunk in batched(transform(input_rows), batch_rows):
            yield pa.array(chunk, row_type).flatten()

    return map_rows_to_batches(rows, transform_to_columns, schema)


def map_rows_to_batches(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterable[list]], schema: str
) -> DataFrame:
    """Like ``map_rows``, but ``transform`` yields batches as lists of column arrays."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in slice_batch(batch))
        for columns in transform(row for chunk in chunks for row in chunk.to_pylist()):
            yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(list(schema))))
