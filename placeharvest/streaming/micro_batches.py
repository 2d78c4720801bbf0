"""Read Parquet folders as streams and process micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeharvest import cluster
from placeharvest.schemas import TABLES
from placeharvest.sources import filesystem

MAX_FILES_PER_BATCH = 10_000

# These streams never drop late rows, so state grows with the input and should be stored on disk.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stream's Python workers are long-lived and retain the memory used by their largest batch.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * cluster.SLICE_BYTES
}


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of an input table."""
    return read_file_stream(spark, path, TABLES[table_name], max_files_per_batch)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int
) -> DataFrame:
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(
        filesystem.literal_glob(filesystem.qualify_path(spark, path))
    )


def start(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    state_location: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch(df, version)`` per micro-batch, checkpointing in ``state_location``.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes the
    available data and stops. On restart, the last batch may be replayed with the same version.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it is computed once. Read it back in the outer session to get
        # adaptive query execution, which splits skewed joins and may be off in the stream's session.
        with cluster.scratch_space(spark) as folder:
            location = filesystem.join(folder, "batch")
            batch.write.parquet(location)
            apply_batch(
                cluster.read_parquet(spark, batch.schema, location), batch_id + 1
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with cluster.settings(
        spark, _get_state_store_conf(spark) | _SMALL_ARROW_BATCH_CONF
    ):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", filesystem.join(state_location, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def has_uncommitted_batch(state_location: str) -> bool:
    """Return whether the query checkpointed in ``state_location`` was stopped mid-batch."""

    def get_latest_batch_id(log_name: str) -> int:
        entries = filesystem.list_folder(
            filesystem.join(state_location, "checkpoint", log_name)
        )
        return max(
            (int(entry.name) for entry in entries if entry.name.isdecimal()), default=-1
        )

    return get_latest_batch_id("offsets") > get_latest_batch_id("commits")


def _get_state_store_conf(spark: SparkSession) -> dict:
    """Return the state store and partition settings, which a query copies when it starts."""
    store_conf = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_STORE_CONF.items()
    }
    return store_conf | {"spark.sql.shuffle.partitions": cluster.task_count(spark)}
