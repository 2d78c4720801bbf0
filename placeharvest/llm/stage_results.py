"""Checkpoint pipeline stage results so that an interrupted run can resume.

Each stage attempt writes to its own directory and is committed by an empty marker file of the same
name in ``_finished``. Partial results are therefore never read, and nothing is overwritten.
"""

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.sources import filesystem


def file_fingerprint(table: DataFrame) -> str:
    """Fingerprint a table by the name, size and modification time of its source files."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    file_hashes = table.select(F.xxhash64(*metadata_cols).alias("hash")).distinct()
    return str(tuple(file_hashes.agg(F.count("*"), F.bit_xor("hash")).first()))


class StageResults:
    """Parquet checkpoints keyed by stage name, under ``folder`` (default: a new shared directory).

    ``origin`` identifies the inputs and stages that produce the results. A directory initialized
    with a different origin is rejected, since its results would be stale.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, origin: str = ""
    ) -> None:
        self._spark = spark
        self._folder = cluster.resolve_output_folder(spark, folder)
        if origin:
            digest = hashlib.sha256(origin.encode()).hexdigest()
            if any(
                entry.name != digest
                for entry in filesystem.list_folder(self._at("_origin"))
            ):
                raise ValueError(
                    f"{self._folder} was begun with other input or other stages"
                )
            filesystem.write_bytes(self._at("_origin", digest), origin.encode())

    def obtain(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's checkpoint, computing it first if no attempt has been committed.

        Intermediate tables materialized by ``compute`` are freed as soon as the result is written.
        """
        if self.location(stage) is None:
            attempt_id = uuid.uuid4().hex
            with cluster.scratch_space(self._spark):
                compute().write.parquet(self._at(stage, attempt_id))
            filesystem.write_bytes(self._at(stage, "_finished", attempt_id), b"")
        return self.read(stage)

    def location(self, stage: str) -> str | None:
        """Return the stage's checkpoint path, or None if no attempt has been committed."""
        attempt_ids = [
            entry.name for entry in filesystem.list_folder(self._at(stage, "_finished"))
        ]
        return self._at(stage, min(attempt_ids)) if attempt_ids else None

    def read(self, stage: str) -> DataFrame:
        path = self.location(stage)
        if path is None:
            raise FileNotFoundError(f"{self._folder} holds no finished stage {stage!r}")
        return self._spark.read.parquet(filesystem.literal_glob(path))

    def _at(self, *parts: str) -> str:
        return filesystem.join(self._folder, *parts)
