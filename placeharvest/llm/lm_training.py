"""Distributed training of a log-bilinear model, in many short rounds over fixed shards.

Each row's hash determines its round, its shard and its order within the shard, so the weights are
independent of the input partitioning. Rows are written once, partitioned by round. In each round
all shards start from the same weights, and Spark sums their updates as fixed-point integers, which
is exact in any order.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import batches
from placeharvest.llm.log_bilinear import LogBilinear, Trainer
from placeharvest.sources import filesystem

_MIN_ROUNDS, _MIN_SHARDS = 12, 6
# Tokens per shard per round, and tokens per in-memory shuffle buffer.
_TOKENS_PER_TASK = 1 << 20
_CHUNK_TOKENS = 1 << 18
_FIXED_POINT_UNIT = 2.0**-20
_CONVERGENCE_RATE = 1.5


def train_network(
    texts: DataFrame,
    model: LogBilinear,
    n_tokens: int,
    n_shards: int | None = None,
    seed: int = 0,
) -> LogBilinear:
    """Train for one epoch on rows of ``hash`` and ``ids`` (32-bit integers packed as bytes).

    The number of rounds and the default ``n_shards`` both scale with ``n_tokens``.
    """
    spark = texts.sparkSession
    n_tasks = n_tokens / _TOKENS_PER_TASK
    n_rounds = max(math.ceil(math.cbrt(n_tasks)), _MIN_ROUNDS)
    n_shards = n_shards or max(math.ceil(n_tasks / n_rounds), _MIN_SHARDS)
    shard = F.pmod(F.xxhash64("hash"), n_shards).cast("int")
    sharded_df = texts.withColumns({"shard": shard, "round": F.pmod("hash", n_rounds)})
    with cluster.scratch_space(spark) as scratch_dir, cluster.stepwise(spark):
        path = filesystem.join(scratch_dir, "rounds")
        sharded_df.write.partitionBy("round").parquet(path)
        staged_df = cluster.read_parquet(spark, sharded_df.schema, path)
        for round_idx in range(n_rounds if n_tokens else 0):
            round_df = staged_df.filter(F.col("round") == round_idx).repartitionById(
                n_shards, "shard"
            )
            sorted_df = round_df.sortWithinPartitions("shard", "hash").select(
                "shard", "ids"
            )
            model = _train_round(sorted_df, model, [seed, round_idx])
    return model


def _train_round(texts: DataFrame, model: LogBilinear, seeds: list[int]) -> LogBilinear:
    model_bc = batches.broadcast_model(texts.sparkSession, model)
    sum_cols = [
        "n_shards",
        "squares",
        "settled",
        *(f"w{i}" for i in range(model.weights.shape[1])),
    ]

    def train_partition(rows: Iterator[dict]) -> Iterator[list]:
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            trainer = Trainer(model_bc.value, np.random.default_rng([*seeds, shard]))
            for chunk in _chunk_texts(row["ids"] for row in shard_rows):
                trainer.learn(
                    np.concatenate(chunk),
                    batches.sizes_to_offsets(list(map(len, chunk))),
                )
            yield _compute_shard_updates(model_bc.value, trainer.model)

    schema = ", ".join(f"{name} bigint" for name in ["row", *sum_cols])
    totals = (
        cluster.map_rows_to_batches(texts, train_partition, schema)
        .groupBy("row")
        .sum(*sum_cols)
        .toArrow()
    )
    model_bc.destroy()
    rows, *sums = (column.to_numpy() for column in totals.columns)
    return _merged(model, rows, *(np.array(sums) * _FIXED_POINT_UNIT))


def _chunk_texts(texts: Iterator[bytes]) -> Iterator[list[np.ndarray]]:
    chunk, n_tokens = [], 0
    for ids in texts:
        chunk.append(np.frombuffer(ids, np.int32))
        n_tokens += len(chunk[-1])
        if n_tokens >= _CHUNK_TOKENS:
            yield chunk
            chunk, n_tokens = [], 0
    if chunk:
        yield chunk


def _compute_shard_updates(before: LogBilinear, after: LogBilinear) -> list[np.ndarray]:
    """Return a shard's updated row indices and the fixed-point values to sum for ``_merged``."""
    rows = np.flatnonzero((after.weights != before.weights).any(axis=1))
    squared_grads = after.squares[rows] - before.squares[rows]
    deltas = (after.weights[rows] - before.weights[rows]).T
    columns = np.vstack(
        [
            np.ones(len(rows)),
            squared_grads,
            _estimate_convergence(before, rows, squared_grads),
            deltas,
        ]
    )
    return [rows, *np.rint(columns / _FIXED_POINT_UNIT).astype(np.int64)]


def _merged(
    model: LogBilinear,
    rows: np.ndarray,
    n_shards: np.ndarray,
    squared_grads: np.ndarray,
    convergence_sum: np.ndarray,
    *deltas: np.ndarray,
) -> LogBilinear:
    """Merge the shard updates, scaled to approximate sequential training on all shards.

    A rare word is only partly trained in each shard, so its deltas are summed. A frequent word
    converges within each shard, so its deltas are averaged.
    """
    joint_convergence = _estimate_convergence(model, rows, squared_grads)
    scales = np.clip(
        joint_convergence / np.maximum(convergence_sum, _FIXED_POINT_UNIT),
        1 / n_shards,
        1,
    )
    scales = np.where(np.isin(rows, model.position_rows), 1 / n_shards, scales)
    merged = model.copy()
    merged.weights[rows] += (np.array(deltas) * scales).T
    merged.squares[rows] += squared_grads
    return merged


def _estimate_convergence(
    model: LogBilinear, rows: np.ndarray, squared_grads: np.ndarray
) -> np.ndarray:
    """Estimate each row's fractional progress to its optimum as AdaGrad accrues ``squared_grads``."""
    accumulated = model.squares[rows]
    return -np.expm1(
        -_CONVERGENCE_RATE
        * (np.sqrt(accumulated + squared_grads) - np.sqrt(accumulated))
    )
