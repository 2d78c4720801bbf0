"""Per-key aggregations and joins that keep partitions balanced when keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster

ROWS_PER_LANE = 256


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any per-key aggregates in ``totals``.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(F.max, df, keys, order_by, totals)


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by``. See ``max_row_per_key`` for details."""
    return _select_row_per_key(F.min, df, keys, order_by, totals)


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-key aggregates like a window would, without sending all of a key's rows to one task.

    ``df`` is read twice, so it should be materialized. Rows with a null key get null aggregates.
    """
    aggregated = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in totals.items())
    )
    return skew_join(df, aggregated, keys, "left")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate on the same key, before or after the
    join, prevents that. Adding the key's hash to the join keys forces dedicated shuffles, and
    costs nothing when Spark finds a side small enough to broadcast. The hash comes first because
    Spark sorts fastest on a key's leading bytes, and URLs and paths share common prefixes.
    """
    left, right = (df.withColumn("_key_hash", F.hash(*on)) for df in (left, right))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], right_size: str, right_id: str
) -> DataFrame:
    """Perform a salted inner join for keys that are frequent on both sides.

    The output is much larger than the input, so AQE, which measures input bytes, misses the skew.
    Each key's right rows are hashed into salt buckets of about ``ROWS_PER_LANE`` rows, and its
    left rows are replicated to every bucket. Both sides must have the ``right_size`` column, an
    upper bound on the key's number of right rows.
    """
    n_buckets = F.ceil(F.col(right_size) / ROWS_PER_LANE)
    left = left.withColumn("_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    right = right.withColumn("_lane", F.pmod(F.xxhash64(right_id), n_buckets)).drop(
        right_size
    )
    join_keys = [*on, "_lane"]
    n_partitions = cluster.task_count(left.sparkSession)
    left, right = (df.repartition(n_partitions, *join_keys) for df in (left, right))
    return left.join(right, join_keys).drop("_lane")


def _select_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    """Select one row per key by applying ``agg_func`` to whole-row structs.

    The structs start with ``order_by``, so no column is shuffled twice.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_cols = {col for col in order_by if isinstance(col, str)}
    row = F.struct(*order_by, *(name for name in value_cols if name not in sort_cols))
    agg_exprs = (agg.alias(name) for name, agg in totals.items())
    aggregated = df.groupBy(*keys).agg(agg_func(row).alias("_row"), *agg_exprs)
    return aggregated.select(*keys, *(f"_row.{name}" for name in value_cols), *totals)
