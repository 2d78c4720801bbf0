"""Skew-resistant window operations: row numbers, lag/lead, as-of joins and consecutive runs.

A plain window sends all rows of a key to one task. Here rows are range-partitioned evenly by key
*and* sort order using sampled bounds, so a hot key spans many partitions. After one shuffle, the
windows run within each partition. Keys that cross a boundary, at most two per partition, are then
corrected from their per-partition aggregates. ``order_by`` must be unique within a key. Null keys
are treated like any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placeharvest import cluster

_SLICE, _IS_CUT = "_slice", "_is_cut"
_SAMPLES_PER_PARTITION = 40
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

ColumnNames = Sequence[str]


def with_position(df: DataFrame, keys: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Add ``position``, the 1-based row number per key, or overall if ``keys`` is empty."""
    if not keys:
        return with_position(df.withColumn("_all", F.lit(0)), ["_all"], order_by).drop(
            "_all"
        )
    partitions = _RangePartitions(df, keys, order_by)
    numbered = partitions.windowed(
        _near=F.row_number().over(partitions.within).cast("bigint")
    )
    corrected = partitions.corrected(
        numbered, F.count("*"), F.sum("summary").over(partitions.earlier)
    )
    position = F.col("_near") + F.coalesce("_far", F.lit(0))
    return corrected.select(*df.columns, position.alias("position"))


def with_previous(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, columns: ColumnNames
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null."""
    return _with_adjacent_row(df, keys, order_by, columns, "previous", -1)


def with_next(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, columns: ColumnNames
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's following row, or null."""
    return _with_adjacent_row(df, keys, order_by, columns, "next", 1)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value: str,
) -> DataFrame:
    """Add the key's latest non-null ``value`` in ``right`` at or before each left row, if any."""
    merged = left.withColumn("_is_row", F.lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    order_by = [*order_by, "_is_row"]
    partitions = _RangePartitions(merged, keys, order_by)
    forward_filled = partitions.windowed(
        _near=F.last(value, ignorenulls=True).over(partitions.within)
    )
    last_value = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order_by)))
    correction = F.last("summary", ignorenulls=True).over(partitions.earlier)
    corrected = partitions.corrected(forward_filled, last_value, correction).filter(
        "_is_row"
    )
    return corrected.select(*left.columns, F.coalesce("_near", "_far").alias(value))


def group_consecutive_rows(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    value: str,
    **totals: Column
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``value`` (gaps and islands).

    The output has the keys, the value, any aggregates in ``totals``, ``stretch_no`` (the 1-based
    run number within the key), ``n_rows``, and three structs of the ``order_by`` columns:
    ``first``, ``last`` and ``next`` (the first row after the run, if any).
    """
    partitions = _RangePartitions(df, keys, order_by)
    within = partitions.within
    across = partitions.across
    sort_key = F.struct(*order_by)
    value_struct = F.struct(value)
    is_run_start = ~value_struct.eqNullSafe(F.lag(value_struct).over(within))
    numbered = cluster.stash(
        partitions.windowed(
            stretch_no=F.count_if(is_run_start).over(within),
            next=F.lead(sort_key).over(within),
        )
    )
    summary = F.struct(
        F.max("stretch_no").alias("n_stretches"),
        F.min(sort_key).alias("first"),
        F.min_by(value_struct, sort_key).alias("opening"),
        F.max_by(value_struct, sort_key).alias("closing"),
    )
    continues_run = F.col("summary.opening").eqNullSafe(
        F.lag("summary.closing").over(across)
    )
    n_completed_runs = F.lag("summary.n_stretches").over(across) - continues_run.cast(
        "int"
    )
    correction = F.struct(
        F.sum(n_completed_runs).over(across).alias("offset"),
        F.lead("summary.first").over(across).alias("next"),
    )
    run_number = F.col("stretch_no") + F.coalesce("_far.offset", F.lit(0))
    corrected = partitions.corrected(numbered, summary, correction, summarized=numbered)
    return corrected.groupBy(*keys, run_number.alias("stretch_no"), value).agg(
        F.count("*").alias("n_rows"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.max_by(F.coalesce("next", "_far.next"), sort_key).alias("next"),
        *(agg.alias(name) for name, agg in totals.items()),
    )


def search_sorted_right(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = F.lit([1 << power for power in reversed(range(n_bounds.bit_length()))])
    return F.aggregate(
        steps.cast("array<int>"),
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    columns: ColumnNames,
    output_col: str,
    offset: int,
) -> DataFrame:
    partitions = _RangePartitions(df, keys, order_by)
    row = F.struct(*columns)
    paired = partitions.windowed(_near=F.lead(row, offset).over(partitions.within))
    boundary_row = (F.min_by if offset > 0 else F.max_by)(row, F.struct(*order_by))
    corrected = partitions.corrected(
        paired, boundary_row, F.lead("summary", offset).over(partitions.across)
    )
    return corrected.select(*df.columns, F.coalesce("_near", "_far").alias(output_col))


class _RangePartitions:
    """A range-partitioned DataFrame and its window specs.

    ``within`` spans a key's rows in one partition; ``across`` spans its per-partition aggregates.
    """

    def __init__(self, df: DataFrame, keys: ColumnNames, order_by: ColumnNames):
        self._keys = keys
        self.within = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
        self.across = Window.partitionBy(*keys).orderBy(_SLICE)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

        materialized = cluster.stash(df)
        bounds, self._n_cuts = _compute_range_bounds(
            materialized.select(*keys, *order_by)
        )
        adjacent_bounds = (F.get(bounds, F.col(_SLICE) - offset) for offset in (0, 1))
        boundary_keys = (
            F.struct(*(bound[key].alias(key) for key in keys))
            for bound in adjacent_bounds
        )
        self._rows = materialized.withColumn(
            _SLICE,
            search_sorted_right(F.struct(*keys, *order_by), bounds, self._n_cuts),
        ).withColumn(
            _IS_CUT, F.array_contains(F.array(*boundary_keys), F.struct(*keys))
        )

    def windowed(self, **columns: Column) -> DataFrame:
        return self._rows.repartitionById(self._n_cuts + 1, _SLICE).withColumns(columns)

    def corrected(
        self,
        df: DataFrame,
        summary: Column,
        correction: Column,
        summarized: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``_far``, the cross-partition correction for keys on a partition boundary.

        ``correction`` is a window expression over each key's per-partition ``summary`` aggregates.
        """
        join_key = F.struct(_SLICE, *self._keys).alias("_piece")
        corrections = (
            (self._rows if summarized is None else summarized)
            .filter(_IS_CUT)
            .groupBy(_SLICE, *self._keys)
            .agg(summary.alias("summary"))
            .select(join_key, correction.alias("_far"))
        )
        # Safe to broadcast: at most two rows per partition, regardless of input size.
        return df.select("*", join_key).join(F.broadcast(corrections), "_piece", "left")


def _compute_range_bounds(sort_keys: DataFrame) -> tuple[Column, int]:
    """Sample a materialized DataFrame for bounds that partition it evenly.

    Returns the bounds as a constant sorted array, and the number of bounds.
    """
    n_partitions = cluster.task_count(sort_keys.sparkSession)
    fraction = min(
        1.0, _SAMPLES_PER_PARTITION * n_partitions / max(sort_keys.count(), 1)
    )
    sample = F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
    step = F.greatest(F.ceil(F.size("sample") / n_partitions), F.lit(1))
    bounds = F.filter("sample", lambda _sort_key, i: (i > 0) & (i % step == 0))
    sampled = sort_keys.sample(fraction, seed=0).agg(sample)
    bounds_json, n_bounds = sampled.select(
        F.to_json(bounds, _LOSSLESS_JSON_OPTIONS), F.size(bounds)
    ).first()
    return (
        F.sort_array(
            F.from_json(
                F.lit(bounds_json), ArrayType(sort_keys.schema), _LOSSLESS_JSON_OPTIONS
            )
        ),
        n_bounds,
    )
