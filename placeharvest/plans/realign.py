"""Remap ledger outcomes to their links' new row numbers after link lists are edited.

Rows are keyed by row number, so resuming an edited list would skip some links and repeat others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.status import is_ok
from placeharvest.operators.ledger import current_entries
from placeharvest.operators.ordering import with_position
from placeharvest.operators.skew import skew_join
from placeharvest.plans.export import DetailExport
from placeharvest.plans.scrape import ScrapeState
from placeharvest.schemas import ROW_KEY

STAYED = "stayed"
MOVED = "moved"
ORPHANED = "orphaned"

_ROW_LINK_KEY = [*ROW_KEY, "link"]


def realign(state: ScrapeState, link_rows: DataFrame, out_dir: str) -> DataFrame:
    """Apply and return the result of ``plan_moves``, without making any requests.

    All of a row's entries move with it, and orphaned entries go to ``state.orphans``. The ledger
    is updated in one atomic commit, so an interrupted call is safe to retry. Each detail file in
    ``out_dir`` is then rewritten from its first changed chunk onward.

    Done markers from migrated progress logs are also remapped, in a separate commit. They have no
    outcome, so they are excluded from the result.
    """
    ledger = state.ledger
    export = DetailExport(state.ledger, out_dir)
    with cluster.scratch_space(state.spark):
        entries = ledger.read()
        markers = _prune_redundant_markers(state)
        masked_rows = (
            link_rows if markers is None else _mask_occupied_rows(link_rows, markers)
        )
        moves = cluster.keep(plan_moves(masked_rows, entries))
        changed = moves.filter(F.col("action") != STAYED).select(
            *ROW_KEY, "action", "new_row_no"
        )
        affected_rows = None
        if not changed.isEmpty():
            if export.manifest.version() == ledger.version():
                targets = changed.select("source_file", "new_row_no").dropna()
                affected_rows = changed.select(*ROW_KEY).union(targets)
            with_moves = entries.join(changed, list(ROW_KEY), "left")
            is_orphan = F.col("action").eqNullSafe(ORPHANED)
            entry_key = [*ROW_KEY, "run_id", "link"]
            orphans = with_moves.filter(is_orphan).join(
                state.orphans.read(), entry_key, "left_anti"
            )
            state.orphans.append(orphans.dropDuplicates(entry_key))
            state.list_offsets.forget(changed)
            row_no = F.coalesce("new_row_no", "row_no")
            ledger.renumber(
                with_moves.filter(~is_orphan).withColumn("row_no", row_no), changed
            )
        if markers is not None:
            _move_markers(state, _mask_occupied_rows(link_rows, ledger.read()), markers)
        state.refresh_failed_links()
        export.refresh(affected_rows)
    return moves


def plan_moves(link_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ``action`` and ``new_row_no`` for each ledger row whose source is still listed.

    The action is ``stayed`` if the row's link is unchanged. A link's remaining ledger rows are
    matched, in order, to the source's other rows that now contain it: matches are ``moved`` and the
    rest are ``orphaned``. ``position`` is the record's new position in its detail file.
    """
    listed = link_rows.select(*ROW_KEY, "link").distinct()
    sources = listed.select("source_file").distinct()
    logged = skew_join(
        current_entries(ledger, "link", "status"), sources, ["source_file"]
    )
    joined = cluster.stash(
        logged.join(listed.withColumn("is_listed", F.lit(True)), listed.columns, "full")
    )
    is_logged = F.col("run_id").isNotNull()
    is_listed = F.col("is_listed").isNotNull()
    unchanged = joined.filter(is_logged & is_listed).withColumn(
        "new_row_no", F.col("row_no")
    )

    # A list may be heavily skewed toward one link, so number its rows without a window over them all.
    unmatched = joined.filter((is_logged != is_listed) & F.col("link").isNotNull())
    partition_keys, join_keys = (
        ["source_file", "link", name] for name in ("is_listed", "position")
    )
    ranked = cluster.stash(with_position(unmatched, partition_keys, ["row_no"]))
    targets = ranked.filter(is_listed).select(
        *join_keys, F.col("row_no").alias("new_row_no")
    )
    displaced = (
        ranked.filter(is_logged).join(targets, join_keys, "left").drop("position")
    )

    has_target = F.col("new_row_no").isNotNull()
    rows = unchanged.unionByName(displaced).withColumn(
        "has_record", is_ok() & has_target
    )
    return with_position(
        rows, ["source_file", "has_record"], ["new_row_no", "row_no"]
    ).select(
        *ROW_KEY,
        "link",
        "run_id",
        "status",
        F.when(is_listed, STAYED)
        .when(has_target, MOVED)
        .otherwise(ORPHANED)
        .alias("action"),
        "new_row_no",
        F.when(F.col("has_record"), F.col("position")).alias("position"),
    )


def _prune_redundant_markers(state: ScrapeState) -> DataFrame | None:
    """Drop markers for rows already in the ledger, so one done row cannot map to two new rows."""
    table = state.migrated_rows
    entries = state.ledger.read().select(*_ROW_LINK_KEY)
    if not table.version():
        return None
    markers = table.read()
    if markers.join(entries, _ROW_LINK_KEY, "left_semi").isEmpty():
        return markers
    return table.replace(markers.join(entries, _ROW_LINK_KEY, "left_anti"))


def _mask_occupied_rows(link_rows: DataFrame, occupied_rows: DataFrame) -> DataFrame:
    """Null out the link of each row matching ``occupied_rows`` so it cannot be a move target."""
    occupied_keys = occupied_rows.select(
        *_ROW_LINK_KEY, F.lit(True).alias("is_held")
    ).distinct()
    link = F.when(F.col("is_held").isNull(), F.col("link")).alias("link")
    return (
        link_rows.select(*_ROW_LINK_KEY)
        .join(occupied_keys, _ROW_LINK_KEY, "left")
        .select(*ROW_KEY, link)
    )


def _move_markers(state: ScrapeState, link_rows: DataFrame, markers: DataFrame) -> None:
    """Remap markers like ledger entries, dropping any whose link was removed from its list."""
    marker_entries = markers.withColumns(
        {"run_id": F.lit(0), "status": F.lit("migrated")}
    )
    moves = plan_moves(link_rows, marker_entries).filter(F.col("action") != STAYED)
    changed = cluster.stash(moves.select(*ROW_KEY, "action", "new_row_no"))
    if changed.isEmpty():
        return
    state.list_offsets.forget(changed)
    retained = markers.join(changed, list(ROW_KEY), "left").filter(
        ~F.col("action").eqNullSafe(ORPHANED)
    )
    state.migrated_rows.replace(
        retained.withColumn("row_no", F.coalesce("new_row_no", "row_no"))
    )
