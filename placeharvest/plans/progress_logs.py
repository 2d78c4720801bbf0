"""Resume or migrate runs that tracked their progress in text logs, one per base name."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.functions.text import base_name
from placeharvest.functions.urls import is_valid_link
from placeharvest.operators.ledger import flat_records
from placeharvest.operators.skew import skew_join
from placeharvest.plans.scrape import Run, Scraper, ScrapeState
from placeharvest.schemas import ROW_KEY
from placeharvest.sources import detail_files, done_logs, filesystem
from placeharvest.sources.link_files import LinkFiles
from placeharvest.sources.listing import list_folder_files
from placeharvest.sources.store import Table
from placeharvest.sources.text_files import FILE_END_SCHEMA, MANIFEST_SCHEMA, file_ends
from placeharvest.sources.web import Web


class LogResumer:
    """Resumes interrupted runs in place, appending to their detail files and logs.

    Outcomes are committed to the ledger first. Each file's length is recorded before appending,
    so an interrupted append can be retried without creating duplicates.
    """

    def __init__(
        self,
        state: ScrapeState,
        web: Web,
        log_dir: str,
        detail_dir: str,
        rows_per_commit: int | None = None,
    ):
        self._spark = state.spark
        self._ledger = state.ledger
        self._scraper = Scraper(state, web, rows_per_commit=rows_per_commit)
        self._log_dir = log_dir
        self._detail_dir = detail_dir
        # These tables' versions are the last run IDs whose appends started and finished, respectively.
        self._begun = Table(
            self._spark, filesystem.join(state.location, "file_ends"), FILE_END_SCHEMA
        )
        self._finished = Table(
            self._spark, filesystem.join(state.location, "appends"), MANIFEST_SCHEMA
        )

    def resume(self, roots: Iterable[str | None], base_dir: str | None = None) -> Run:
        """Scrape the rows after each log's offset. Earlier rows are skipped even if they failed."""
        with cluster.scratch_space(self._spark):
            self._append_up_to(self._begun.version())
            links = LinkFiles.below(self._spark, roots, base_dir).load()
            offsets = done_logs.read_offsets(
                done_logs.list_logs(self._spark, self._log_dir)
            )
            remaining = _join_log_offsets(links, offsets).filter(~F.col("is_logged"))
            run = self._scraper.attempt_pending(remaining)
            self._append_up_to(run.run_id if run.n_rows else run.run_id - 1)
        return run

    def _append_up_to(self, run_id: int) -> None:
        last_appended_run = self._finished.version()
        if run_id <= last_appended_run:
            return
        entries = self._ledger.read().filter(
            F.col("run_id").between(last_appended_run + 1, run_id)
        )
        if self._begun.version() < run_id:
            self._begun.replace(self._file_ends(entries), run_id)
        append_positions = self._begun.read()
        details = detail_files.append_details(
            flat_records(entries), self._detail_dir, append_positions
        )
        logs = done_logs.append_attempts(entries, self._log_dir, append_positions)
        self._finished.append(details.unionByName(logs), run_id)

    def _file_ends(self, entries: DataFrame) -> DataFrame:
        def list_affected_files(
            folder: str, get_file_name: Callable[[str], Column]
        ) -> DataFrame:
            names = entries.select(
                get_file_name("source_file").alias("file")
            ).distinct()
            files = list_folder_files(self._spark, folder).withColumnRenamed(
                "file_name", "file"
            )
            return files.join(names, "file", "left_semi")

        details = list_affected_files(self._detail_dir, detail_files.detail_name)
        logs = list_affected_files(self._log_dir, done_logs.log_name)
        return detail_files.find_append_positions(details).unionByName(
            file_ends(logs, "\n")
        )


def migrate_logs(state: ScrapeState, link_files: LinkFiles, log_dir: str) -> DataFrame:
    """Mark the rows up to each log's offset as done in ``state`` and return all migrated rows.

    ``shared_log`` flags a log shared by several files, whose offset may belong to a different file.
    """
    logs = done_logs.list_logs(state.spark, log_dir)
    shared_flags = link_files.files.groupBy("base_name").agg(
        (F.count("*") > 1).alias("shared_log")
    )
    offsets = done_logs.read_offsets(logs).join(shared_flags, "base_name")
    logged = _join_log_offsets(link_files.load(), offsets).filter("is_logged")
    with_attempts = skew_join(
        logged, done_logs.read_attempts(logs), ["base_name", "row_no"], "left"
    )
    migrated = state.migrated_rows
    new_rows = with_attempts.join(migrated.read(), list(ROW_KEY), "left_anti")
    migrated.append(new_rows.fillna({"logged_attempts": 0}))
    return migrated.read()


def reconcile(link_files: LinkFiles, log_dir: str, detail_dir: str) -> DataFrame:
    """Compare the count of rows logged as done with the exported record count, per base name."""
    spark = link_files.files.sparkSession
    offsets = cluster.checkpoint(
        done_logs.read_offsets(done_logs.list_logs(spark, log_dir))
    )
    details = list_folder_files(spark, detail_dir)
    details = details.filter(F.col("file_name").startswith(detail_files.DETAIL_PREFIX))
    records = detail_files.classify_records(details).filter(F.col("verdict") == "ok")
    detail_base_name = F.substr("file_name", F.lit(len(detail_files.DETAIL_PREFIX) + 1))
    is_logged = F.col("is_logged").cast("int")
    metric_dfs = [
        link_files.files.select("base_name", F.lit(1).alias("n_sources")),
        _join_log_offsets(link_files.load(), offsets).select(
            "base_name", is_logged.alias("n_done"), (1 - is_logged).alias("n_remaining")
        ),
        details.select(detail_base_name.alias("base_name")),
        records.select(
            detail_base_name.alias("base_name"), F.lit(1).alias("n_exported")
        ),
    ]
    combined = offsets.drop("readable")
    for metric_df in metric_dfs:
        combined = combined.unionByName(metric_df, allowMissingColumns=True)
    count_cols = ("n_sources", "last_row", "n_done", "n_remaining", "n_exported")
    return (
        combined.groupBy("base_name")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
        .withColumn("shortfall", F.col("n_done") - F.col("n_exported"))
    )


def _join_log_offsets(links: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join valid link rows to their log offsets and flag completed rows with ``is_logged``."""
    valid_rows = links.filter(is_valid_link(F.col("link")))
    rows = valid_rows.withColumn("base_name", base_name("source_file"))
    is_logged = F.col("row_no") <= F.coalesce("last_row", F.lit(0))
    return skew_join(rows, offsets, ["base_name"], "left").withColumn(
        "is_logged", is_logged
    )
