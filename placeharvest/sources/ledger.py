"""Ledger storage. A row's record and completion status share an entry, so they commit atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeharvest.operators.ledger import HISTORY_TOTALS, compact_entries
from placeharvest.schemas import ROW_KEY, RUN_LEDGER_SCHEMA
from placeharvest.sources import filesystem
from placeharvest.sources.store import Table
from placeharvest.sources.text_files import LINES_PER_PIECE

# Keep the rows of each detail file piece in one block, while a large source spans many blocks.
ROW_BLOCK_KEYS = ("source_file", f"row_no div {LINES_PER_PIECE}")

# An entry keeps listed_at if its link row had one. Compaction populates the totals.
LEDGER_ENTRY_SCHEMA = ", ".join(
    [
        RUN_LEDGER_SCHEMA,
        "listed_at timestamp",
        *(f"{name} bigint" for name in HISTORY_TOTALS),
    ]
)


class Ledger(Table):
    """Table of ledger entries. ``vacated`` tracks, by version, the rows whose entries were moved."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LEDGER_ENTRY_SCHEMA, ROW_BLOCK_KEYS)
        self.vacated = Table(
            spark, self._at("_vacated"), "source_file string, row_no bigint"
        )
        self._own_run_note: str | None = None

    def start_from(self, entries: DataFrame) -> None:
        """Seed the ledger with entries from earlier runs, unless it already has a commit."""
        if not self.version():
            self.append(entries)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append externally created entries, ensuring that later runs get higher run IDs."""
        max_run_id = rows.agg(F.max("run_id")).first()[0]
        if max_run_id is not None and max_run_id >= self.next_run_id():
            self._note_run(max_run_id)
        return super().append(rows, version)

    def next_run_id(self) -> int:
        run_ids = self._noted_runs()
        if not run_ids and self.version():
            return (
                self.read().select(F.coalesce(F.max("run_id") + 1, F.lit(1))).first()[0]
            )
        return max(run_ids, default=0) + 1

    def begin_run(self) -> int:
        """Allocate and immediately persist the next run ID, so a run with no entries still counts."""
        run_id = self.next_run_id()
        self._note_run(run_id)
        return run_id

    def record(self, outcomes: DataFrame, run_id: int) -> DataFrame:
        """Commit row outcomes as entries of a run, and return the entries read back from storage."""
        audit_columns = {"run_id": F.lit(run_id), "logged_at": F.current_timestamp()}
        return super().append(outcomes.withColumns(audit_columns))

    def compact(self) -> DataFrame:
        """Compact to one entry per row. The old entries stay visible until the new ones commit."""
        return self.replace(compact_entries(self.read()))

    def renumber(self, entries: DataFrame, vacated_rows: DataFrame) -> None:
        """Replace all entries. Data derived from ``vacated_rows`` must be recomputed."""
        version = max(self.version(), self.vacated.version()) + 1
        self.vacated.append(vacated_rows, version)
        self.replace(entries, version)

    def changed_rows(self, after_version: int) -> DataFrame:
        """Return the keys of rows that may have gained or lost an entry since ``after_version``."""
        return (
            self.read(after_version)
            .select(*ROW_KEY)
            .union(self.vacated.read(after_version))
        )

    def _noted_runs(self) -> list[int]:
        names = (entry.name for entry in filesystem.list_folder(self._at("_runs")))
        return [int(name) for name in names if name.removeprefix("-").isdecimal()]

    def _note_run(self, run_id: int) -> None:
        previous_marker, self._own_run_note = self._own_run_note, self._at(
            "_runs", str(run_id)
        )
        filesystem.write_bytes(self._own_run_note, b"")
        if previous_marker:
            filesystem.remove_created_path(previous_marker)
