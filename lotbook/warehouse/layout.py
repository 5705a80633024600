"""Warehouse storage layout. Each layer has its own folder, so access can be granted per layer."""

import random
import re
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotbook.domain.published import (
    DIM_HOLDING,
    FCT_HOLDINGS,
    FCT_MOVEMENTS,
    PUBLISHED,
    TableContract,
)
from lotbook.session import FEED_TUNING, configure
from lotbook.sources.feeds import Feeds
from lotbook.sources.files import Folder
from lotbook.sources.scratch import create_scratch_folder, scratch_scope
from lotbook.sources.tables import ConcurrentCommit, Layout, Table

ERASED_CUSTOMERS = "erased_customers"
RAW_TABLES = ("raw_positions", "raw_transactions")
STAGED_TABLES = ("staged_details", "staged_balances", "staged_transactions")
NEWEST_LOT_SIDES = "newest_lot_sides"
NEWEST_DELIVERIES = "newest_deliveries"
SECURITY_ATTRIBUTES = "security_attributes"
LOTS = "canonical_lots"
TRANSACTIONS = "canonical_transactions"
HOLDINGS = FCT_HOLDINGS.name
MOVEMENTS = FCT_MOVEMENTS.name
DIMENSION = DIM_HOLDING.name
WEALTH_PAGE = "wealth_page"
ENVELOPE_GATE = "envelope_gate"
CANONICAL_GATE = "canonical_gate"
OUTPUT_GATE = "output_contract_gate"
GATES = (ENVELOPE_GATE, CANONICAL_GATE, OUTPUT_GATE)
DEFECT_LEDGER = "defect_ledger"
REDELIVERY_LEDGER = "lot_redelivery_ledger"
RUN_FINDINGS = "run_findings"
LEDGERS = (DEFECT_LEDGER, REDELIVERY_LEDGER, RUN_FINDINGS)
RUN_GATES = "run_gates"
DEFECT_COUNTS = "defect_counts"
FEED_STALLS = "feed_stalls"

# Dependency order: a table with a customer column is built only from tables listed before it.
LAYERS = {
    "consent": (ERASED_CUSTOMERS,),
    "raw": RAW_TABLES,
    "staging": STAGED_TABLES,
    "state": (NEWEST_LOT_SIDES, NEWEST_DELIVERIES, SECURITY_ATTRIBUTES),
    "canonical": (LOTS, TRANSACTIONS),
    "consumption": (MOVEMENTS, HOLDINGS, DIMENSION, WEALTH_PAGE),
    "audit": (*GATES, *LEDGERS, RUN_GATES, DEFECT_COUNTS, FEED_STALLS),
}

_LAYOUTS = {
    # Partitioned so that one family's staged records, or one check's failures, can be read alone.
    **dict.fromkeys(STAGED_TABLES, Layout(partition_by=["product_family"])),
    DEFECT_LEDGER: Layout(partition_by=["check_name"]),
    # Sorted by account because a refresh reads the canonical rows of the affected accounts.
    LOTS: Layout(sorted_by=["account_id", "investment_id", "snapshot_id"]),
    TRANSACTIONS: Layout(sorted_by=["account_id", "investment_id", "transaction_id"]),
    # A stream looks up the latest stored records ingested around the same time as its micro-batch.
    **dict.fromkeys(
        (NEWEST_LOT_SIDES, NEWEST_DELIVERIES), Layout(sorted_by=["ingested_at"])
    ),
}

# Retry limits for commit conflicts: total attempts per job and the maximum backoff between them.
MAX_ATTEMPTS = 5
MAX_WAIT_SECONDS = 600

_LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}


def _strip_version_suffix(name: str) -> str:
    return re.sub(r"_v[0-9]+$", "", name)


def _published_layout(declared: TableContract) -> Layout:
    # Sort by the unique key last, so even a single sync of one customer can span several files.
    return Layout(
        clustered_by=declared.clustered_by,
        sorted_by=declared.unique,
        description=declared.description,
        meanings=declared.meanings,
    )


class Warehouse:
    """The tables under one root folder. Published tables enforce their declared schema.

    If ``consents`` (a function returning the current consents) is set, only rows covered by a
    consent are ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        declarations: Sequence[TableContract] = PUBLISHED,
        consents: Callable[[], DataFrame] | None = None,
    ):
        self.spark = configure(spark, FEED_TUNING)
        self.root = root
        self.declarations = {contract.name: contract for contract in declarations}
        self.consents = consents
        self._tables = {ERASED_CUSTOMERS: Table(spark, self._path_of(ERASED_CUSTOMERS))}
        self._in_job = False

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new scratch folder."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def _path_of(self, name: str) -> str:
        return f"{self.root}/{_LAYER_OF[_strip_version_suffix(name)]}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to a table, which may not exist yet. ``NAME_v2`` is next to ``NAME``."""
        if name not in self._tables:
            contract = self.declarations.get(name)
            table = Table(
                self.spark,
                self._path_of(name),
                contract and contract.columns,
                (
                    _published_layout(contract)
                    if contract
                    else _LAYOUTS.get(name, Layout())
                ),
                # Data read before an erasure must not be committed after it.
                before_commit=partial(self.require_current, ERASED_CUSTOMERS),
            )
            if (
                self._tables.setdefault(name, table) is table
                and self._in_job
                and table.exists
            ):
                raise ConcurrentCommit(f"{name} was created by another job")
        return self._tables[name]

    def table_of(self, declaration: TableContract) -> Table:
        """Return the published table for the contract's schema version."""
        if (
            declaration.schema_version
            == self.declarations[declaration.name].schema_version
        ):
            return self.table(declaration.name)
        table = self.table(f"{declaration.name}_v{declaration.schema_version}")
        table.declared, table.layout = declaration.columns, _published_layout(
            declaration
        )
        return table

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(name).read()

    def raw_feeds(self) -> Feeds:
        """Return the loaded raw tables as input feeds for a build."""
        return Feeds(*map(self.read, RAW_TABLES), reread=self.raw_feeds)

    def written_tables(self) -> list[str]:
        """Return the names of tables that have any files, committed or not, in layer order."""
        folder_names = Folder(self.spark, self.root).names(f"{{{','.join(LAYERS)}}}/*")
        return [
            name
            for base_name in _LAYER_OF
            for name in folder_names
            if _strip_version_suffix(name) == base_name
        ]

    def stored_tables(self) -> list[str]:
        """Return the names of the committed, readable tables."""
        return [name for name in self.written_tables() if self.table(name).exists]

    def versions(self, *names: str) -> dict[str, int]:
        """Return the tables' current versions, to record in a derived table's metadata."""
        return {name: self.table(name).version for name in names}

    def require_current(self, *names: str) -> None:
        """Raise ``ConcurrentCommit`` if another job has changed one of the tables."""
        for name in names:
            if not self.table(name).is_current():
                raise ConcurrentCommit(f"{name} was changed by another job")

    def _attempt[Result](self, job: Callable[[], Result]) -> Result:
        # Reload every table before reading any, downstream tables first. If this job misses
        # another job's newer input, it also misses that job's output, so its own commit fails.
        for name in reversed(self.written_tables()):
            self.table(name).reload()
        self._in_job = True
        try:
            with scratch_scope(self.spark):
                return job()
        finally:
            self._in_job = False

    def run_job[Result](self, job: Callable[[], Result]) -> Result:
        """Run an idempotent job against the committed state, retrying on commit conflicts.

        Two concurrent jobs can each commit one table and conflict on another. Retries therefore
        use exponential backoff with jitter, scaled by the duration of the failed attempt.
        """
        for attempt in range(1, MAX_ATTEMPTS):
            start_time = time.monotonic()
            try:
                return self._attempt(job)
            except ConcurrentCommit:
                elapsed_seconds = time.monotonic() - start_time
            time.sleep(
                random.uniform(0, min(2**attempt * elapsed_seconds, MAX_WAIT_SECONDS))
            )
        return self._attempt(job)

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_progress/{stream_name}"

    def register_views(self) -> None:
        """Register every stored table as a temporary view of the same name for ``spark.sql``."""
        for name in self.stored_tables():
            self.read(name).createOrReplaceTempView(name)
