"""Read the input tables with explicit schemas from a directory of ``NAME.parquet`` entries."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.session import FEED_TUNING, configure
from lotbook.sources.files import Folder

POSITIONS = "positions"
TRANSACTIONS = "transactions"
FEED_NAMES = (POSITIONS, TRANSACTIONS)

# Maximum files per micro-batch, so a failure during a backlog only reprocesses one batch.
FILES_PER_BATCH = 1000

RAW_ENVELOPE_COLUMNS = (
    "institution_id",
    "institution_name",
    "party_id",
    "account_id",
    "connection_id",
    "snapshot_id",
    "snapshot_created_at",
    "investment_id",
    "investment_type",
    "s3_uri",
    "ingested_at",
)

# All feed columns are strings, so malformed provider data cannot fail a load.
FEED_COLUMNS = {
    POSITIONS: (*RAW_ENVELOPE_COLUMNS, "payload_kind", "payload_json"),
    TRANSACTIONS: (
        *RAW_ENVELOPE_COLUMNS,
        "payload_source",
        "page",
        "query_window",
        "transaction_json",
    ),
}

SCHEMAS = {
    **{
        f"raw_{feed}": ", ".join(f"{column} STRING" for column in columns)
        for feed, columns in FEED_COLUMNS.items()
    },
    "consents": (
        "connection_id STRING, party_id STRING, institution_id STRING, scopes ARRAY<STRING>, "
        "granted_at TIMESTAMP, expires_at TIMESTAMP, revoked_at TIMESTAMP"
    ),
    "party_requests": (
        "request_id BIGINT, party_id STRING, request_kind STRING, requested_at TIMESTAMP"
    ),
    "movement_categories": "transaction_type STRING, category STRING",
}


@dataclass(frozen=True)
class Feeds:
    """The raw position and transaction feeds, as batch or streaming DataFrames."""

    positions: DataFrame
    transactions: DataFrame
    # Refreshes the input, because a DataFrame's file listing is fixed when it is created.
    reread: Callable[[], "Feeds"] | None = None

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.positions, self.transactions))

    def current(self) -> "Feeds":
        """Return the feeds, refreshed to include newly arrived files if ``reread`` is set."""
        return self.reread() if self.reread else self

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Feeds":
        """Apply the same transformation to both feeds."""
        reread = self.reread and (lambda: self.current().each(transform))
        return Feeds(transform(self.positions), transform(self.transactions), reread)

    def combined(self) -> DataFrame:
        """Union both feeds, tagging rows with ``feed`` and filling missing columns with null."""
        return self.positions.withColumn("feed", F.lit(POSITIONS)).unionByName(
            self.transactions.withColumn("feed", F.lit(TRANSACTIONS)),
            allowMissingColumns=True,
        )

    @classmethod
    def from_combined(cls, df: DataFrame) -> "Feeds":
        """Split the output of ``combined`` back into separate feeds."""
        return cls(
            *(
                df.filter(F.col("feed") == feed).select(*FEED_COLUMNS[feed])
                for feed in FEED_NAMES
            )
        )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a Parquet file or directory."""
    reader = configure(spark, FEED_TUNING).read.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw position feed: one row per delivered ``detail`` or ``balances`` payload."""
    return read_input(spark, data_dir, "raw_positions")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction feed: one row per delivered transaction."""
    return read_input(spark, data_dir, "raw_transactions")


def has_feeds(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains both raw feeds, not just the auxiliary tables."""
    return all(
        Folder(spark, data_dir).names(f"raw_{feed}.parquet") for feed in FEED_NAMES
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read both raw feeds as batch DataFrames."""
    return Feeds(
        read_positions(spark, data_dir),
        read_transactions(spark, data_dir),
        reread=lambda: read_feeds(spark, data_dir),
    )


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read one raw feed as a file stream."""
    reader = configure(spark).readStream.schema(SCHEMAS[f"raw_{feed}"])
    entry = f"raw_{feed}.parquet"
    # A stream cannot read a single file by path, so match it with a glob. Pass a directory as is,
    # because Spark only uses a landing directory's log of committed files for non-glob paths.
    pattern = f"{{{entry}}}" if Folder(spark, data_dir).is_file(entry) else entry
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{pattern}"
    )


def stream_feeds(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> Feeds:
    """Read both raw feeds as streaming DataFrames."""
    return Feeds(
        *(stream_feed(spark, data_dir, feed, files_per_batch) for feed in FEED_NAMES)
    )
