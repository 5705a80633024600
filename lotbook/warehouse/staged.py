"""Parse both feeds once so that table builds and data quality checks share the same rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lotbook.domain.fields import BALANCES, DETAIL, FIELDS, TRANSACTION
from lotbook.plans import lots, staging, transactions
from lotbook.plans.admission import classify_lots_from_sides
from lotbook.quality import defects
from lotbook.session import run_concurrently
from lotbook.sources.feeds import Feeds
from lotbook.sources.scratch import ZSTD_OPTIONS, materialize


class Staged(NamedTuple):
    """Parsed, typed rows of every known family and kind, even those with invalid timestamps."""

    positions: DataFrame
    deliveries: DataFrame

    @classmethod
    def of(cls, feeds: Feeds) -> "Staged":
        """Materialize the fields needed by the tables or checks, scanning each feed once."""

        def get_columns_to_parse(kind: str, *columns: str) -> list[str]:
            return list(
                dict.fromkeys(
                    [*columns, *defects.get_required_columns(defects.RULES, kind)]
                )
            )

        positions = staging.parse_position_records(
            defects.with_payload_digest(staging.position_envelopes(feeds.positions)),
            get_columns_to_parse(DETAIL, *lots.DETAIL_COLUMNS),
            get_columns_to_parse(BALANCES, *lots.BALANCE_COLUMNS),
        )
        deliveries = staging.parse_delivery_records(
            staging.transaction_envelopes(feeds.transactions),
            get_columns_to_parse(
                TRANSACTION, "transaction_id", *transactions.TYPED_COLUMNS
            ),
        )
        return cls(
            *run_concurrently(
                positions.sparkSession,
                lambda: materialize(positions, "positions", **ZSTD_OPTIONS),
                lambda: materialize(deliveries, "deliveries", **ZSTD_OPTIONS),
            )
        )

    def records(self) -> "Staged":
        """Return only the rows in which both envelope timestamps are valid."""
        return Staged(*map(staging.with_both_times, self))

    def lot_sides(self) -> DataFrame:
        """Return the detail or balance fields that each position record contributes to its lot."""
        return lots.build_lot_sides(self.records().positions)

    def identified_deliveries(self) -> DataFrame:
        """Return the records that have a ``transaction_id``, dropping all other typed fields."""
        other_columns = (
            field.name
            for field in FIELDS[TRANSACTION]
            if field.name != "transaction_id"
        )
        deliveries_with_id = self.records().deliveries.filter(
            "transaction_id IS NOT NULL"
        )
        return deliveries_with_id.drop("record_kind", *other_columns)

    def judged_lots(self) -> DataFrame:
        """Classify the lots to produce the rows of ``canonical_lots``."""
        return classify_lots_from_sides(self.lot_sides())

    def latest_transactions(self) -> DataFrame:
        """Deduplicate the deliveries to produce the rows of ``canonical_transactions``."""
        deliveries_with_id = self.records().deliveries.filter(
            "transaction_id IS NOT NULL"
        )
        return transactions.to_canonical(
            transactions.latest_deliveries(deliveries_with_id)
        )
