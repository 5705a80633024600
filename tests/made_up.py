"""Builders for small test feeds. All customers, institutions, tax ids and payloads are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotbook.domain.families import VARIABLE
from lotbook.domain.fields import BALANCES, DETAIL, TRANSACTION, get_fields
from lotbook.sources.feeds import FEED_COLUMNS, POSITIONS, TRANSACTIONS, read_feeds

AUTO_GENERATED = object()


def make_timestamp(day, hour=0.0):
    """Return an envelope timestamp, where day 1 is 2025-09-01 and days roll over past month end."""
    return str(datetime(2025, 8, 31) + timedelta(days=day, hours=hour))


def make_payload(kind, family, values):
    """Build a JSON payload with each column value at its source path for the given family."""
    body = {}
    for field in get_fields(kind, list(values)):
        if family in field.sources:
            *parents, leaf = field.sources[family].path.split(".")
            node = body
            for parent in parents:
                node = node.setdefault(parent, {})
            value = values[field.name]
            node[leaf] = (
                value if value is None or isinstance(value, int) else str(value)
            )
    return json.dumps(body if kind == TRANSACTION else {"data": body, "meta": {}})


def write_rows(data_dir, feed, rows, file_name="0"):
    """Write raw rows as one Parquet file in the feed's directory."""
    feed_dir = Path(data_dir, f"raw_{feed}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(column, pa.string()) for column in FEED_COLUMNS[feed]])
    pq.write_table(
        pa.Table.from_pylist(rows, schema), feed_dir / f"{file_name}.parquet"
    )


class FeedBuilder:
    """Buffers raw feed rows. Sync ``n`` is ``S<n>``, created on day ``n`` and ingested an hour later.

    Keyword arguments that match a feed column set envelope fields; all others set payload fields.
    """

    def __init__(self, data_dir, family=VARIABLE):
        self.data_dir = str(data_dir)
        self.family = family
        self.rows = {POSITIONS: [], TRANSACTIONS: []}
        self._files = 0

    def _add(self, feed, kind, investment_id, sync, family, text, values):
        family = family or self.family
        envelope = {
            name: values.pop(name) for name in FEED_COLUMNS[feed] if name in values
        }
        payload = make_payload(kind, family, values) if text is AUTO_GENERATED else text
        row = {
            "institution_id": "I1",
            "institution_name": "Banco Um",
            "party_id": "P1",
            "account_id": "A1",
            "connection_id": "C1",
            "snapshot_id": f"S{sync}",
            "snapshot_created_at": make_timestamp(sync),
            "investment_id": investment_id,
            "investment_type": family.upper(),
            "ingested_at": make_timestamp(sync, 1),
            "payload_kind": kind,
            "payload_source": "transactions",
            "payload_json": payload,
            "transaction_json": payload,
            **envelope,
        }
        self.rows[feed].append(
            {column: row.get(column) for column in FEED_COLUMNS[feed]}
        )

    def detail(self, investment_id, sync=1, family=None, text=AUTO_GENERATED, **values):
        self._add(POSITIONS, DETAIL, investment_id, sync, family, text, values)

    def balances(
        self, investment_id, sync=1, family=None, text=AUTO_GENERATED, **values
    ):
        self._add(POSITIONS, BALANCES, investment_id, sync, family, text, values)

    def transaction(
        self, investment_id, sync=1, family=None, text=AUTO_GENERATED, **values
    ):
        self._add(TRANSACTIONS, TRANSACTION, investment_id, sync, family, text, values)

    def equity(
        self, investment_id, ticker, quantity, gross, sync=1, price=None, **envelope
    ):
        """Add the detail and balances payloads for an equity lot that is valid on its own."""
        self.detail(
            investment_id, sync, ticker=ticker, isin_code="ZZ0000000001", **envelope
        )
        self.balances(
            investment_id,
            sync,
            reference_date=make_timestamp(sync)[:10],
            quantity=quantity,
            price=price,
            gross_amount=gross,
            gross_amount_currency="BRL",
            **envelope,
        )

    def trade(self, investment_id, transaction_id, change, day="2025-03-03", **values):
        """Add a buy of ``change`` units, or a sell if ``change`` is negative."""
        defaults = {
            "movement_type": "SAIDA" if str(change).startswith("-") else "ENTRADA",
            "quantity": None if change is None else str(change).lstrip("-"),
            "transaction_date": day,
        }
        self.transaction(
            investment_id, transaction_id=transaction_id, **{**defaults, **values}
        )

    def side_table(self, name, **columns):
        """Write a small auxiliary Parquet table to the data directory."""
        Path(self.data_dir).mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), Path(self.data_dir, f"{name}.parquet"))

    def deliver(self):
        """Flush the buffered rows to one new file per feed and return the data directory."""
        for feed, rows in self.rows.items():
            write_rows(self.data_dir, feed, rows, self._files)
            rows.clear()
        self._files += 1
        return self.data_dir

    def read(self, spark):
        """Flush the buffered rows, then read all feed data written so far."""
        return read_feeds(spark, self.deliver())
