"""Random adversarial feeds that violate every assumption the loader does not guarantee.

Values are drawn from small pools, so ties, collisions and edge cases are common: accounts change
owners, IDs are reused across accounts and securities, and one sync has several start times.
All data, including the corrupted payloads, is synthetic.
"""

import random
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotbook.domain.families import FAMILIES, FIXED_INCOME
from lotbook.sources.feeds import POSITIONS, TRANSACTIONS
from tests.made_up import AUTO_GENERATED, FeedBuilder, make_timestamp, write_rows

SYNC_DAYS = (2, 11, 11, 19, 25, 32, 38, 44, 51, 53)
ACCOUNTS = ("0a", "7b", "c3", "d4")

# Rows that match on these columns are guaranteed to be exact duplicates.
DUPLICATE_KEYS = {
    POSITIONS: (
        "snapshot_id",
        "investment_id",
        "investment_type",
        "payload_kind",
        "ingested_at",
    ),
    TRANSACTIONS: (
        "snapshot_id",
        "investment_id",
        "investment_type",
        "payload_source",
        "transaction_json",
    ),
}


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.feeds = FeedBuilder(data_dir=None)

    def mostly(self, default, *alternatives, rate=0.08):
        return (
            self.random.choice(alternatives) if self.random.random() < rate else default
        )

    def any_of(self, *values):
        return self.random.choice(values)

    def common(self, account, sync_index, family):
        day = SYNC_DAYS[sync_index]
        return {
            "family": family,
            "text": self.mostly(
                AUTO_GENERATED,
                None,
                "",
                "<html>",
                '{"data":{"tick',
                "[]",
                "{}",
                rate=0.03,
            ),
            "institution_id": self.mostly(
                f"I{ACCOUNTS.index(account) % 2}", "I9", rate=0.02
            ),
            "institution_name": self.mostly(
                "Banco Um", "banco um", "Banco Um ", "Ação"
            ),
            "party_id": self.mostly(
                f"P{ACCOUNTS.index(account) // 2}", "P0", "../P 7", rate=0.05
            ),
            "account_id": self.mostly(account, *ACCOUNTS, rate=0.03),
            "connection_id": self.mostly(f"C{account}", "C-unknown", rate=0.02),
            "snapshot_id": self.mostly(
                f"S{9 - sync_index}{account}", f"S{sync_index}", rate=0.02
            ),
            "snapshot_created_at": self.mostly(
                make_timestamp(day, 23.5),
                make_timestamp(day, 23.9),
                make_timestamp(day, 24),
                "2025-09-31 00:00:00",
                rate=0.04,
            ),
            "investment_type": self.mostly(family.upper(), family, "OTHER", rate=0.01),
            "ingested_at": self.mostly(
                make_timestamp(day, self.any_of(23, 24, 24, 25, 31, 31.5, 24 * 9)),
                make_timestamp(day).replace(" ", "T"),
                "",
                rate=0.02,
            ),
        }

    def tax_id(self, security):
        digits = f"0{security}222333000144"
        malformed = (f"{digits}.00", f"{digits}.", digits[1:], "", None, f"{digits}\n")
        return self.mostly(digits, *malformed)

    def detail(self, security):
        isin = f"ZZ00000000A{security}"
        return {
            "isin_code": self.mostly(isin, f" {isin} ", "", "  ", None, isin.lower()),
            "issuer_cnpj": self.tax_id(security),
            "debtor_cnpj": self.tax_id(security),
            "fund_cnpj": self.tax_id(security),
            "debtor_name": self.any_of("Devedora S.A.", "Ômega", None),
            "fund_name": self.any_of('Fundo "Um", FIM', "NULL", "", None),
            "product_name": self.mostly(
                ("Título SELIC", "Título Renda+")[security],
                " Título SELIC ",
                "prefixado",
                "",
                None,
            ),
            "ticker": self.mostly(
                f"AAA{security}", f"AAA{security} ", "", None, "\tAAA0"
            ),
            "product_type": self.any_of("CDB", "CRA", None),
            "indexer": self.any_of("CDI", "IPCA", "IPC-A", "SELIC", "cdi", None),
            "pre_fixed_rate": self.any_of("0.1234565", "1000000", 0, None),
            "post_fixed_indexer_percentage": self.any_of("1.02", "-0.000016", 1, None),
            "issue_unit_price": self.mostly("1000.00", "0.0000001", "N/D", 0),
            "issue_date": self.mostly("2024-01-02", "2031-01-01", "02/01/2024", None),
            "due_date": self.mostly(
                "2025-09-25", "2025-02-30", "2025-9-25", "0001-01-01"
            ),
            "purchase_date": self.any_of(
                "2024-03-04",
                "2023-01-01",
                "2026-01-01",
                "0001-01-01",
                "1970-01-01",
                None,
            ),
            "tax_exempt": self.mostly("SIM", "sim", "", None),
        }

    def balances(self, family, day, quantity):
        quantity = self.mostly(
            quantity, "10.001", "10.0009", "0", "3", "-1", None, rate=0.12
        )
        price = self.mostly("2", "0", "2.5", "0.3333333333", "-1", None, rate=0.15)
        value = Decimal(quantity or 10) * Decimal(price or 2)
        perturbed = (
            value + Decimal(delta)
            for delta in ("0.02", "0.0201", "0.004", "0.1", "-0.11")
        )
        gross = self.mostly(value, 0, 0, 0, 0, 0, None, -5, *perturbed, rate=0.35)
        valuation_date = self.mostly(
            make_timestamp(day)[:10], make_timestamp(day - 20)[:10], "", None
        )
        date_field = {"reference_date": valuation_date}
        if family in FIXED_INCOME:
            date_field = {
                "reference_datetime": self.mostly(
                    f"{valuation_date}T23:59:59Z", valuation_date
                )
            }
        return {
            **date_field,
            "quantity": quantity,
            "price": price,
            "price_factor": self.mostly("1.00", "1000", 0, None, -1),
            "gross_amount": gross,
            "gross_amount_currency": self.mostly("BRL", "USD", "", None),
            "net_amount": (gross or 0)
            + Decimal(self.any_of("-1", "0.01", "0.0101", "-1.02")),
            "income_tax_amount": self.any_of(1, 0, None),
            "financial_transaction_tax_amount": self.any_of(0, "88.90", "12,50"),
            "purchase_unit_price": self.mostly("1.5", "3", None),
        }

    def movement(self, investment_id, index):
        dates = ("2025-01-10", "2025-01-10", "2025-09-11", "2025-09-20", "2025-10-14")
        return {
            "transaction_id": self.mostly(
                f"T{investment_id}-{index}", "T-shared", "", None
            ),
            "movement_type": self.mostly(
                "SAIDA" if index % 2 else "ENTRADA", "entrada", None
            ),
            "transaction_type": self.mostly(
                "COMPRA", "RESGATE", "DIVIDENDOS", "NOVO", None
            ),
            "transaction_type_additional_info": self.mostly(
                None, 'a, "b"\r\nc 😀 ', "", rate=0.04
            ),
            "transaction_date": self.mostly(
                dates[index], "1970-01-01", "0001-01-01", "1969-12-31", None, rate=0.15
            ),
            "quantity": self.mostly(
                ("10", "4", "4", "10.001", "1")[index], "10.0011", -2, None
            ),
            "gross_amount": self.mostly("20", "20.00", "20.005", -20, None),
            "gross_amount_currency": self.mostly("BRL", None, rate=0.03),
            "transaction_amount": self.mostly(20, -1),
            "payload_source": self.any_of("transactions", "transactions-current"),
        }

    def investment(self, account, family, investment_id):
        security = self.any_of(0, 1)
        quantity = self.mostly("10", "20", rate=0.2)
        start_sync, end_sync = self.any_of((0, 10), (0, 10), (0, 4), (3, 10), (5, 8))
        num_movements = self.any_of(0, 1, 2, 3, 5)
        for sync_index in range(start_sync, end_sync):
            for _ in range(self.mostly(1, 0, 2, rate=0.12)):
                detail = self.detail(self.mostly(security, 1 - security, rate=0.02))
                self.feeds.detail(
                    investment_id, **self.common(account, sync_index, family), **detail
                )
            for _ in range(self.mostly(1, 0, 2, rate=0.12)):
                values = self.balances(family, SYNC_DAYS[sync_index], quantity)
                self.feeds.balances(
                    investment_id, **self.common(account, sync_index, family), **values
                )
            for index in range(num_movements):
                if self.random.random() < 0.35:
                    envelope = self.common(account, sync_index, family)
                    self.feeds.transaction(
                        investment_id, **envelope, **self.movement(investment_id, index)
                    )

    def rows(self):
        for account in ACCOUNTS:
            for family in FAMILIES:
                for index in range(self.any_of(2, 4, 5)):
                    unique_id = f"{account}-{family[:3]}-{index}{index}"
                    self.investment(account, family, self.mostly(unique_id, "wanderer"))
        result = {}
        for feed, rows in self.feeds.rows.items():
            output_rows = list(
                {
                    tuple(row[c] for c in DUPLICATE_KEYS[feed]): row for row in rows
                }.values()
            )
            output_rows += self.random.sample(output_rows, len(output_rows) // 30)
            self.random.shuffle(output_rows)
            result[feed] = output_rows
        return result


def generate_adversarial_rows(seed):
    """Generate the raw rows for each feed, in random order."""
    return _Generator(seed).rows()


def _write_side_tables(data_dir):
    def get_sync_time(day):
        return datetime.fromisoformat(make_timestamp(day, 23.5)).replace(tzinfo=UTC)

    all_scopes = [family.upper() for family in FAMILIES]
    tables = {
        "consents": {
            "connection_id": ["C0a", "C7b", "Cc3", "Cd4", "C-idle"],
            "party_id": ["P0", "P0", "P1", "P1", "P5"],
            "institution_id": ["I0", "I1", "I0", "I1", "I0"],
            "scopes": [all_scopes, ["FUNDS", None], all_scopes, None, []],
            "granted_at": [
                get_sync_time(11),
                get_sync_time(0),
                get_sync_time(0),
                get_sync_time(0),
                get_sync_time(0),
            ],
            "expires_at": [get_sync_time(44), None, None, None, None],
            "revoked_at": [
                None,
                get_sync_time(51),
                get_sync_time(32),
                get_sync_time(19),
                None,
            ],
        },
        "party_requests": {
            "request_id": [1, 2, 3, 4, 5, 6, 7, 8],
            "party_id": ["P0", "P0", "../P 7", "P-unknown", None, None, "../P 7", "P0"],
            "request_kind": [*["export"] * 5, "erase", "erase", "ERASE"],
            "requested_at": [get_sync_time(1)] * 8,
        },
        "movement_categories": {
            "transaction_type": ["COMPRA", "RESGATE", "DIVIDENDOS"],
            "category": ["buy", "sell", "income"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), Path(data_dir, f"{name}.parquet"))


def write_adversarial_data(data_dir, seed):
    """Write the adversarial feeds and their supporting tables to ``data_dir``."""
    for feed, rows in generate_adversarial_rows(seed).items():
        write_rows(data_dir, feed, rows[::2], "even")
        write_rows(data_dir, feed, rows[1::2], "odd")
    _write_side_tables(data_dir)
    return str(data_dir)


def write_empty_feeds(data_dir):
    """Write empty feeds and their supporting tables to ``data_dir``."""
    for feed in DUPLICATE_KEYS:
        write_rows(data_dir, feed, [])
    _write_side_tables(data_dir)
    return str(data_dir)
