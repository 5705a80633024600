"""Tests for holding valuation, quality flags, quantity resolution and the security dimension."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from lotbook.domain.families import CREDIT, TREASURE
from lotbook.functions.amounts import multiply_as_measure, weighted_average_price
from lotbook.operators.groups import constant_rows, aggregate_by
from lotbook.plans import queries
from lotbook.wealth.queries import wealth_holdings
from tests.comparing import collect_by_key
from tests.made_up import make_timestamp


def test_unit_price_is_quantity_weighted_when_possible(spark, made_up):
    holdings = {
        "weighted": ([(1, 10), (2, 20)], 16.6666666667),
        "one unpriced": ([(1, 10), (3, None)], 2.5),
        "nets to nothing": ([(1, 10), (-1, 20)], 15),
        "no quantity": ([(None, 10)], 10),
        "tiny quantity": ([("0.0000000003", "7.1234567891")], 7.1234567891),
        "no price": ([(1, None)], None),
        "absurd quantity": ([(10**15 - 1, 5000), (1, 5000)], 5000),
    }
    for ticker, (lots, _) in holdings.items():
        for quantity, price in lots:
            made_up.equity(f"{ticker} {quantity}", ticker, quantity, None, price=price)
    made_up.balances("per thousand", quantity=5, price="227.92", price_factor=1000)
    made_up.balances("per none", quantity=5, price=1, price_factor=0)

    valuation_df = queries.holding_valuation(spark, made_up.deliver())

    assert collect_by_key("holding_key", valuation_df, "unit_price") == {
        **{ticker: price for ticker, (_, price) in holdings.items()},
        "per thousand": 0.22792,
        "per none": None,
    }


def test_quality_flags_are_derived_from_adjacent_syncs_and_ledger(spark, made_up):
    timelines = {
        "steady": [[("a", 10, 100)], [("a", 10, 110)]],
        "flap": [[("a", 10, 100)], [("a", 10, 0)], [("a", 10, 100)]],
        "long zero": [
            [("a", 10, 100)],
            [("a", 10, 0)],
            [("a", 10, 0)],
            [("a", 10, 100)],
        ],
        "sold out": [[("a", 10, 100)], [("a", 0, 0)], [("a", 10, 100)]],
        "replaced": [[("a", 10, 100)], [("b", 10, 100)]],
        "joined": [[("a", 10, 100)], [("a", 10, 100), ("b", 0, 0)], [("a", 10, 100)]],
        "just stale": [[("a", "10.001", 100)], [("a", "10.0009", 100)]],
        "all but stale": [[("a", "10.0009999999", 100)]],
    }
    for ticker, syncs in timelines.items():
        made_up.trade(f"{ticker} a", ticker, 10)
        for sync, lots in enumerate(syncs, start=1):
            for name, quantity, gross in lots:
                made_up.equity(f"{ticker} {name}", ticker, quantity, gross, sync)
    made_up.equity("x", "no ledger", 10, 100)

    flags_df = queries.holding_quality_flags(spark, made_up.deliver())

    flagged_df = flags_df.filter("size(data_quality_flags) > 0")
    assert collect_by_key(
        "holding_key snapshot_id", flagged_df, "data_quality_flags"
    ) == {
        ("flap", "S2"): ["gross:zero_transient"],
        ("sold out", "S2"): ["quantity_reported:stale"],
        ("replaced", "S2"): ["investment_id:replaced"],
        ("joined", "S2"): ["investment_id:multiple", "lot:zero_kept"],
        ("just stale", "S1"): ["quantity_reported:stale"],
        ("no ledger", "S1"): ["movements:incomplete"],
    }


def test_bond_with_value_after_due_date_is_flagged_as_matured(spark, made_up):
    bonds = {
        "overdue": ("2025-08-31", 100),
        "due today": ("2025-09-01", 100),
        "undated": (None, 100),
        "settled": ("2025-08-31", 0),
    }
    for name, (due_date, gross) in bonds.items():
        made_up.detail(name, 1, TREASURE, product_name=name, due_date=due_date)
        made_up.balances(
            name,
            1,
            TREASURE,
            gross_amount=gross,
            reference_datetime="2025-09-01T00:00:00Z",
        )

    flags_df = queries.holding_quality_flags(spark, made_up.deliver())

    matured_df = flags_df.filter(
        "array_contains(data_quality_flags, 'holding:matured')"
    )
    assert [row.holding_key for row in matured_df.collect()] == ["overdue"]


def test_published_quantity_uses_most_reliable_source(spark, made_up):
    made_up.equity("a", "ledger", 10, 20, price=2)
    made_up.trade("a", "t1", 4)
    made_up.equity("b", "no ledger", 10, 20, price=2)
    made_up.equity("c", "broken ledger", 10, 20, price=2)
    made_up.trade("c", "t2", -7)
    made_up.equity("d", "filler quantity", 9900, 15, price=2)
    made_up.equity("e", "zero price", 10, 15, price=0)
    made_up.equity("f", "no price", 10, 15)

    holdings_df = queries.fct_holdings(spark, made_up.deliver())

    assert collect_by_key(
        "holding_key", holdings_df, "quantity", "gross_amount", "quantity_derived"
    ) == {
        "ledger": (4, 8, 4),
        "no ledger": (10, 20, None),
        "broken ledger": (10, 20, -7),
        "filler quantity": (7.5, 15, None),
        "zero price": (10, 0, None),
        "no price": (10, None, None),
    }


def test_large_holding_is_valued_to_nearest_cent(spark, made_up):
    made_up.equity("a", "AAA3", 1_000_000_001, None, price="1.005")

    (holding,) = wealth_holdings(spark, made_up.deliver()).collect()

    assert holding.gross_amount == 1005000001.01


def test_products_and_weighted_prices_are_exact_at_every_magnitude(spark):
    rng, quantum = random.Random(1), Decimal("1e-10")

    def random_decimal(integer_digits, scale):
        return Decimal(
            rng.randrange(1, 10 ** rng.randint(1, integer_digits + scale))
        ).scaleb(-scale)

    lots = [
        (n // 3, random_decimal(15, 10) * (-1) ** (n // 3), random_decimal(11, 13))
        for n in range(900)
    ]
    lots += [(-1, Decimal("0.5"), quantum), (-2, Decimal("-0.5"), quantum)]
    lots += [(-3, Decimal("0.4999999999"), quantum)]
    schema = {
        "holding": "INT",
        "quantity": "DECIMAL(25, 10)",
        "price": "DECIMAL(38, 13)",
    }
    lots_df = constant_rows(
        spark, ((n, f"{q:f}", f"{p:f}") for n, q, p in lots), **schema
    )

    products = lots_df.selectExpr(multiply_as_measure("quantity", "price")).collect()
    prices_df = aggregate_by(
        lots_df, ["holding"], price=weighted_average_price("quantity", "price")
    )

    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        assert [value for (value,) in products] == [
            (q * p).quantize(quantum) for _, q, p in lots
        ]
        for holding, price in prices_df.collect():
            holding_lots = [(q, p) for n, q, p in lots if n == holding]
            assert price == (
                sum(q * p for q, p in holding_lots) / sum(q for q, _ in holding_lots)
            ).quantize(quantum)


def test_dim_holding_uses_latest_non_null_value_per_attribute(spark, made_up):
    key_fields = {"isin_code": "ZZ1", "debtor_cnpj": "0" * 14, "due_date": "2030-01-01"}
    made_up.detail("a", 1, CREDIT, **key_fields, debtor_name="Antiga", indexer="TR")
    made_up.detail("a", 2, CREDIT, **key_fields, indexer="CDI", product_type="CRI")
    made_up.detail(
        "b",
        3,
        CREDIT,
        **key_fields,
        indexer="DI",
        snapshot_created_at=make_timestamp(2),
    )

    (security,) = queries.dim_holding(spark, made_up.deliver()).collect()

    assert security.debtor_name == "Antiga"
    assert (security.indexer, security.holding_name) == ("DI", "CRI")
