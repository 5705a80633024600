"""SQL expressions for applying movements to a ledger and comparing values across syncs."""

from lotbook.functions.amounts import QUANTITY_TOLERANCE, cast_for_addition
from lotbook.functions.repairs import EPOCH_DATE

# The two movement directions, as SQL literals.
INFLOW = "'ENTRADA'"
OUTFLOW = "'SAIDA'"

_MAX_DATE = "DATE '9999-12-31'"


def signed_quantity(movement_type: str, quantity: str) -> str:
    """Return the quantity for an inflow and its negation otherwise; a null quantity is zero."""
    return f"coalesce(IF({movement_type} = {INFLOW}, {quantity}, -{quantity}), 0)"


def best_case_date(movement_type: str, movement_date: str) -> str:
    """Return the movement date, filling nulls so outflows sort last and other movements first.

    A ledger that goes negative even in this order must be missing an inflow.
    """
    return f"coalesce({movement_date}, IF({movement_type} = {OUTFLOW}, {_MAX_DATE}, {EPOCH_DATE}))"


def is_overdrawn(running_total: str) -> str:
    """Check whether a running quantity is negative beyond the rounding tolerance."""
    return f"{running_total} < -{QUANTITY_TOLERANCE}"


def quantities_differ(left: str, right: str) -> str:
    """Check whether two quantities differ by at least the rounding tolerance."""
    return f"abs({cast_for_addition(left)} - {cast_for_addition(right)}) >= {QUANTITY_TOLERANCE}"


def is_zero_transient(gross: str, quantity: str) -> str:
    """Check whether gross is zero between two positive values while the quantity is unchanged.

    Requires the ``prev`` and ``next`` structs added by ``with_lag_and_lead``.
    """
    return (
        f"{gross} = 0 AND prev.{gross} > 0 AND next.{gross} > 0 "
        f"AND prev.{quantity} = {quantity} AND next.{quantity} = {quantity}"
    )
