"""Decimal arithmetic for quantities and money, and the tolerances used to validate amounts.

Spark reduces the scale of high-precision decimal results to as few as six places. Operands are
narrowed or split here to preserve the scale. Decimal sums do not depend on row order, so
results are deterministic across task retries and rebuilds.
"""

from functools import reduce

MEASURE_TYPE = "DECIMAL(38, 10)"

# Quantities that differ by less than this are treated as equal.
QUANTITY_TOLERANCE = "0.001"

# Two valuations of a holding match if they are within two cents or half a percent.
CENTS_TOLERANCE = "0.02"
RELATIVE_TOLERANCE = "0.005"

# Net may exceed gross by one cent due to rounding.
NET_TOLERANCE = "0.01"


def _split_decimal(value: str, places: int) -> tuple[str, str]:
    narrowed = f"try_cast({value} AS DECIMAL({22 + places}, {places}))"
    return (
        f"floor({narrowed})",
        f"CAST({narrowed} - floor({narrowed}) AS DECIMAL({places}, {places}))",
    )


def _partial_products(quantity: str, price: str) -> tuple[str, str, str]:
    """Return three exact terms, with scales 10, 13 and 23, that sum to the product."""
    quantity_int, quantity_frac = _split_decimal(quantity, 10)
    price_int, price_frac = _split_decimal(price, 13)
    int_product = (
        f"try_cast(try_multiply({quantity_int}, {price_int}) AS DECIMAL(27, 0))"
    )
    return (
        f"({int_product} + {quantity_frac} * {price_int})",
        f"({quantity_int} * {price_frac})",
        f"({quantity_frac} * {price_frac})",
    )


def _sum_rounded(places: int, *terms: str) -> str:
    """Round each term to ``places`` and sum them; null if the result exceeds 37 digits."""
    narrowed = [f"try_cast({term} AS DECIMAL(37, {places}))" for term in terms]
    return reduce(
        lambda a, b: f"try_cast({a} + {b} AS DECIMAL(37, {places}))", narrowed
    )


def multiply_exact(quantity: str, price: str, places: int = 20) -> str:
    """Multiply quantity by price, exact to ``places`` (13 or more); null beyond 37 digits."""
    return _sum_rounded(places, *_partial_products(quantity, price))


def multiply_as_measure(quantity: str, price: str) -> str:
    """Multiply quantity by price as a measure, rounding once, half away from zero."""
    high, mid, low = _partial_products(f"abs({quantity})", f"abs({price})")
    # Digits beyond the 13th decimal place cannot affect rounding at the 10th.
    magnitude = _sum_rounded(10, high, f"{mid} + floor({low}, 13)")
    sign = f"IF(({quantity} < 0) = ({price} < 0), 1BD, -1BD)"
    return f"(try_cast({magnitude} AS DECIMAL(36, 10)) * {sign})"


def safe_divide(amount: str, divisor: str) -> str:
    """Divide amount by divisor, rounding half up to ten places; null for a zero divisor."""
    return f"try_divide(try_cast({amount} AS DECIMAL(38, 20)), CAST({divisor} AS {MEASURE_TYPE}))"


def cast_for_addition(measure: str) -> str:
    """Cast a measure to a type that keeps all ten decimal places when added or subtracted."""
    return f"try_cast({measure} AS DECIMAL(37, 10))"


def weighted_average_price(quantity: str, price: str) -> str:
    """Build the aggregate for the quantity-weighted price, falling back to the unweighted mean.

    The total value can overflow a decimal, so it is divided in two steps: first the value from the
    integer part of each price, then that remainder plus the value from the fractional parts.
    """
    high, mid, low = _partial_products(quantity, price)
    weight = cast_for_addition(f"sum({quantity})")
    high_sum = cast_for_addition(f"try_sum({high})")
    remainder = f"try_mod({high_sum}, {weight})"
    residual = _sum_rounded(20, remainder, f"try_sum({_sum_rounded(20, mid, low)})")
    weighted = _sum_rounded(
        10,
        f"try_divide({high_sum} - {remainder}, {weight})",
        safe_divide(residual, weight),
    )
    return (
        f"coalesce({weighted}, {safe_divide(f'try_sum({price})', f'count({price})')})"
    )


def unit_price(price: str, price_factor: str) -> str:
    """Convert a price quoted per ``price_factor`` units (one if null) to a unit price."""
    return f"IF({price_factor} <> 1, try_divide({price}, {price_factor}), {price})"


def exceeds_tolerance(reported: str, computed: str) -> str:
    """Check whether the difference exceeds both the absolute and the relative tolerance."""
    baseline = f"try_cast({reported} AS DECIMAL(30, 10))"
    tolerance = f"greatest(abs({baseline}) * {RELATIVE_TOLERANCE}, {CENTS_TOLERANCE})"
    return f"abs({computed} - {baseline}) > {tolerance}"


def is_gross_mismatch(gross: str, quantity: str, price_per_unit: str) -> str:
    """Check whether gross differs from quantity times unit price; overflow is a mismatch."""
    return (
        f"coalesce({exceeds_tolerance(gross, multiply_exact(quantity, price_per_unit))}, "
        f"{gross} IS NOT NULL AND {quantity} IS NOT NULL AND {price_per_unit} IS NOT NULL)"
    )


def net_exceeds_gross(net: str, gross: str) -> str:
    """Check whether net exceeds gross by more than the rounding tolerance."""
    return f"{net} - {gross} > {NET_TOLERANCE}"


def is_tax_not_deducted(tax: str, gross: str, net: str, income_tax: str) -> str:
    """Check whether a tax is reported although income tax alone accounts for gross minus net."""
    residual = f"{gross} - {net} - coalesce({income_tax}, 0)"
    return f"{tax} <> 0 AND abs({residual}) <= {CENTS_TOLERANCE}"
