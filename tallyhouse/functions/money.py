"""Exact decimal arithmetic for sales figures."""

from __future__ import annotations

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"


def to_amount(value: str) -> str:
    """Cast to ``AMOUNT_TYPE``, rounding half away from zero to four decimal places. Overflow yields null."""
    return f"try_cast({value} AS {AMOUNT_TYPE})"


def percent_of(value: str, percent: str) -> str:
    """Compute a percentage of ``value`` exactly. Multiplying by 0.01 keeps every digit; dividing by 100 may round."""
    return f"(({value}) * ({percent}) * 0.01)"


def percentage(part: str, total: str, places: int) -> str:
    """Compute ``100 * part / total``, rounded once, half away from zero. Yields null on overflow or if ``total`` is 0.

    Spark rounds a decimal quotient to as few as six places, and double rounding can change the last digit.
    Integer division avoids the intermediate rounding.
    """
    scale = 100 * 10**places
    numerator = f"abs(CAST({part} AS decimal(29,4)))"
    denominator = f"abs(CAST({total} AS {TOTAL_TYPE}))"
    scaled_quotient = (
        f"(({numerator} * {2 * scale} + {denominator}) DIV ({denominator} * 2))"
    )
    sign = f"IF((({part}) < 0) = (({total}) < 0), 1, -1)"
    in_range = f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double)) * {scale} < 2e18"
    return f"IF({in_range}, try_cast({sign} * {scaled_quotient} * {10**-places:.{places}f} AS decimal(18,{places})), NULL)"


# The measures of a sales line. Each is rounded before the next one uses it.
LINE_MEASURES = {
    "gross_sales": to_amount("quantity * unit_price"),
    "discount_amount": to_amount(percent_of("gross_sales", "discount_pct")),
    "net_sales": to_amount("gross_sales - discount_amount"),
    "profit": to_amount("net_sales - quantity * cost_price"),
}
