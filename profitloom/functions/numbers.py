"""Numeric expressions. Money stays decimal until reporting, so sums do not depend on row order."""

from __future__ import annotations

NUMBER_TYPE = "decimal(18,4)"
"""SQL type for numeric values in source data."""

AMOUNT_TYPE = "decimal(36,8)"
"""SQL type for price times quantity. Three can be added without Spark reducing the scale."""

EXACT_DECIMAL_LIMIT = "1e18BD"
"""Ten billion amounts below this limit can be summed without overflowing `AMOUNT_TYPE`.

Costs multiplied through nested recipes can overflow any decimal type. A monetary column `x` may
therefore have an overflow column `x_excess`, a double that is normally null. Large terms of a sum
go into `x_excess`, the rest stay exact in `x`, and reports show the two added together.
"""

# Exponents of more than three digits overflow or underflow, and are slow to evaluate.
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})? *+\z"


def try_parse_number(text: str, sql_type: str = NUMBER_TYPE) -> str:
    """Parse a numeric string, returning null if it is invalid or overflows `sql_type`."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS {sql_type}) END"


def number(text: str) -> str:
    """Parse a numeric string, defaulting to 0 for null or invalid values."""
    return f"coalesce({try_parse_number(text)}, 0)"


def parse_count(text: str) -> str:
    """Parse a string of up to 18 digits as a bigint, defaulting to 0 for anything else."""
    return rf"IF({text} RLIKE r'^\d{{1,18}}\z', try_cast({text} AS bigint), 0)"


def parse_integer(text: str) -> str:
    """Parse a numeric ID as a bigint, returning null if it is fractional or invalid."""
    value = try_parse_number(text, "decimal(38,18)")
    return rf"""CASE WHEN {text} RLIKE r'^\d++\z' THEN try_cast({text} AS bigint)
        WHEN {value} % 1 = 0 THEN try_cast({value} AS bigint) END"""


def expand_scientific_notation(text: str, max_zeros: int) -> str:
    """Format a JSON number losslessly, without an exponent or trailing fractional zeros.

    Returns null if expanding the exponent would add more than `max_zeros` zeros.
    """
    integer_part, fraction, exponent = (
        rf"regexp_extract({text}, r'(\d++)\.?(\d*+)[eE]?(.*)', {group})"
        for group in (1, 2, 3)
    )
    unpadded = f"trim(LEADING '0' FROM {integer_part} || {fraction})"
    parts = f"""struct(
        IF(startswith({text}, '-'), '-', '') AS sign,
        trim(TRAILING '0' FROM {unpadded}) AS digits,
        length({unpadded}) - length({fraction}) + coalesce(try_cast({exponent} AS double), 0)
            AS point)"""
    return f"""transform(array({parts}), n -> CASE
        WHEN n.digits = '' THEN '0'
        WHEN greatest(-n.point, n.point - length(n.digits)) > {max_zeros} THEN NULL
        WHEN n.point <= 0 THEN concat(n.sign, '0.', repeat('0', int(-n.point)), n.digits)
        WHEN n.point >= length(n.digits) THEN n.sign || rpad(n.digits, int(n.point), '0')
        ELSE n.sign || overlay(n.digits, '.', int(n.point) + 1, 0) END)[0]"""


def amount(value: str) -> str:
    return f"cast({value} AS {AMOUNT_TYPE})"


def line_value(price: str, quantity: str) -> str:
    """Parse price and quantity strings and return their product."""
    return amount(f"{number(price)} * {number(quantity)}")


def multiply_amount(unit_amount: str, quantity: str) -> str:
    """Multiply an amount by a quantity, returning null if the result overflows `AMOUNT_TYPE`.

    Spark reduces a product of wide decimals to scale 6. Narrowing the operands preserves scale 8,
    so wide multiplication is only a fallback for operands too large to narrow.
    """
    narrow = f"try_cast({unit_amount} AS decimal(23,8)) * try_cast({quantity} AS {NUMBER_TYPE})"
    wide = f"try_multiply({unit_amount}, {quantity})"
    return f"coalesce(try_cast({narrow} AS {AMOUNT_TYPE}), try_cast({wide} AS {AMOUNT_TYPE}))"


def multiply_with_excess(name: str, column: str, quantity: str) -> list[str]:
    """Multiply `column` and its excess by a quantity, producing `name` and `name_excess`.

    Both are null if the unit amount is unknown.
    """
    product = multiply_amount(column, quantity)
    in_range = f"{column}_excess IS NULL AND abs({product}) < {EXACT_DECIMAL_LIMIT}"
    return [
        f"IF({in_range}, {product}, NULL) AS {name}",
        f"IF({in_range} OR {quantity} = 0, NULL, {with_excess(column)} * {quantity}) AS {name}_excess",
    ]


def with_excess(column: str) -> str:
    """Add a monetary column and its `_excess` column as a double; null only if both are null."""
    return (
        f"coalesce({column}_excess + coalesce(double({column}), 0), double({column}))"
    )


def sum_for_report(value: str) -> str:
    """Sum a double column, using decimal arithmetic for in-range values; 0 for empty input."""
    in_range = f"abs(double({value})) < {EXACT_DECIMAL_LIMIT}"
    decimal_sum = total(f"IF({in_range}, {amount(value)}, NULL)")
    return f"double({decimal_sum}) + coalesce(sum(IF({in_range}, NULL, double({value}))), 0)"


def total(value: str) -> str:
    """Sum an amount column, returning 0 for empty input."""
    return amount(f"coalesce(sum({value}), 0)")


def array_sum(array: str, element: str, value: str) -> str:
    """Sum `value` over an array, with `element` as the lambda variable; 0 for a null array."""
    acc = f"{element}_total"
    merge = f"({acc}, {element}) -> {amount(f'{acc} + {value}')}"
    return f"coalesce(aggregate({array}, {amount('0')}, {merge}), 0)"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, *, times: int = 1, if_zero: str = "0"
) -> str:
    """Return `times * numerator / denominator` as a double, rounding the exact quotient half-even.

    Division itself rounds and could turn a near-tie into a tie. It is therefore only used to find
    the nearest midpoint; an exact multiplication determines which side the quotient is on.
    """
    factor = 10**scale
    midpoint = f"(rint(try_divide(double({numerator}) * {times * factor}, {denominator}) - 0.5) + 0.5)"
    # Scale up both sides because Spark keeps only six decimal places of a wide product.
    residual = f"""try_multiply({amount(numerator)}, {times * factor * 1000})
        - try_multiply({amount(denominator)} * 1000, try_cast({midpoint} AS decimal(16,1)))"""
    direction = f"coalesce(sign({residual}) * sign({denominator}), 0)"
    return f"coalesce((rint({midpoint} + {direction} / 4) + 0) / {factor}, {if_zero})"
