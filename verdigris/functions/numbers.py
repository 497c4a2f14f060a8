"""Number rounding and formatting that matches Python's float formatting.

Python rounds the exact binary value of a double (``round(2.675, 2)`` is
2.67).  Spark's ``round`` and ``bround`` work on the decimal text and give
2.68, whereas ``format_number`` formats the exact binary value half-even,
like Python's ``"{:,.2f}"``.  Rounding therefore goes through
``format_number``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round a double to 2 decimals on its exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def thousands2(x: Column) -> Column:
    """'1,234.57' style text: comma thousands separators, two decimals."""
    return F.format_number(x, 2)


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text that reads back to ``x``, with a fractional digit.

    Java prints values of 1e7 and above (or below 1e-3) in E notation with the
    shortest digits; those digits are moved around the decimal point as text,
    so the result never carries an exponent or separators:
    10372.18 -> '10372.18', 691.5 -> '691.5', 0.0 -> '0.0',
    12345678.9 -> '12345678.9', 1.0E-4 -> '0.0001'.
    """
    text = x.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(F.startswith(mantissa, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    whole = F.substring_index(unsigned, ".", 1)
    digits = F.concat(whole, F.substring_index(unsigned, ".", -1))
    point = F.length(whole) + exponent
    n = F.length(digits)
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, 1 << 20)))
    )
    # Trailing zeros after the point are dropped, keeping one digit.
    tidy = F.regexp_replace(F.regexp_replace(shifted, r"(\.\d*?)0+$", "$1"), r"\.$", ".0")
    return F.when(F.instr(text, "E") > 0, F.concat(sign, tidy)).otherwise(text)
