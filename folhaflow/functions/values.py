"""Value columns: tax IDs, amounts and currency text.

All three are native expressions so they stay inside whole-stage codegen.
Amounts are exact ``decimal(28,6)``: sums then never depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.config import TAX_ID_WIDTH
from folhaflow.functions.text import WHITESPACE

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction) and an optional exponent.
_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def digits_only(col: Column) -> Column:
    """Keep the Unicode decimal digits of a text cell."""
    return F.regexp_replace(col, "(?U)\\D", "")


def tax_id(col: Column) -> Column:
    """Tax ID (CPF): digits only, left-padded with '0' to 11; NULL or no digits gives ''.

    Values with more than 11 digits are kept whole; no check digit is tested.
    """
    digits = digits_only(col)
    n = F.char_length(digits)
    return (
        # Most are clean, and stay as they are.
        F.when(col.rlike(f"^[0-9]{{{TAX_ID_WIDTH},}}\\z"), col)
        .when(col.isNull() | (n == 0), F.lit(""))
        .when(n < TAX_ID_WIDTH, F.lpad(digits, TAX_ID_WIDTH, "0"))
        .otherwise(digits)
    )


def amount_text(col: Column) -> Column:
    """The cleaned amount text that is parsed as a number (NULL stays NULL)."""
    s = F.replace(F.replace(col, F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    # With a comma present the dots are thousands separators and the comma
    # is the decimal mark.
    s = F.when(s.contains(","), F.translate(s, ",.", ".")).otherwise(s)
    return F.btrim(s, F.lit(WHITESPACE))


def amount(col: Column) -> Column:
    """Parse a number or Brazilian-format amount text to ``decimal(28,6)``.

    Missing, empty, unparsable or overflowing values give 0.
    """
    s = amount_text(col)
    # A plain number needs no cleaning.
    parsed = F.when(col.rlike(_NUMBER), col.try_cast(AMOUNT_TYPE)).when(s.rlike(_NUMBER), s.try_cast(AMOUNT_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(AMOUNT_TYPE))


def brl(col: Column) -> Column:
    """Format an amount as Brazilian currency text, e.g. ``R$ 1.234,50``.

    The value is converted to a double and rounded half-even on its exact
    binary value, so 0.125 gives ``R$ 0,12`` and 2.675 gives ``R$ 2,67``.
    A minus sign follows the symbol.
    """
    us = F.format_number(col.cast("double"), 2)
    return F.concat(F.lit("R$ "), F.translate(us, ",.", ".,"))
