"""Number parsing and rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, strip_whitespace

# A number: optional sign, digits, optional point and digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def number_text(c: Column) -> Column:
    """The trimmed text when it is a well-formed number, else null."""
    t = strip_whitespace(c)
    return F.when(~is_missing(c) & t.rlike(NUMBER_PATTERN), t)


def to_double(c: Column) -> Column:
    """Parse a well-formed number as double; anything else is null."""
    return number_text(c).try_cast("double")


def round_half_even(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, exact halves of x * 10^places going to even."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def money(c: Column) -> Column:
    """Round an exact decimal amount to cents, halves away from zero."""
    return F.round(c, 2)


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Exact line revenue: int quantity times decimal(10,2) price gives decimal(21,2)."""
    return quantity.cast("decimal(10,0)") * unit_price


def exact_mean_half_even(c: Column, places: int) -> Column:
    """Aggregate: mean of a column of cents or whole numbers, computed in decimal and rounded to
    ``places`` with exact halves to even, so the result does not depend on summation order."""
    return F.bround(F.avg(c.cast("decimal(30,10)")), places).cast("double")
