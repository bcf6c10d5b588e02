"""Text field rules: missing-value tokens and trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export tokens that mean "no value" when a field holds exactly one of them.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def is_missing(c: Column) -> Column:
    """True when the field is null, empty, or exactly a missing-value token."""
    return c.isNull() | c.isin("", *MISSING_TOKENS)  # more than ten values in one list: Spark looks them up in a set


def present(c: Column) -> Column:
    """The field, or null when it is missing."""
    return F.when(~is_missing(c), c)


# White space removed from the ends of text fields: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_spaces_tabs(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs only; inner text, case and Unicode stay."""
    return F.btrim(c, F.lit(" \t"))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (the characters of ``WHITESPACE``)."""
    return F.btrim(c, F.lit(WHITESPACE))
