"""Calendar labels used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """Calendar month as text ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def day_name(ts: Column) -> Column:
    """Full English weekday name (Sunday, Monday, ...)."""
    return F.date_format(ts, "EEEE")


def month_index(ts: Column) -> Column:
    """Months since year 0, so differences count calendar months (31 Dec to 1 Jan is 1)."""
    return F.year(ts) * 12 + F.month(ts)
