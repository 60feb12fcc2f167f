"""Date expressions. Recency is relative to the dates in the data, never to the system clock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_ym_interval, to_date, trunc


def month_start(column: Column | str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(to_date(column), "month")


def months_before(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping the day to month end."""
    return timestamp - make_ym_interval(months=lit(months))


def latest(df: DataFrame, column: str) -> Column:
    """Eagerly compute a column's maximum and return it as a literal.

    Unlike a subquery, a literal lets derived filter bounds be constant-folded and pushed down to
    the scan. The value is collected as a string to avoid time zone conversion.
    """
    (max_value,) = df.agg(F.max(column).cast("string")).first()
    return lit(max_value).cast(df.schema[column].dataType)


def latest_scan_month(receipts: DataFrame) -> Column:
    """Return the first day of the latest month in which a receipt was scanned."""
    return month_start(latest(receipts, "date_scanned"))
