"""Scalable exact percentiles for money and count columns.

Spark's ``percentile`` collects every distinct value in one task. This module builds a bounded-size
histogram instead, and repeatedly refines only the bin containing the target rank. It typically
takes two scans of the column, and at most six for any 64-bit values.
"""

from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, signum

# The initial bins grow by a factor of e every 64 bins, so 64-bit values need fewer than 5,600.
BINS_PER_LOG_UNIT = 64
BINS_PER_SPLIT = 4096

_DECIMAL_CONTEXT = Context(prec=60)


def exact_percentile(rows: DataFrame, column: str, p: float) -> Decimal | None:
    """Return the ``p`` percentile of a column's non-null values, or None if there are none.

    The result is the value at zero-based position ``p * (n - 1)`` of the n sorted values,
    linearly interpolated between adjacent values and not rounded.
    """
    if not 0 <= p <= 1:
        raise ValueError(f"p must be from 0 to 1, not {p}")
    value = col(column)
    signed_log = signum(value) * log1p(F.abs(value.cast("double")))
    bins = _build_histogram(
        rows.where(value.isNotNull()), column, signed_log * BINS_PER_LOG_UNIT
    )
    if not bins:
        return None

    position = _DECIMAL_CONTEXT.multiply(
        Decimal(str(p)), sum(bin_row.n for bin_row in bins) - 1
    )
    rank, next_value = int(position), None
    fraction = position - rank
    while True:
        index, rank = _locate_rank(bins, rank)
        low, high, n = bins[index]
        if index + 1 < len(bins):
            next_value = bins[index + 1].low
        if low == high:
            break
        bin_expr = (value - low).cast("double") / float(high - low) * BINS_PER_SPLIT
        bins = _build_histogram(rows.where(value.between(low, high)), column, bin_expr)

    if rank + 1 < n or next_value is None:
        return Decimal(low)
    return _DECIMAL_CONTEXT.fma(fraction, next_value - low, low)


def _build_histogram(rows: DataFrame, column: str, bin_expr: Column) -> list[Row]:
    """Return (low, high, n) per ``floor(bin_expr)``, which must be non-decreasing in the value."""
    histogram = rows.groupBy(floor(bin_expr)).agg(
        F.min(column).alias("low"), F.max(column).alias("high"), count("*").alias("n")
    )
    return sorted(histogram.select("low", "high", "n").collect())


def _locate_rank(bins: list[Row], rank: int) -> tuple[int, int]:
    """Return the index of the bin containing ``rank`` and the offset within that bin."""
    index = 0
    while rank >= bins[index].n:
        rank -= bins[index].n
        index += 1
    return index, rank


def above_percentile(rows: DataFrame, column: str, p: float) -> Column:
    """Return a non-null predicate for values strictly above the exact ``p`` percentile of ``rows``."""
    threshold = exact_percentile(rows, column, p)
    if threshold is None:
        return lit(False)
    # Rounding the bound down to the column's type preserves the result and enables predicate pushdown.
    data_type = rows.schema[column].dataType
    unit = Decimal(1).scaleb(-getattr(data_type, "scale", 0))
    bound = lit(threshold.quantize(unit, "ROUND_FLOOR", _DECIMAL_CONTEXT)).cast(
        data_type
    )
    return col(column).isNotNull() & (col(column) > bound)
