"""Barcode expressions. Barcodes are strings: leading zeros, case and whitespace are significant."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, when

# Sentinel values the scanner emits for unreadable line items. Neither identifies a product.
PLACEHOLDER_BARCODES = ("4011", "1234")


def is_product_barcode(column: str = "barcode") -> Column:
    """Check that a barcode is not null, empty or a placeholder. Never returns null."""
    return col(column).isNotNull() & ~col(column).isin("", *PLACEHOLDER_BARCODES)


def barcode_format(column: str = "barcode") -> Column:
    """Classify as ``missing`` (null), ``numeric`` (ASCII digits only) or ``non_numeric``."""
    barcode = col(column)
    return (
        when(barcode.isNull(), "missing")
        .when(barcode.rlike(r"\A[0-9]+\z"), "numeric")
        .otherwise("non_numeric")
    )


def normalize_numeric_barcode(column: str = "barcode") -> Column:
    """Strip surrounding whitespace and leading zeros. Return null if non-numeric or all zeros."""
    return nullif(regexp_extract(column, r"\A\s*0*([1-9][0-9]*)\s*\z", 1), lit(""))
