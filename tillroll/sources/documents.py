"""Parse raw export lines into JSON documents and record an outcome for every line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, make_valid_utf8, when

from tillroll.errors import RejectedLineError
from tillroll.functions.json_values import (
    key_count,
    quote_oversized_numbers,
    extract_text_sql,
)
from tillroll.functions.text import has_text
from tillroll.model import ID_PATH, Export
from tillroll.sizing import repartition_if_small
from tillroll.sources.warehouse import Warehouse

LANDED = "landed"
BLANK = "blank"
REJECTED = "rejected"
MISSING_ID = "without_id"

# Spark's parser stops after the first JSON value, so it would accept '{...} junk' as a document.
# To detect trailing content, wrap the line in an array followed by its checksum: the checksum is
# the second element only if the line is exactly one value. The explode prevents Spark from
# inlining the parse into every downstream filter.
_PARSE_SQL = """explode(array(
    try_parse_json(concat('[', coalesce(_quoted, doc), ',', xxhash64(doc), ']'))))"""
_DOCUMENT_SQL = r"""
    CASE WHEN try_variant_get(_parsed, '$[1]', 'bigint') = xxhash64(doc)
          AND doc RLIKE r'\A\s*\{' AND is_valid_utf8(doc)
         THEN try_variant_get(_parsed, '$[0]') END"""


def parse_lines(lines: DataFrame, keep_digits: bool = True) -> DataFrame:
    """Parse the text column ``doc`` of a batch or a stream, adding ``document`` and ``outcome``.

    A line containing exactly one valid JSON object is marked ``landed`` and moved to the variant
    column ``document``. Other lines stay in ``doc`` and are marked ``blank`` or ``rejected``.

    Numbers too large for a variant are stored as strings, and the raw line is also retained.
    With ``keep_digits=False``, they remain numeric and are rounded.
    """
    is_document = col("document").isNotNull()
    outcome = when(is_document, LANDED).when(has_text("doc"), REJECTED).otherwise(BLANK)
    raw_text = when(~is_document | isnotnull("_quoted"), make_valid_utf8("doc"))
    return (
        lines.withColumn(
            "_quoted", when(lit(keep_digits), quote_oversized_numbers("doc"))
        )
        .withColumn("_parsed", expr(_PARSE_SQL))
        .withColumn("document", expr(_DOCUMENT_SQL))
        .withColumns({"outcome": outcome, "doc": raw_text})
        .drop("_quoted", "_parsed")
    )


def documents(parsed: DataFrame) -> DataFrame:
    """Select the landed documents from parsed lines or a landing table."""
    return parsed.where(col("outcome") == LANDED).drop("doc", "outcome")


def document_summary_columns() -> list[Column]:
    """Return the ``doc_id`` and ``n_keys`` columns that identify a document in a load report."""
    doc_id = expr(extract_text_sql("document", ID_PATH))
    return [doc_id.alias("doc_id"), key_count("document").alias("n_keys")]


def read_documents(
    source: Warehouse, export: Export, keep_digits: bool = True
) -> DataFrame:
    """Parse an export's documents on the fly for read-only jobs."""
    return documents(
        parse_lines(repartition_if_small(source.read(export.lines_table)), keep_digits)
    )


def require_no_rejected_lines(source: Warehouse, export: Export) -> None:
    """Raise ``RejectedLineError`` if any non-blank export line is not a valid JSON object."""
    parsed = parse_lines(repartition_if_small(source.read(export.lines_table)))
    line = (
        parsed.where(col("outcome") == REJECTED).select("line_id", "file_name").first()
    )
    if line:
        raise RejectedLineError(
            f"line {line.line_id} of {line.file_name} is no JSON object"
        )


def land_export(
    source: Warehouse, target: Warehouse, export: Export, *, require_id: bool = False
) -> DataFrame:
    """Create or replace the table ``<export>_landing`` and return it.

    The table is partitioned by outcome, so a single parse loads valid documents and quarantines
    the other lines, with their file name and raw text, in separate partitions. With ``require_id``,
    documents missing an id are quarantined as ``without_id``.
    """
    parsed = parse_lines(repartition_if_small(source.read(export.lines_table)))
    if require_id:
        outcome = col("outcome")
        is_missing_id = (outcome == LANDED) & expr(
            extract_text_sql("document", ID_PATH)
        ).isNull()
        parsed = parsed.withColumn(
            "outcome", when(is_missing_id, MISSING_ID).otherwise(outcome)
        )
    return target.replace(f"{export.name}_landing", parsed, partition_by=["outcome"])
