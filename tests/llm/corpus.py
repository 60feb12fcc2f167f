"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_result",
        "_doc_id",
        "_text_hash",
        "_spans",
        "_digest",
        "_more",
        "_notes",
        "_salt",
    ),
    *(
        "row",
        "id",
        "text_hash",
        "fingerprint",
        "draw",
        "first",
        "ids",
        "place",
        "quality",
    ),
    *("size", "weight", "a.b", "x y"),
)

_SYLLABLES = "ka lo mi ne pu ra si to vu we".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of pseudowords mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return pseudoword + rng.choices(["", ",", ".", ".\n"], [24, 2, 2, 1])[0]

    return " ".join(generate_word() for _ in range(n_words)).replace("\n ", "\n")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    doc_rows = [
        (doc_id, text, "en", "web", text and len(text) or None) for doc_id, text in rows
    ]
    return spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA).coalesce(3)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) edge cases: nulls, blanks, ties, duplicates, a very long text and word."""
    duplicate_text = generate_text(80, seed=1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, generate_text(70, seed=2)),
        (-7, generate_text(60, seed=3)),
        (None, generate_text(90, seed=4)),
        (None, duplicate_text),
        (None, None),
        (8, generate_text(70_000, seed=5)),
        (9, "x" * 100_000),
        (10, "Ünï 😀 中文 nul\x00byte İ \x1c\x85 é"),
        (2**62, duplicate_text.upper()),
    ]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case DataFrame, with some null languages and sources, and extra columns."""
    docs = table(spark, odd_rows())
    columns_with_nulls = {
        name: when(col("doc_id") % 2 == 0, col(name)) for name in ("lang", "source")
    }
    return docs.withColumns(
        columns_with_nulls | {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_preserves_input(result: DataFrame, docs: DataFrame) -> None:
    """Assert that ``result`` has the same rows and columns as ``docs``, ignoring appended columns."""
    assert result.columns[: len(docs.columns)] == docs.columns
    assert_rows_equal([row[: len(docs.columns)] for row in result.collect()], docs)
