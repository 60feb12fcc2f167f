"""Five-stage pipeline that converts raw documents into shuffled, Huffman-coded token files.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last pass their input columns through unchanged, regardless of column name.
See the operators in ``tillroll.llm`` for how null ids, texts and sources, duplicate rows and
empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jobs import (
    describe_token_files,
    read_documents,
    fit_quality_model_from_tables,
)
from tillroll.llm.mixing import mix_sources, source_rates
from tillroll.llm.quality_classifier import drop_low_quality
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.token_files import stored_order, write_token_files
from tillroll.sources.scratch import materialize, scratch_folder
from tillroll.sources.warehouse import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the stored labels and keep documents scoring at least 0.3.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model_from_tables(spark, sf_dir), min_score=0.3
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document may appear zero or more times with the same id. Null counts as a separate source.
    """
    return mix_sources(
        docs, source_rates(docs, temperature=2.0, epochs=1.0), annotate=False
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids in input row order, preserving the mixture's shuffled order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back from the files.
    """
    token_dir = output_dir or scratch_folder(spark, "token-files")
    write_token_files(docs, token_dir, order_by=stored_order())
    return describe_token_files(spark, token_dir)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and write token files to ``output_dir``.

    Intermediate results are materialized in the shared scratch directory between stages.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output_dir=output_dir)
