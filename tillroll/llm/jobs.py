"""Jobs that run the corpus operators on stored ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents and returns a compact report, with hashes in place of
full text, so that two runs or two corpora can be compared row by row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from tillroll.llm.boosting import GradientBoostedTrees
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.expressions import count_where
from tillroll.llm.labelers import BASE_KINDS
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.mixing import mix_sources, source_rates
from tillroll.llm.personal_data import find_personal_data, fit_span_model
from tillroll.llm.quality_classifier import fit_quality_model, quality_score
from tillroll.llm.quality_rules import BASE_RULES, apply_quality_rules
from tillroll.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tillroll.llm.simhash import simhash_groups
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.sizing import repartition_if_small
from tillroll.sources.scratch import scratch_folder
from tillroll.sources.warehouse import read_table

__all__ = [
    "near_duplicate_groups",
    "token_file_index",
    "document_languages",
    "benchmark_contamination",
    "source_mixture",
    "secret_findings",
    "repeated_passage_removal",
    "quality_scores",
    "quality_rule_verdicts",
    "personal_data_findings",
]


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its transitive near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and return an index."""
    folder = output_dir or scratch_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_file=tokenizer_file
    )
    return describe_token_files(spark, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language count, holding out 25% from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count the words in each document that match benchmark text verbatim, and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Mapping[str, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each source reaches its target weight."""
    docs = read_table(spark, data_dir, "documents")
    rates = source_rates(docs, weights, temperature=temperature, epochs=epochs)
    return mix_sources(docs, rates, seed=seed)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with a count per pattern-matched kind."""
    pattern_spans = F.filter("secrets", lambda span: span["kind"].isin(*PATTERN_KINDS))
    summary_cols = _span_summary_columns(col("secrets"), pattern_spans, PATTERN_KINDS)
    return scan_secrets(read_documents(spark, data_dir)).select("doc_id", *summary_cols)


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and a hash of the kept text."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=min_words
    )
    normalized = regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\t-\r]", " ")
    n_spaces = octet_length("kept") - octet_length(replace("kept", lit(" ")))
    n_kept = when(col("kept") != "", n_spaces + 1).otherwise(0)
    return deduped.select("doc_id", "n_removed", trim(normalized).alias("kept")).select(
        "doc_id",
        (n_kept + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.3
) -> DataFrame:
    """Predict each document's quality score and label, holding out 20% from training."""
    score = quality_score(fit_quality_model_from_tables(spark, data_dir))
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key counts, whether it passes the quality rules, and any failures."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data spans in each document, with a count per pattern-matched kind."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("personal_data", lambda span: span["is_base"])
    summary_cols = _span_summary_columns(col("personal_data"), base_spans, BASE_KINDS)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id", *summary_cols
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def fit_quality_model_from_tables(
    spark: SparkSession, data_dir: str
) -> GradientBoostedTrees:
    """Fit the quality model on the stored documents and labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files and return each document's offset, token count and CRC-32 of its ids."""
    decoded = read_token_files(spark, folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold``. A null ``doc_id`` belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(0, n_folds=5)


def _span_summary_columns(
    spans: Column, base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Return a count per base kind, a hash of the base spans, and all spans as a string."""

    def format_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_kind(kind: str) -> Column:
        return count_where(base_spans, lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_kind, base_kinds), digest, format_spans(spans).alias("spans")]
