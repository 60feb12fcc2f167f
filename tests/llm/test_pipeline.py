import shutil
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.support import read_rows
from tillroll.llm.token_files import read_token_files


def run_stages(spark, docs, data_dir: str, output_dir) -> list[list[dict]]:
    """Run the pipeline stages and return each stage's output rows in stored order."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
        results.append(read_rows(output_dir, name))
    return results


def test_each_stage_removes_expected_injected_documents(spark, sample_dir, tmp_path):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    docs = [
        row
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    original, other = sorted(docs, key=lambda row: -row["n_chars"])[:2]
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    # Synthetic documents: spam, an exact duplicate, a near-duplicate and a benchmark leak.
    injected = {
        5001: "BUY!! NOW!! " * 200,
        5002: original["text"],
        5003: original["text"] + " more",
        5004: f"{other['text'][:2000]} {benchmark_text}",
    }
    docs += [
        original | {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]

    df = spark.createDataFrame(pa.Table.from_pylist(docs))
    *filtered, mixed, tokens = run_stages(spark, df, sample_dir, tmp_path)
    ids_by_stage = [{row["doc_id"] for row in rows} for rows in filtered]
    assert [doc_ids & injected.keys() for doc_ids in ids_by_stage] == [
        {5002, 5003, 5004},
        {5004},
        set(),
    ]
    assert len(ids_by_stage[-1]) > 0.85 * len(high_quality_ids) and all(
        row in filtered[-1] for row in mixed
    )

    tokens.sort(key=lambda row: row["start"])
    assert [row["doc_id"] for row in tokens] == [row["doc_id"] for row in mixed]
    expected_offsets = accumulate((row["n_tokens"] for row in tokens[:-1]), initial=0)
    assert [row["start"] for row in tokens] == list(expected_offsets)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, data_root):
    *preprocessing_results, tokens = (
        stage(spark, odd_docs, str(data_root / "sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    )
    for result in preprocessing_results:
        assert result.dtypes == odd_docs.dtypes and set(result.collect()) <= set(
            odd_docs.collect()
        )
    assert tokens.count() == odd_docs.count()


def test_empty_input_produces_empty_token_files(
    spark, sample_dir, tmp_path, output_dir
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    pq.write_table(documents[:0], tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    assert (
        corpus_pipeline.run(spark, str(tmp_path), output_dir=output_dir).collect() == []
    )
    assert read_token_files(spark, output_dir).collect() == []
