import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.support import NO_BROADCASTS, assert_rows_equal, physical_plan
from tillroll.llm.jobs import source_mixture
from tillroll.llm.mixing import mix_sources, poisson_quantile, source_rates
from tillroll.session import session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id < 1000 THEN NULL WHEN id < 2000 THEN 'spam' END"
    source_expr = source_expr.replace(" END", " ELSE 'web' END")
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_matches_brute_force(spark):
    def compute_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for mean in (0.01, 1.0, 7.5, 2e3)
    ]
    df = spark.createDataFrame([*cases, (0.9, 0.0)], "p double, mean double").coalesce(
        1
    )
    result = df.select("*", poisson_quantile(col("p"), col("mean")))
    assert_rows_equal(
        result, [*((*case, compute_quantile(*case)) for case in cases), (0.9, 0.0, 0)]
    )


def test_mixture_matches_target_weights(skewed):
    rates = source_rates(skewed, {"tiny": 1, None: 3, "web": 6, "absent": 5}, epochs=2)
    rows = mix_sources(skewed, rates).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"tiny": 4000, None: 12_000, "web": 24_000}, rel=0.05
    )
    assert len({(row.doc_id, row["copy"]) for row in rows}) == len(rows)
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: row.n_copies for row in rows
    }

    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert Counter(row.source for row in rows[:4000])["tiny"] == pytest.approx(
        400, rel=0.2
    )


def test_default_weights_are_proportional_to_sqrt_of_size(spark):
    rows = [("a", 900), ("b", 60), ("b", 40), ("c", None)]
    docs = spark.createDataFrame(rows, "source string, n bigint").coalesce(1)
    assert_rows_equal(
        source_rates(docs, size=col("n")),
        [("a", 900, 0.75, 750 / 900), ("b", 100, 0.25, 2.5), ("c", 0, 0.0, 0.0)],
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, skewed):
    rates = source_rates(skewed, epochs=0.1)
    baseline = mix_sources(skewed, rates).collect()
    with session_settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "5"}):
        assert mix_sources(skewed.repartition(3), rates).collect() == baseline
    assert mix_sources(skewed, rates, seed=1).collect() != baseline


def test_samples_edge_case_rows_unchanged(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, source_rates(odd_docs, epochs=12), annotate=False)
    assert mixed.columns == odd_docs.columns and set(mixed.collect()) == set(
        odd_docs.collect()
    )
    assert mix_sources(no_docs, source_rates(no_docs)).collect() == []
    assert mix_sources(odd_docs, source_rates(odd_docs, {})).collect() == []


def test_preserves_map_columns_with_skewed_sources(spark, skewed):
    docs = skewed.withColumn("meta", create_map(lit("id"), "doc_id"))
    with session_settings(spark, NO_BROADCASTS):
        rows = mix_sources(docs, source_rates(docs, epochs=0.1)).collect()
    assert rows and all(row.meta == {"id": row.doc_id} for row in rows)


def test_rejects_negative_weights(skewed):
    with pytest.raises(ValueError, match="not negative"):
        source_rates(skewed, {"web": -1})


def test_job_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = physical_plan(source_mixture(spark, sample_dir))
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
