"""Tests for the shared operators against brute-force results and under data skew."""

import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    spark_partition_id,
)

from tests.support import NO_BROADCASTS, assert_rows_equal, physical_plan
from tillroll.errors import DuplicateKeyError
from tillroll.functions.numbers import divide_to_cents
from tillroll.functions.text import case_style, cleaned
from tillroll.operators.checks import find_orphan_keys, require_unique
from tillroll.operators.graphs import connected_components, resolve_chains
from tillroll.operators.joins import (
    JOIN_TYPES,
    salted_join,
    repeat_rows,
    filter_by_key_range,
)
from tillroll.operators.minhash import compute_trigram_signatures
from tillroll.operators.percentiles import above_percentile, exact_percentile
from tillroll.operators.ranking import (
    ranking_order,
    with_global_row_number,
    top_k_per_month,
)
from tillroll.session import session_settings
from tillroll.sources.warehouse import read_table

STATIC_PLAN_CONF = NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(900).selectExpr("nullif(id % 300, 5) AS k", "id AS v")
    with session_settings(spark, NO_BROADCASTS):
        joined_df = salted_join(df, lookup_df, "k", how)
        assert "_salt" in physical_plan(joined_df)
        assert_rows_equal(joined_df, df.join(lookup_df, "k", how))


def test_salted_join_supports_maps_variants_and_dotted_column_names(spark):
    extra_exprs = [
        "named_struct('tags', map('n', id)) AS meta",
        "parse_json(string(id)) AS `a.b`",
    ]
    df = spark.range(300).selectExpr("if(id % 2 = 0, 7, id) AS k", *extra_exprs)
    lookup_df = spark.range(100).toDF("k")
    json_expr = "to_json(struct(*))"
    with session_settings(spark, NO_BROADCASTS):
        joined_df = salted_join(df, lookup_df, "k")
        assert "_salt" in physical_plan(joined_df)
        assert_rows_equal(
            joined_df.selectExpr(json_expr),
            df.join(lookup_df, "k").selectExpr(json_expr),
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("payload", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_key, payload):
    df = spark.range(200_000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k", f"{payload} AS payload"
    )
    lookup_df = spark.range(200_000).groupBy(col("id").alias("k")).count()
    with session_settings(spark, STATIC_PLAN_CONF):
        assert largest_partition_fraction(df.repartition("k")) > 0.5
        assert (
            largest_partition_fraction(salted_join(df, lookup_df, "k", "left")) < 0.25
        )


def test_salted_join_partitioning_is_independent_of_row_order(spark):
    df = spark.range(4000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 7, id) AS k", "id"
    )
    lookup_df = spark.range(4000).toDF("k")

    def join_with_partition_id(input_df):
        joined_df = salted_join(input_df, lookup_df, "k", keys_from=df)
        return joined_df.withColumn("task", spark_partition_id())

    with session_settings(spark, STATIC_PLAN_CONF):
        assert_rows_equal(
            join_with_partition_id(df.sortWithinPartitions(desc("id"))),
            join_with_partition_id(df),
        )


def test_skew_detection_runs_once_per_table_and_join_key(spark, awkward_copy):
    items_df = read_table(spark, awkward_copy, "receipt_items")
    df_class = type(items_df)
    collect_patch = mock.patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    )
    with session_settings(spark, NO_BROADCASTS), collect_patch as collect_spy:
        for key in ("barcode", "receipt_id"):
            lookup_df = items_df.select(key).distinct()
            salted_join(items_df.select(key, "description"), lookup_df, key)
            salted_join(items_df.select("final_price", key), lookup_df, key, "left")
    assert collect_spy.call_count == 2


def test_key_range_filter_is_pushed_down(spark, sample_dir):
    items_df = read_table(spark, sample_dir, "receipt_items")
    keys_df = spark.sql("SELECT explode(array('65', NULL, '66')) AS receipt_id")
    with session_settings(spark, NO_BROADCASTS):
        plan = physical_plan(filter_by_key_range(items_df, keys_df, "receipt_id"))
    assert "GreaterThanOrEqual(receipt_id,65), LessThanOrEqual(receipt_id,66)" in plan


def test_orphan_keys_are_deduplicated_before_join(spark):
    child_df = spark.range(100).selectExpr("id % 7 AS k")
    plan = physical_plan(find_orphan_keys(child_df, spark.range(3).toDF("k"), "k"))
    assert plan.index("Join") < plan.index("Aggregate")


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 1024), ("c", 100_001)], "k string, n bigint"
    )
    repeated_df = repeat_rows(df, "n")
    assert_rows_equal(repeated_df.groupBy("k").count(), df)
    assert largest_partition_fraction(repeated_df) < 0.2


def _percentile(values: list, p: str) -> Fraction:
    ordered = sorted(map(Fraction, values))
    position = Fraction(p) * (len(ordered) - 1)
    low = ordered[int(position)]
    high = ordered[min(int(position) + 1, len(ordered) - 1)]
    return low + (position - int(position)) * (high - low)


_random = Random(0)
PERCENTILE_CASES = {
    "one value": ("bigint", [4]),
    "ties": ("bigint", [0] * 200 + [-3, 9]),
    "position on a value": ("bigint", list(range(101))),
    "neighbors beyond a double's precision": (
        "bigint",
        [2**62 + n for n in range(300)],
    ),
    "the whole range": ("bigint", [-(2**63), -(2**63) + 1, 0, 2**63 - 1]),
    "money": (
        "decimal(18,2)",
        [Decimal(_random.randrange(-99, 10**9)) / 100 for _ in range(5000)],
    ),
}


@pytest.mark.parametrize("case", PERCENTILE_CASES)
def test_percentiles_are_exact(spark, case):
    data_type, values = PERCENTILE_CASES[case]
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], f"v {data_type}"
    ).cache()
    for p in ("0", "0.5", "0.99", "1"):
        assert Fraction(exact_percentile(df, "v", float(p))) == _percentile(values, p)
    threshold = _percentile(values, "0.99")
    expected = [(value,) for value in values if Fraction(value) > threshold]
    assert_rows_equal(df.where(above_percentile(df, "v", 0.99)), expected)


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 1, id % 50) AS n", "id")
    with session_settings(spark, STATIC_PLAN_CONF):
        numbered_df = with_global_row_number(df, ranking_order("n", "id"), "place")
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.n, row.id))
    assert_rows_equal(
        numbered_df, [(*row, row_num) for row_num, row in enumerate(sorted_rows, 1)]
    )


def test_top_k_per_month_applies_partial_limit_before_shuffle(spark):
    scores_df = spark.range(100).selectExpr("id % 2 AS scan_month", "id", "id % 9 AS n")
    plan = physical_plan(top_k_per_month(scores_df, "id", "n", 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_top_k_per_month_supports_large_k(spark):
    scores_df = spark.range(30_000).selectExpr("0 AS scan_month", "id", "id AS n")
    top_k_df = top_k_per_month(scores_df, "id", "n", 2000).select("id", "rank")
    assert_rows_equal(top_k_df, [(30_000 - rank, rank) for rank in range(1, 2001)])


@pytest.mark.parametrize(
    "settings", [{}, STATIC_PLAN_CONF], ids=["one task", "many tasks"]
)
def test_connected_components_handles_long_paths_and_stars(spark, settings):
    path = [f"p{n}" for n in Random(1).sample(range(300), 300)]
    star = ["hub", *(f"s{n}" for n in range(200))]
    edges = [
        *zip(path, path[1:]),
        *(("hub", leaf) for leaf in star),
        ("x", "y"),
        ("y", "x"),
    ]
    groups = [path, star, ["x", "y"], ["alone"]]
    nodes_df = spark.createDataFrame(
        [(node,) for group in groups for node in group], "node string"
    )
    with session_settings(spark, settings):
        components_df = connected_components(
            nodes_df, spark.createDataFrame(edges, "a string, b string")
        )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, groups))


def test_connected_components_processes_large_partitions_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.graphs.EDGES_PER_PIECE", 20)
    edges_df = spark.range(60).selectExpr("string(id) AS a", "string(id + 2) AS b")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        components_df = connected_components(
            spark.range(62).selectExpr("string(id) AS node"), edges_df
        )
    counts_df = components_df.groupBy("component", expr("int(node) % 2")).count()
    assert_rows_equal(counts_df.drop("component"), [(0, 31), (1, 31)])
    assert components_df.select("component").distinct().count() == 2


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    cyclic = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("before", "into")]
    edges_df = spark.createDataFrame(chain + cyclic, "node string, next string")
    expected = [(f"c{n}", "c70", 70 - n) for n in range(70)]
    assert_rows_equal(
        resolve_chains(edges_df), expected + [(node, None, None) for node, _ in cyclic]
    )


def test_require_unique_rejects_only_non_null_duplicates(spark):
    require_unique(spark.sql("SELECT explode(array('a', NULL, NULL)) AS k"), "k")
    with pytest.raises(DuplicateKeyError, match="'a' is on 2 rows"):
        require_unique(spark.sql("SELECT explode(array('a', 'a')) AS k"), "k")


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("49999.99", 10_000_000),
        ("9999999999999999.99", 1),
    ]
    sums = [(Decimal(total), n) for total, n in cases]
    df = spark.createDataFrame([*sums, (None, 0)], "total decimal(28,2), n bigint")
    means = [
        ((total / n).quantize(Decimal("0.01"), ROUND_HALF_UP),) for total, n in sums
    ]
    assert_rows_equal(
        df.select(divide_to_cents(col("total"), col("n"))), [*means, (None,)]
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            cleaned,
            {
                " A \t\r\nÉ  b\v": "a é b",
                "a\xa0B": "a\xa0b",
                "a\fb": "a b",
                " \n": None,
            },
        ),
        (
            case_style,
            {"É1": "upper", "straße": "lower", "Ab": "mixed", "12 茶": "letterless"},
        ),
    ],
)
def test_text_functions(spark, function, expected):
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", function("text")).collect()) == expected


def test_trigrams_are_distinct_code_point_triples_per_text():
    expected = {
        "ab": [],
        "aaaa": ["aaa"],
        "": [],
        "a\U0001f600\nb": ["a\U0001f600\n", "\U0001f600\nb"],
    }
    signatures = compute_trigram_signatures(
        list(expected), n_bands=3, band_size=2
    ).to_pylist()
    for grams, signature in zip(expected.values(), signatures, strict=True):
        assert signature["grams"] == [
            ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in grams
        ]
        assert (signature["size"], len(signature["buckets"])) == (
            len(grams),
            3 if grams else 0,
        )
