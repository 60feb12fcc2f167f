"""Tests for JSON line parsing and type conversion. The malformed input is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, document, make_raw_line_rows, read_rows
from tillroll.errors import RejectedLineError
from tillroll.model import COUNT, DATE, BOOLEAN, TIMESTAMP, MONEY, TEXT, Field
from tillroll.operators.normalize import extract_typed_rows
from tillroll.plans.loading.exports import (
    json_landing,
    normalize_receipt_items,
    normalize_users,
)
from tillroll.plans.quality.raw_exports import json_cast_failures
from tillroll.sources.documents import documents, parse_lines
from tillroll.sources.warehouse import Warehouse

EXPECTED_LINE_OUTCOMES = {
    "{}": "landed",
    ' {"a": 1}\r': "landed",
    '{"a": "}{", "A": null}': "landed",
    "": "blank",
    " \t\v\f\r": "blank",
    "\xa0": "rejected",
    "null": "rejected",
    '"{}"': "rejected",
    "[{}]": "rejected",
    '{"a": 1': "rejected",
    '{"a": 1} trailing': "rejected",
    '{"a": 1}{"a": 2}': "rejected",
    '{"a": 1},{"a": 2}': "rejected",
    '{"a": 1},5]': "rejected",
    '{"a": 1,}': "rejected",
    '{"a": NaN}': "rejected",
    '{"a": [1, 1e400]}': "landed",
    '{"a": 01e400}': "rejected",
    '{"a": 1, 1e400: 2}': "rejected",
    "{'a': 1}": "rejected",
}

# Data type -> {JSON text: expected value after casting}.
CONVERSION_CASES = {
    TEXT: {
        '"007"': "007",
        '" a "': " a ",
        '""': "",
        "12345678901234567890123": "12345678901234567890123",
        "9" * 40: "9" * 40,
        "-1e400": "-1e400",
        f'"\\" :{"9" * 40},"': f'" :{"9" * 40},',
    },
    BOOLEAN: {"true": True, '"false"': False, '"yes"': None, '"TRUE"': None, "1": None},
    MONEY: {
        "2.675": Decimal("2.68"),
        '"-0.005"': Decimal("-0.01"),
        "1e2": Decimal("100.00"),
        '"1e00002"': Decimal("100.00"),
        "1e-99999999999": Decimal("0.00"),
        "1e99999999999": None,
        "0.004" + "9" * 40: Decimal("0.00"),
        '"9999999999999999.99"': Decimal("9999999999999999.99"),
        '"9999999999999999.995"': None,
        '"12,50"': None,
        '"$4.99"': None,
        '"٥"': None,
        '"NaN"': None,
        '""': None,
        "true": None,
        '{"value": 1}': None,
    },
    COUNT: {
        '"5.0"': 5,
        "2.5": 3,
        "-2.5": -3,
        "2.499": 2,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    TIMESTAMP: {
        "1709251199999": datetime(2024, 2, 29, 23, 59, 59, 999000),
        '"-1"': datetime(1969, 12, 31, 23, 59, 59, 999000),
        str(10**17): None,
        '"2024-02-29"': None,
    },
    DATE: {
        "1709251199999": date(2024, 2, 29),
        "-1": date(1969, 12, 31),
        str(-(10**17)): None,
    },
}


def test_parse_lines_accepts_only_one_complete_json_object(spark):
    lines = spark.createDataFrame(
        [(text, text) for text in EXPECTED_LINE_OUTCOMES], "text string, doc string"
    )
    assert (
        dict(parse_lines(lines).select("text", "outcome").collect())
        == EXPECTED_LINE_OUTCOMES
    )


@pytest.mark.parametrize(
    "data_type", CONVERSION_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_values_cast_to_target_type_or_null(spark, data_type):
    expected = CONVERSION_CASES[data_type] | {"null": None}
    lines = [(text, f'{{"V": 9, "v": {text}}}') for text in expected]
    parsed = documents(
        parse_lines(spark.createDataFrame(lines, "text string, doc string"))
    )
    assert (
        dict(
            extract_typed_rows(parsed, [Field("v", "v", data_type)], ["text"]).collect()
        )
        == expected
    )


def test_zero_money_scale_rounds_to_whole_units(spark, make_data):
    items = [{"finalPrice": price} for price in ("2.50", "0.495", -1.5)]
    data_dir = make_data(
        receipt_docs=make_raw_line_rows(document("r", rewardsReceiptItemList=items))
    )
    result = normalize_receipt_items(spark, data_dir, money_scale=0)
    assert_rows_equal(result.select("final_price"), [(3,), (0,), (-2,)])


def test_landing_preserves_full_documents_and_unparsed_lines(
    spark, make_data, output_dir
):
    valid_json = (
        '{"":0,"ROLE":"b","_id":{"$oid":"u"},"extra":[1,{"deep":null}],"role":"a"}'
    )
    data_dir = make_data(user_docs=make_raw_line_rows(valid_json, '{"cut', " "))
    json_landing(spark, data_dir, output_dir=output_dir)
    landing = Warehouse(spark, output_dir).read("users_landing")
    assert_rows_equal(
        landing.selectExpr("outcome", "file_name", "doc", "to_json(document)"),
        [
            ("landed", "day.json", None, valid_json),
            ("rejected", "day.json", '{"cut', None),
            ("blank", "day.json", " ", None),
        ],
    )


def test_landing_preserves_oversized_numbers_and_raw_line(spark, make_data, output_dir):
    line = f'{{"a":[1.5,{"7" * 40}],"b":"x,1e400]","c":1e400}}'
    json_landing(
        spark, make_data(brand_docs=make_raw_line_rows(line)), output_dir=output_dir
    )
    assert_rows_equal(
        Warehouse(spark, output_dir)
        .read("brands_landing")
        .selectExpr("doc", "to_json(document)"),
        [(line, f'{{"a":[1.5,"{"7" * 40}"],"b":"x,1e400]","c":"1e400"}}')],
    )


def test_strict_load_fails_before_writing_landing_tables(spark, make_data, output_dir):
    valid_dir = make_data(user_docs=make_raw_line_rows(document("u"), ""))
    json_landing(spark, valid_dir, output_dir=output_dir, strict=True)
    malformed_dir = make_data(receipt_docs=make_raw_line_rows("oops", first_id=7))
    with pytest.raises(RejectedLineError, match="line 7 of day.json"):
        json_landing(spark, malformed_dir, output_dir=output_dir, strict=True)
    assert Warehouse(spark, output_dir).read("users_landing").count() == 2


def test_reload_overwrites_previous_load(spark, make_data, output_dir):
    for user_id in ("old", "new"):
        data_dir = make_data(
            user_docs=make_raw_line_rows(document(user_id), document(user_id))
        )
        normalize_users(spark, data_dir, output_dir=output_dir)
    assert [row["user_id"] for row in read_rows(output_dir, "users")] == ["new", "new"]


def test_cast_failures_include_only_non_null_invalid_values(spark, make_data):
    receipt = document(
        "r",
        totalSpent="1.005",
        pointsEarned=None,
        dateScanned="2024-01-01",
        modifyDate={"$date": 10**18},
        rewardsReceiptItemList=["void", {"finalPrice": [1], "needsReview": 0}],
    )
    assert_rows_equal(
        json_cast_failures(spark, make_data(receipt_docs=make_raw_line_rows(receipt))),
        [
            ("receipts", 1, 0, "modify_date"),
            ("receipt_items", 1, 2, "final_price"),
            ("receipt_items", 1, 2, "needs_review"),
        ],
    )
