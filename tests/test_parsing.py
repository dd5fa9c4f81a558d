"""Tests for parsing prices, category names and JSON payloads. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from shelfrank.functions.payloads import (
    append_json_fields,
    page_length,
    parse_product_array,
)
from shelfrank.functions.values import category_name, parse_price
from shelfrank.sources.schemas import PRODUCT_ID_JSON


def evaluate_expression(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_price_accepts_only_finite_decimals(spark):
    valid = {"9.50": 9.5, " 12 ": 12.0, "-3": -3.0, "0": 0.0, "1e2": 100.0, "+.5": 0.5}
    invalid = dict.fromkeys(
        [
            None,
            "",
            "N/A",
            "NaN",
            "Infinity",
            "1e999",
            "$9.50",
            "9,50",
            "9f",
            "0x10",
            "9\n",
        ]
    )
    assert evaluate_expression(spark, parse_price, valid | invalid) == valid | invalid


def test_category_names_are_in_title_case(spark):
    slugs = ["t-shirts", "men's-3d-co-ORDS", "été-crêpe", "2for1", ""]
    expected = {
        f"https://shop.example/{slug}/list/": slug.replace("-", " ").title()
        for slug in slugs
    } | {"a/b": None}
    assert evaluate_expression(spark, category_name, expected) == expected


def test_page_length_requires_single_json_object_with_products_array(spark):
    valid = {
        '{"products": []}': 0,
        ' {"products": [null, {}]}\n': 2,
        '{"products": [{"id": "mistyped"}, 7]}': 2,
    }
    invalid = [
        None,
        "",
        "<html>",
        "[]",
        "{}",
        '{"products": {}}',
        '{"products": [{}',
        '{"products": []} {}',
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, page_length, expected) == expected


def test_type_mismatch_does_not_affect_other_array_elements(spark):
    expected = {'[{"id": 1}, {"id": "x"}, 5, {"id": 2}]': [1, None, None, 2]}
    expected |= {'[{"id": 1}, {"id"': None, '{"id": 1}': None}
    assert (
        evaluate_expression(
            spark,
            lambda content: parse_product_array(content, PRODUCT_ID_JSON).id,
            expected,
        )
        == expected
    )


def test_append_json_fields_preserves_existing_fields(spark):
    payloads = ['{"id":1,"unread":{"deep":[1.50,"é"]}}', "{}", None]
    tagged = evaluate_expression(
        spark,
        lambda text: append_json_fields(text, F.struct(F.lit(7).alias("tag"))),
        payloads,
    )
    assert [json.loads(tagged[text]) for text in payloads] == [
        json.loads(text or "{}") | {"tag": 7} for text in payloads
    ]
