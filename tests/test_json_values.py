from decimal import Decimal

from pyspark.sql import functions as F

from aisle.functions import json_values as J


def _values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = J.with_parsed(df, "t", "v")
    return [r["x"] for r in parsed.select(fn(F.col("v")).alias("x")).collect()]


def test_strict_parse_rejects_trailing_text_and_junk(spark):
    texts = ['{"a":1}', '{"a":1} trailing', '{"a":1}{"b":2}', '', 'null', '[1,2]', '<html>',
             '{"a":', ' {"a":1} ']
    got = _values(spark, texts, lambda v: v.isNull())
    assert got == [False, True, True, True, False, False, True, True, False]


def test_repeated_keys_keep_the_last(spark):
    got = _values(spark, ['{"id":1,"id":2}'], lambda v: J.as_integral(J.get(v, "$.id")))
    assert got == [2]


def test_integral_conversion(spark):
    texts = ['5', '"12"', '" 7 "', '2.5', 'true', '"abc"', '[5]', 'null', '"5.5"',
             '123456789012345678901234567890']
    got = _values(spark, texts, J.as_integral)
    assert got == [5, 12, 7, 3, None, None, None, None, None, None]


def test_decimal_conversion(spark):
    texts = ['1000', '2500.5', '"12.5"', 'true', '"x"', '{}', '1e3']
    got = _values(spark, texts, J.as_decimal)
    assert got == [Decimal("1000"), Decimal("2500.5"), Decimal("12.5"), None, None, None,
                   Decimal("1000")]


def test_truthiness_follows_python(spark):
    texts = ['null', 'false', 'true', '0', '0.0', '5', '""', '"0"', '[]', '[5]', '{}', '{"a":1}']
    got = _values(spark, texts, J.is_truthy)
    assert got == [False, False, True, False, False, True, False, True, False, True, False, True]


def test_absent_and_null_fields_differ(spark):
    df = spark.createDataFrame([('{"x":null}',), ('{}',), ('[1]',)], "t string")
    parsed = J.with_parsed(df, "t", "v").select(J.object_fields(F.col("v"), ["x"]).alias("f"))
    rows = parsed.select(F.col("f").isNull().alias("not_obj"), F.col("f.x").isNull().alias("absent"),
                         J.is_json_null(F.col("f.x")).alias("json_null")).collect()
    assert [tuple(r) for r in rows] == [(False, False, True), (False, True, False), (True, True, False)]
