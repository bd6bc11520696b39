"""Column expressions on edge values: checked casts, the type rule, null tokens, labels."""

import pytest
from pyspark.sql import functions as F

from tripwright.functions.labels import zone_label
from tripwright.functions.values import (
    PANDAS_NULL_TOKENS,
    checked_bigint,
    checked_double,
    infer_type,
    null_tokens_to_null,
    type_evidence,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_whole_numbers_in_any_spelling_become_bigint(spark):
    df = one_column(spark, ["7", "-5", "+3", "1.0", "2.000", ".0", "1e3", None])
    assert [r[0] for r in df.select(checked_bigint(F.col("v"), "v")).collect()] == [7, -5, 3, 1, 2, 0, 1000, None]


@pytest.mark.parametrize("bad", ["1.5", "abc", "0x10"])
def test_fractions_and_text_fail_an_integer_column(spark, bad):
    with pytest.raises(Exception, match="not a whole number"):
        one_column(spark, ["1", bad]).select(checked_bigint(F.col("v"), "v")).collect()


def test_doubles_accept_numbers_and_reject_text(spark):
    df = one_column(spark, [".20", "16.5", "-3", "1e-2", None])
    assert [r[0] for r in df.select(checked_double(F.col("v"), "v")).collect()] == [0.2, 16.5, -3.0, 0.01, None]
    with pytest.raises(Exception, match="not a number"):
        one_column(spark, ["x1"]).select(checked_double(F.col("v"), "v")).collect()


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "2", None], "bigint"),
        (["1", "2.0"], "double"),
        ([None, None], "double"),
        (["1", "N"], "string"),
        (["-4", "+7"], "bigint"),
    ],
)
def test_type_rule(spark, values, expected):
    df = one_column(spark, values)
    found = df.agg(*type_evidence(F.col("v"), "v")).first().asDict()
    assert infer_type(found, "v").simpleString() == expected


def test_every_pandas_token_is_null_and_other_text_stays(spark):
    kept = ["n/a ", "Na", "nil", "0", " "]
    df = one_column(spark, list(PANDAS_NULL_TOKENS) + kept)
    got = [r[0] for r in df.select(null_tokens_to_null(F.col("v"))).collect()]
    assert got == [None] * len(PANDAS_NULL_TOKENS) + kept


def test_label_keeps_the_slash(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(zone_label("x", "y")).collect()] == ["a/b", "/b", "a/", "/"]
