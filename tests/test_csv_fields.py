"""Splitting records into fields, unquoting and missing-value tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.csv_fields import NULL_TOKENS, null_if_token, split_fields


def _split(spark, records):
    df = spark.createDataFrame([(r,) for r in records], "r string")
    return [row[0] for row in df.select(split_fields(F.col("r"))).collect()]


def test_plain_and_empty_fields(spark):
    assert _split(spark, ["a,b,,c", ",b", ",,", "", "a,"]) == [
        ["a", "b", "", "c"],
        ["", "b"],
        ["", "", ""],
        [""],
        ["a", ""],
    ]


def test_quoted_fields_keep_commas_quotes_and_line_breaks(spark):
    record = '"Korea, ""S""",KR,"two\nlines",'
    assert _split(spark, [record]) == [['Korea, "S"', "KR", "two\nlines", ""]]


def test_nothing_is_trimmed(spark):
    assert _split(spark, [" World , 0.125 "]) == [[" World ", " 0.125 "]]


def test_malformed_quote_is_kept_as_text(spark):
    assert _split(spark, ['"abc"def,x']) == [['"abc"def', "x"]]


def test_long_quoted_annotation(spark):
    note = ("gauge moved, " * 5000).strip()
    record = f'World,X,1990,0.1,"{note}"'
    assert _split(spark, [record])[0][4] == note


@pytest.mark.parametrize("token", ["", *NULL_TOKENS])
def test_tokens_become_null(spark, token):
    df = spark.createDataFrame([(token,)], "v string")
    assert df.select(null_if_token(F.col("v"))).first()[0] is None


@pytest.mark.parametrize("text", ["NaN ", " NA", "nil", "0", "World"])
def test_other_text_is_kept(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(null_if_token(F.col("v"))).first()[0] == text
