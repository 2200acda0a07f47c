"""Golden cases for the parsing rules, run through Spark expressions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keyloom.operators.ingest import ingest_json
from keyloom.functions.parsing import int32_value, pair_fields, split_lines, split_records, token_count
from keyloom.operators.route import keyword_route
from keyloom.operators.transform import add_constant


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("r")).first()["r"]


# The parsing inputs below are made up for the test, malformed ones on purpose.
@pytest.mark.parametrize("text,want", [
    ("12", 12), ("+12", 12), ("007", 7), ("-0", 0), ("-2147483648", -2147483648),
    ("2147483647", 2147483647), (" 12", None), ("12 ", None), ("12\n", None), ("1.5", None),
    ("", None), ("2147483648", None), ("-2147483649", None), ("0x1F", None), ("1e3", None),
    ("--4", None), ("abc", None), ("١٢", None), ("99999999999999999999999", None),
])
def test_int32_rule(spark, text, want):
    assert _one(spark, int32_value, text) == want


@pytest.mark.parametrize("line,key,value", [
    ("a,b", "a", "b"), ("a,b,c", "a", "b"), ("a,,c", "a", ""), (",b", "", "b"),
    ('"a,b",c', '"a', 'b"'), ("a", None, None), ("a,", None, None), ("a,,", None, None),
    (",", None, None), ("", None, None), (" a , 1 ", " a ", " 1 "),
])
def test_pair_rule(spark, line, key, value):
    row = spark.createDataFrame([(line,)], "line string").select(
        *[c.alias(n) for n, c in zip(("ok", "k", "v"), pair_fields("line"))]).first()
    assert (row["k"], row["v"]) == (key, value)
    assert row["ok"] == (key is not None)


@pytest.mark.parametrize("body,records", [
    ("1,\n2,\n", ["1", "2"]), ("1,\n2,", ["1", "2,"]), ("1,\n2\n", ["1", "2\n"]),
    ("1,\r\n2,\r\n", ["1,\r\n2,\r\n"]), ("", []), ("5", ["5"]), ("1,\n2,\n\n", ["1", "2", "\n"]),
])
def test_record_split(spark, body, records):
    assert _one(spark, split_records, body) == records


def test_record_split_null_body(spark):
    assert _one(spark, split_records, None) is None


@pytest.mark.parametrize("body,lines", [
    ("a\nb\n", ["a", "b"]), ("a\r\nb", ["a", "b"]), ("a\rb\r", ["a", "b"]), ("\n", [""]),
    ("", []), ("a\n\nb", ["a", "", "b"]), ("a\r\r\nb", ["a", "", "b"]), ("x", ["x"]),
])
def test_line_split(spark, body, lines):
    assert _one(spark, split_lines, body) == lines


@pytest.mark.parametrize("line,want", [
    ("", 1), ("  ", 0), ("a", 1), ("a b", 2), (" a b", 3), ("a b  ", 2), (" a\tb ", 3),
    ("a\xa0b", 1), ("a\x0bb", 2), ("a\n", 1), ("\t\fa", 2), ("a  b", 2),
])
def test_token_count(spark, line, want):
    assert _one(spark, token_count, line) == want


@pytest.mark.parametrize("line,route", [
    ("Judas and God", "good"), ("Godfrey", "good"), ("God and Jesus", "good"),
    ("Jesus and Judas", "good"), ("Judas", "bad"), ("god", None), ("", None), ("GOD", None),
])
def test_keyword_routing(spark, line, route):
    assert _one(spark, keyword_route, line) == route


def test_add_ten_vector(spark):
    df = spark.createDataFrame([(1,), (-1,), (3,)], "n int")
    assert sorted(r["n"] for r in add_constant(df, "n").collect()) == [9, 11, 13]


def test_add_never_wraps(spark):
    df = spark.createDataFrame([(2147483647,)], "n int")
    assert add_constant(df, "n").first()["n"] == 2147483657


# Payloads below are made up for the test.
MESSAGES = [
    (b'{"first_name":"Ana","state":"CA","product":"p","city":"c","amount":600.5}', "valid", "CA", 600.5),
    (b'{"first_name":"Ana","state":"CA","state":"NY","product":"p","city":"c"}', "valid", "NY", None),
    (b'{"first_name":true,"state":null,"product":"p","city":"c","amount":"600.5"}', "valid", "null", None),
    (b'{"first_name":"A","state":" qz ","product":"p","city":"c","amount":601}', "valid", " qz ", 601.0),
    (b'{"first_name":"A","state":"CA","product":"p"}', "missing_field", None, None),
    (b'[{"first_name":"A"}]', "not_object", None, None),
    (b'"text"', "not_object", None, None),
    (b'', "not_json", None, None),
    (b'{"first_name":"A","state":"CA"', "not_json", None, None),
    (b'{"first_name":"A\xff","state":"CA","product":"p","city":"c"}', "not_json", None, None),
    (b'{"first_name":"\\u00c9mile","state":"CA","product":"p","city":"c","x":{"y":[1]}}', "valid", "CA", None),
]


@pytest.mark.parametrize("payload,outcome,state,amount", MESSAGES)
def test_message_decoding(spark, payload, outcome, state, amount):
    row = ingest_json(spark.createDataFrame([(bytearray(payload),)], "payload binary")).first()
    assert row["outcome"] == outcome
    if outcome == "valid":
        assert row["state"] == state
        assert row["amount"] == amount
        obj = json.loads(payload.decode())
        if obj.get("first_name") is True:
            assert row["first_name"] == "true"
        if "\\u00c9" in payload.decode():
            assert row["first_name"] == "Émile"
