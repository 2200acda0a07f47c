"""Outcomes of made-up message payloads, most of them damaged."""

from __future__ import annotations

import pytest

from keyloom.functions.messages import decode_payloads
from keyloom.operators.sketches import approx_distinct_by_group

GOOD = '{"first_name":"A","state":"QZ","product":"p","city":"c","amount":1.5}'


@pytest.mark.parametrize(("payload", "outcome"), [
    (GOOD, "valid"), (f" {GOOD}\n", "valid"), (GOOD + '{"a":1}', "not_json"), (GOOD + " xyz", "not_json"),
    (f"{GOOD},{GOOD}", "not_json"), (GOOD.replace('"', "'"), "not_json"), (GOOD.replace("1.5", "NaN"), "not_json"),
    ('{"first_name":"A"} xyz', "not_json"), ('{"first_name":"A"}', "missing_field"), (f"[{GOOD}]", "not_object"),
    (GOOD + "]", "not_json"), (GOOD + "] junk", "not_json"), (GOOD + " ] " + GOOD, "not_json"), ("12] x", "not_json"), ("[1]]", "not_json"),
    (GOOD.replace("1.5", '[{"a":1} ]'), "valid"), (GOOD.replace("1.5", '"}]"'), "valid"),
    ("12", "not_object"), ("", "not_json"), (GOOD[:-3], "not_json")])
def test_outcome(spark, payload, outcome):
    rows = spark.createDataFrame([(payload.encode(),)], "payload binary")
    assert decode_payloads(rows).first().outcome == outcome


def test_field_texts(spark):
    payloads = ['{"first_name":12.0,"state":null,"product":{"x":1,"x":2},"city":"a","city":true,"amount":"5"}',
                '{"first_name":"A","state":"","product":[1, 2.0],"city":"b","city":null,"amount":5}', '{"city":null,"state":7}',
                "{'first_name':1,'state':2,'product':3,'city':4}"]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "i int, payload binary")
    found = decode_payloads(rows).orderBy("i").select("outcome", "first_name", "state", "product", "city", "last_name", "amount").collect()
    assert [tuple(r) for r in found] == [
        ("valid", "12.0", "null", '{"x":1,"x":2}', "true", None, None), ("valid", "A", "", "[1,2.0]", "null", None, 5.0),
        ("missing_field", None, "7", None, "null", None, None), ("not_json", None, None, None, None, None, None)]


def test_groups_without_values_have_an_estimate(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "path string, key string")
    found = {r.path: r.distinct_keys for r in approx_distinct_by_group(rows, "key", "path").collect()}
    assert {k: round(v) for k, v in found.items()} == {"a": 2, "b": 0, None: 2}


def test_amounts_beyond_a_double_do_not_count(spark):
    rows = spark.createDataFrame([(GOOD.replace("1.5", x).encode(),) for x in ("1e999", "-1e999", "1e3")], "payload binary")
    assert [(r.outcome, r.amount) for r in decode_payloads(rows).collect()] == [("valid", None), ("valid", None), ("valid", 1000.0)]
