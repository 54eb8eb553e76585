"""Rule and gate golden cases on small rows built here (all values made up)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellgate.operators.envelope import decode_messages, first_records
from cellgate.operators.rules import rule_code

RULES = {
    "sex": {"rule_type": "enum", "allowed_values": ["男", "女"]},
    "age": {"rule_type": "range", "min_value": 0.0, "max_value": 120.0},
    "tel": {"rule_type": "regex", "pattern": "^1[3-9][0-9]{9}$"},
    "name": {"rule_type": "length", "min_length": 2, "max_length": 20},
    "nn": {"rule_type": "not_null"},
}
RULE_STRUCT = ("struct<rule_type:string,allowed_values:array<string>,min_value:double,max_value:double,"
               "pattern:string,min_length:int,max_length:int>")


def _code(spark, rule: dict, value):
    full = {k: None for k in ("rule_type", "allowed_values", "min_value", "max_value", "pattern", "min_length",
                              "max_length")}
    full.update(rule)
    df = spark.createDataFrame([(full, value)], f"r {RULE_STRUCT}, v string")
    return df.select(rule_code(F.col("r"), F.col("v")).alias("c")).first()["c"]


@pytest.mark.parametrize("rule,value,expected", [
    ("sex", None, None), ("sex", " 男 ", None), ("sex", "", None), ("sex", "M", "enum"), ("sex", "\t", None),
    ("age", "0", None), ("age", "120", None), ("age", "42", None), ("age", "-5", "below_min"),
    ("age", "120.9", "above_max"), ("age", "12.5", None), ("age", "abc", "not_numeric"),
    ("age", "true", "not_numeric"), ("age", "NaN", None), ("age", "Infinity", "above_max"),
    ("age", "1d", "not_numeric"), ("age", "inf", "not_numeric"), ("age", "１２", "not_numeric"),
    ("age", "1e2", None), ("age", " 7 ", None),
    ("tel", " 13812345678 ", None), ("tel", "12345678901", "regex"), ("tel", "138123456789", "regex"),
    ("name", "a ", None), ("name", "a", "too_short"), ("name", "😀", None), ("name", "x" * 21, "too_long"),
    ("nn", "anything", None),
])
def test_rule_codes(spark, rule, value, expected):
    assert _code(spark, RULES[rule], value) == expected


def _message(**record):
    return json.dumps({"data": [record]}, ensure_ascii=False)


# Made-up change messages covering every decoding outcome.
MESSAGES = [
    ("null-value", None),
    ("blank", "   "),
    ("json-null", "null"),
    ("empty-object", "{}"),
    ("empty-data", '{"data":[]}'),
    ("top-array", '[{"data":[]}]'),
    ("data-string", '{"data":"x"}'),
    ("data-null-element", '{"data":[null]}'),
    ("truncated", '{"data":[{"databasename":"crm","tablename":"t"'),
    ("second-not-object", '{"data":[{"databasename":"d","tablename":"t","opcode":"I","allfields":{"afterData":{}}},5]}'),
    ("v1-dialect", _message(databasename="d", tablename="t", opcode="U",
                            allfields={"after_data": {"a": {"type": "x", "value": 1.5}}})),
    ("repeated-cell", '{"data":[{"databasename":"d","tablename":"t","opcode":"I","allfields":{"afterData":'
                      '{"a":{"value":"first"},"a":{"value":"last"},"b":null,"c":{"value":null},"d":{"value":true}}}}]}'),
]


def test_decode_outcomes(spark):
    ts = datetime(2026, 3, 2)
    df = spark.createDataFrame([(k, v, ts) for k, v in MESSAGES], "k string, v string, kafka_ts timestamp_ntz")
    rows = {r.k: r for r in first_records(decode_messages(df, "v")).collect()}
    for k in ("null-value", "blank", "top-array", "data-string", "data-null-element", "truncated"):
        assert rows[k].decoded is False, k
        assert rows[k].table_name is None
    for k in ("json-null", "empty-object", "empty-data"):
        assert rows[k].decoded is True and rows[k].record_count == 0, k
    assert rows["second-not-object"].decoded is True and rows["second-not-object"].record_count == 2
    assert rows["second-not-object"].after == {}
    assert rows["v1-dialect"].dialect == "v1" and rows["v1-dialect"].after == {"a": "1.5"}
    assert rows["repeated-cell"].after == {"a": "last", "d": "true"}


def test_final_line_separators_and_crossed_bounds(spark):
    from pyspark.sql import functions as F

    from cellgate.operators.rules import rule_codes

    schema = ("rule_type string, allowed_values array<string>, min_value double, max_value double, pattern string, min_length int, max_length int")
    df = spark.createDataFrame([(("range", None, 10.0, 5.0, None, None, None), v) for v in ("12\u2028", "12\u0085", "7", "12")], f"r struct<{schema}>, v string")
    got = [r.c for r in df.select(rule_codes(F.col("r"), F.col("v")).alias("c")).collect()]
    assert got == [["not_numeric"], ["not_numeric"], ["below_min", "above_max"], ["above_max"]]
