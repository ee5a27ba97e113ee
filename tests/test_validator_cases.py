"""Edge cases of the validator under the batch and stream rules, one small record each."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import dataclasses

from recordsmith.operators.validate import BATCH, STREAM, conform
from recordsmith.plans.schema import parse_schema_document
from recordsmith.session import prepare

# An order-shaped schema that uses every type and mode.
ORDER_SCHEMA = """{"fields": [
 {"name": "order_id", "type": "INTEGER", "mode": "REQUIRED"},
 {"name": "placed_at", "type": "TIMESTAMP", "mode": "NULLABLE"},
 {"name": "placed_on", "type": "DATE", "mode": "NULLABLE"},
 {"name": "written", "type": "DATETIME", "mode": "NULLABLE"},
 {"name": "total", "type": "NUMERIC", "mode": "NULLABLE"},
 {"name": "price", "type": "FLOAT", "mode": "NULLABLE"},
 {"name": "rush", "type": "BOOLEAN", "mode": "NULLABLE"},
 {"name": "note", "type": "STRING", "mode": "NULLABLE"},
 {"name": "part_ids", "type": "INTEGER", "mode": "REPEATED"},
 {"name": "categories", "type": "STRING", "mode": "REPEATED"},
 {"name": "items", "type": "RECORD", "mode": "REPEATED", "fields": [
    {"name": "qty", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "price", "type": "FLOAT", "mode": "NULLABLE"}]},
 {"name": "ship", "type": "RECORD", "mode": "NULLABLE", "fields": [
    {"name": "city", "type": "STRING", "mode": "REQUIRED"}]},
 {"name": "extra", "type": "GEOGRAPHY", "mode": "NULLABLE"}
]}"""
FIELDS = parse_schema_document(ORDER_SCHEMA)
LEGACY = dataclasses.replace(STREAM, name="stream-legacy", legacy_nulls=True)
FULL = ('"order_id":1,"placed_at":1,"written":"2018-7-7 2:9:1","total":1,"price":1,'
        '"part_ids":[1],"categories":[],"items":[]')

# (record text, rules, expected error code, expected path, {field: expected value})
CASES = [
    ("", BATCH, "MALFORMED_JSON", None, {}),
    ('{"order_id":1} x', BATCH, "MALFORMED_JSON", None, {}),
    ("{'order_id':1}", BATCH, "MALFORMED_JSON", None, {}),
    ('{"order_id":1}]', BATCH, "MALFORMED_JSON", None, {}),
    ('{"order_id":NaN}', BATCH, "MALFORMED_JSON", None, {}),
    ("null", BATCH, "NOT_AN_OBJECT", None, {}),
    ("5", BATCH, "NOT_AN_OBJECT", None, {}),
    ("[1]", BATCH, "NOT_AN_OBJECT", None, {}),
    (' \t{"order_id":1}\r', BATCH, None, None, {"order_id": 1}),
    ('{"order_id":1,"order_id":2}', BATCH, None, None, {"order_id": 2}),
    ('{"order_id":"x","price":"y"}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{"order_id":""}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{}', BATCH, "MISSING_REQUIRED", "order_id", {}),
    ('{"order_id":null}', BATCH, "MISSING_REQUIRED", "order_id", {}),
    ('{"order_id":4.7}', BATCH, None, None, {"order_id": 4}),
    ('{"order_id":-4.7}', BATCH, None, None, {"order_id": -4}),
    ('{"order_id":true}', BATCH, None, None, {"order_id": 1}),
    ('{"order_id":" 5 "}', BATCH, None, None, {"order_id": 5}),
    ('{"order_id":"5.0"}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{"order_id":[1]}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{"order_id":12345678901234567890}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{"order_id":1,"price":"1e3"}', BATCH, None, None, {"price": 1000.0}),
    ('{"order_id":1,"price":"1d"}', BATCH, "BAD_VALUE", "price", {}),
    ('{"order_id":1,"price":1e400}', BATCH, "BAD_VALUE", "price", {}),
    ('{"order_id":1,"rush":"TRUE"}', BATCH, None, None, {"rush": True}),
    ('{"order_id":1,"rush":" true"}', BATCH, "BAD_VALUE", "rush", {}),
    ('{"order_id":1,"rush":1}', BATCH, "BAD_VALUE", "rush", {}),
    ('{"order_id":1,"rush":"yes"}', STREAM, None, None, {"rush": False}),
    ('{"order_id":1,"rush":null}', STREAM, None, None, {"rush": None}),
    ('{"order_id":1,"placed_at":1531001351.5}', BATCH, None, None,
     {"placed_at": dt.datetime(2018, 7, 7, 22, 9, 11, 500000)}),
    ('{"order_id":1,"placed_at":1531001351000}', BATCH, "BAD_VALUE", "placed_at", {}),
    ('{"order_id":1,"placed_at":"2018-07-07T22:09:11"}', BATCH, None, None,
     {"placed_at": dt.datetime(2018, 7, 7, 22, 9, 11)}),
    ('{"order_id":1,"placed_at":"2018-07-07T22:09:11"}', STREAM, "BAD_VALUE", "placed_at", {}),
    ('{"order_id":1,"written":"2018-7-7 2:9:1"}', STREAM, None, None, {"written": dt.datetime(2018, 7, 7, 2, 9, 1)}),
    ('{"order_id":1,"written":"2018-02-30 00:00:00"}', STREAM, "BAD_VALUE", "written", {}),
    ('{"order_id":1,"written":"2018-07-07 22:09:11Z"}', BATCH, "BAD_VALUE", "written", {}),
    ('{"order_id":1,"written":1531001351}', BATCH, "BAD_VALUE", "written", {}),
    ('{"order_id":1,"placed_on":"2021-4-3"}', BATCH, None, None, {"placed_on": dt.date(2021, 4, 3)}),
    ('{"order_id":1,"placed_on":"2021-04-31"}', BATCH, "BAD_VALUE", "placed_on", {}),
    ('{"order_id":1,"categories":"A, B ,,C"}', BATCH, None, None, {"categories": ["A", "B", "C"]}),
    ('{"order_id":1,"categories":" , "}', BATCH, None, None, {"categories": []}),
    ('{"order_id":1,"categories":[" A ",""]}', BATCH, None, None, {"categories": [" A ", ""]}),
    ('{"order_id":1,"part_ids":"1,2"}', BATCH, "EXPECTED_LIST", "part_ids", {}),
    ('{"order_id":1,"part_ids":{"a":1}}', BATCH, "EXPECTED_LIST", "part_ids", {}),
    ('{"order_id":1,"part_ids":[1,null,"x"]}', BATCH, "BAD_VALUE", "part_ids[2]", {}),
    ('{"order_id":1,"part_ids":[1,null]}', BATCH, None, None, {"part_ids": [1, None]}),
    ('{"order_id":1,"items":[{"qty":1},{}]}', BATCH, "MISSING_REQUIRED", "items[1].qty", {}),
    ('{"order_id":1,"items":[null]}', BATCH, "EXPECTED_RECORD", "items[0]", {}),
    ('{"order_id":1,"items":[{"qty":"2","price":"x"}]}', BATCH, "BAD_VALUE", "items[0].price", {}),
    ('{"order_id":1,"ship":"{\\"city\\":\\"x\\"}"}', BATCH, "EXPECTED_RECORD", "ship", {}),
    ('{"order_id":1,"ship":{}}', BATCH, "MISSING_REQUIRED", "ship.city", {}),
    ('{"order_id":1,"ship":{"city":""}}', BATCH, None, None, {"ship": {"city": ""}}),
    ('{"order_id":1,"note":true,"extra":{"lat":1.5}}', BATCH, None, None, {"note": "true", "extra": '{"lat":1.5}'}),
    ('{"order_id":1,"total":"12.5"}', BATCH, None, None, {}),
    ('{"order_id":"x","ship":5}', BATCH, "BAD_VALUE", "order_id", {}),
    ('{"body":{"order_id":7}}', STREAM, None, None, {"order_id": 7}),
    ('{"body":{"order_id":7}}', BATCH, "MISSING_REQUIRED", "order_id", {}),
    ('{"body":"{\\"order_id\\":7}","order_id":3}', STREAM, None, None, {"order_id": 3}),
    ("{" + FULL + "}", LEGACY, None, None, {"note": "None", "rush": False, "extra": None, "placed_on": None}),
    ("{" + FULL + ',"note":null,"rush":null}', LEGACY, None, None, {"note": "None", "rush": False}),
    ("{" + FULL.replace('"price":1,', "") + "}", LEGACY, "BAD_VALUE", "price", {}),
    ("{" + FULL.replace('"part_ids":[1],', "") + "}", LEGACY, "EXPECTED_LIST", "part_ids", {}),
    ("{" + FULL.replace('"price":1,', "") + "}", STREAM, None, None, {"price": None, "note": None, "rush": None}),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Validate every case in one job per rule set; results keyed by case number."""
    prepare(spark)
    out = {}
    for rules in (BATCH, STREAM, LEGACY):
        rows = [(i, t) for i, (t, r, *_rest) in enumerate(CASES) if r is rules]
        df = spark.createDataFrame(rows, "case int, value string")
        for r in conform(df, FIELDS, rules).select("case", "error", "record").collect():
            out[r["case"]] = r
    return out


@pytest.mark.parametrize("n", range(len(CASES)), ids=[c[0][:40] or "empty" for c in CASES])
def test_case(outcomes, n):
    text, rules, code, path, values = CASES[n]
    row = outcomes[n]
    got_code = row["error"]["code"] if row["error"] else None
    got_path = row["error"]["path"] if row["error"] else None
    assert (got_code, got_path) == (code, path), text
    if code is None:
        rec = row["record"].asDict(recursive=True)
        for k, v in values.items():
            assert rec[k] == v, (k, rec[k], v)
    else:
        assert row["record"] is None


def test_encoding_failure_is_reported(spark):
    prepare(spark)
    # Made-up payloads for the test: one invalid UTF-8 byte sequence and one valid record.
    df = spark.createDataFrame([(bytearray(b'{"order_id":\xff}'),), (bytearray(b'{"order_id":1}'),)], "data binary")
    rows = conform(df, FIELDS, STREAM, text_col="data", binary=True).select("error.code").collect()
    assert sorted([r[0] for r in rows], key=str) == ["BAD_ENCODING", None] or \
        sorted([str(r[0]) for r in rows]) == ["BAD_ENCODING", "None"]


def test_one_row_out_per_row_in(spark):
    prepare(spark)
    texts = [c[0] for c in CASES]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    c = conform(df, FIELDS, BATCH)
    assert c.count() == len(texts)
    valid = c.where(F.col("error").isNull()).count()
    rejected = c.where(F.col("error").isNotNull()).count()
    assert valid + rejected == len(texts)


def test_plan_parses_once_without_python_or_shuffle(spark):
    prepare(spark)
    df = spark.createDataFrame([('{"order_id":1}',)], "value string")
    c = conform(df, FIELDS, BATCH).where(F.col("error").isNull())
    plan = c._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("parseJson") == 1
