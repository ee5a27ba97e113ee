"""The DataFrame validator against a plain-Python statement of the same rules, line by line."""

import json
import math

import pandas as pd
import pytest

from recordsmith.operators.validate import BATCH, conform
from recordsmith.plans.ingest import BUSINESS_SCHEMA, REVIEW_SCHEMA
from recordsmith.plans.schema import schema_for
from recordsmith.session import prepare
from tests import pyrules

COMPARED = ["business_id", "stars", "review_count", "is_open", "latitude", "categories", "attributes"]


def _fields_json(base, path):
    schemas = pd.read_parquet(f"{base}/schema_files.parquet")
    doc = json.loads(schemas.loc[schemas.path == path, "content"].iloc[0])
    return doc["fields"] if isinstance(doc, dict) else doc


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,schema_path", [("business_lines", BUSINESS_SCHEMA), ("review_lines", REVIEW_SCHEMA)])
def test_batch_rules_match_python(spark, data_root, scale, table, schema_path):
    base = str(data_root / scale)
    prepare(spark)
    fields = schema_for(spark, spark.read.parquet(f"{base}/schema_files.parquet"), schema_path)
    lines = spark.read.parquet(f"{base}/{table}.parquet")
    got = {
        (r["source_file"], r["line_no"]): r
        for r in conform(lines, fields, BATCH).select(
            "source_file", "line_no", "error.code", "error.path", "record").collect()
    }
    pdf = pd.read_parquet(f"{base}/{table}.parquet")
    jfields = _fields_json(base, schema_path)
    assert len(got) == len(pdf)
    for row in pdf.itertuples():
        code, path, rec = pyrules.validate(jfields, row.value)
        g = got[(row.source_file, row.line_no)]
        assert (g["code"], g["path"]) == (code, path), (row.value, g["code"], g["path"], code, path)
        if rec is None:
            continue
        typed = g["record"].asDict(recursive=True)
        for name in COMPARED:
            if name in rec and name != "attributes":
                assert _same(typed[name], rec[name]), (name, row.value, typed[name], rec[name])
        if "attributes" in rec and rec["attributes"] is not None:
            want = rec["attributes"]
            have = typed["attributes"]
            assert have["RestaurantsTakeOut"] == want["RestaurantsTakeOut"]
            assert _same(have["BusinessParking"], want["BusinessParking"])
