"""Reports without SQL of their own against plain recounts of the same tables."""

import json
import re
from collections import Counter, defaultdict

import pandas as pd

from recordsmith.plans import history, ingest
from recordsmith.sources import tables


def test_city_spellings(spark, both_scales):
    spellings, rows = defaultdict(set), Counter()
    for r in tables.read_input(spark, both_scales, "business_history").select("state", "city").collect():
        key = re.sub(r"\s+", " ", (r.city or "").strip()).lower()
        if key:
            spellings[r.state, key].add(r.city)
            rows[r.state, key] += 1
    want = {k: (sorted(s, key=str.encode), rows[k]) for k, s in spellings.items() if len(s) > 1}
    got = history.city_name_variants(spark, both_scales).collect()
    assert {(r.state, r.city_key): (r.spellings, r.business_rows) for r in got} == want and len(got) == len(want) > 0


def test_undeclared_attributes(spark, both_scales):
    declared = {f.name for f in next(f for f in ingest.business_fields(spark, both_scales) if f.name == "attributes").fields}
    want = Counter()
    for line in pd.read_parquet(f"{both_scales}/business_lines.parquet").value:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        attributes = record.get("attributes") if isinstance(record, dict) else None
        if isinstance(attributes, dict):
            want.update(set(attributes) - declared)
    got = ingest.nested_undeclared_attributes(spark, both_scales).collect()
    assert {r[0]: r[1] for r in got} == want and want
