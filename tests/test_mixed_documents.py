"""Collections whose fields change type: every value comes back as it went in."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.sources.mixed_documents import field_types, read_mixed_documents, store_mixed_documents
from tallyframe.sources.store import FolderStore

VALUES = [
    ("number", 7), ("number", -2.5), ("number", 2**62), ("number", 1e300), ("text", "7"), ("text", ""), ("text", "é \"q\"\n"), ("boolean", True),
    ("boolean", False), ("list", []), ("list", [1, "a", None, {"b": [2.25]}]), ("object", {}), ("object", {"level": 7, "Level": "x"}), ("null", None),
]


def test_every_value_keeps_its_type(spark, scratch):
    # Documents made up for the test; field "rare" is a list in one of them alone.
    pick = random.Random(2)
    documents, want = [{}], Counter()
    for i in range(400):
        chosen = {name: pick.choice(VALUES) for name in ("temp", "Temp", "a.b", "") if pick.random() < 0.7}
        chosen["rare"] = ("list", [1]) if i == 321 else ("number", i)
        documents.append({name: value for name, (_, value) in chosen.items()})
        want.update((name, kind) for name, (kind, _) in chosen.items())
    export = os.path.join(scratch, "export")
    os.mkdir(export)
    for part in range(3):
        with open(f"{export}/{part}.json", "w") as lines:
            lines.writelines(json.dumps(d) + "\n" for d in documents[part::3])
    store = FolderStore(scratch)
    report = store_mixed_documents(spark, export, store, "readings")
    assert {(r.field, r.type): r.documents for r in report.collect()} == want and want["rare", "list"] == 1
    stored = [json.loads(r[0]) for r in store.read(spark, "readings").select(F.to_json("document")).collect()]
    as_text = [sorted(json.dumps(d, sort_keys=True) for d in side) for side in (documents, stored)]
    assert as_text[0] == as_text[1]


def test_a_line_that_is_not_json_stops_the_job(spark, scratch):
    with open(f"{scratch}/broken.json", "w") as lines:
        lines.write('{"a": 1}\n{"a": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        field_types(read_mixed_documents(spark, f"{scratch}/broken.json")).collect()
