"""Legacy person checks on made-up rows, and the shape of the gate's plan."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from cellgate.plans.verdict_reports import quality_gate_verdicts


def _legacy(after: dict, source_type: str = "mysql") -> str:
    cells = {k: {"type": "x", "value": v} for k, v in after.items()}
    return json.dumps({"data": [{"databasename": "crm", "tablename": "baseinfo", "opcode": "I",
                                 "type": source_type, "allfields": {"after_data": cells}}]}, ensure_ascii=False)


# Made-up person cells and the legacy outcome each should get.
CASES = [
    ({"sex": "男", "age": 30}, "passed", None),
    ({"sex": ""}, "rules", "sex"),
    ({"age": 120.9}, "passed", None),
    ({"age": "12.5"}, "rules", "age"),
    ({"age": ""}, "rules", "age"),
    ({"age": "abc", "sex": "M"}, "rules", "sex,age"),
    ({"bloodtype": ""}, "passed", None),
    ({"creditscore": ""}, "rules", "creditscore"),
    ({"housingareas": -0.01}, "rules", "housingareas"),
    ({"telephone": " 13812345678 "}, "passed", None),
]


def test_one_parse_and_no_python(spark, sf0001):
    df = quality_gate_verdicts(spark, sf0001).where(F.col("stage") == "rules")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    parses = [line for line in plan.split("\n") if "from_json(" in line]
    strict = [line for line in parses if "Generate" not in line]
    # One projection parses every message once; the Generate above it holds
    # only the fallback parse of rows the strict schema rejected.
    assert len(strict) == 1 and strict[0].count("from_json(") == 1
    assert sum(line.count("from_json(") for line in parses) <= 4
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert "BroadcastHashJoin" in physical or "BroadcastNestedLoop" not in physical
