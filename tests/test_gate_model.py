"""The Spark gate agrees record by record with the plain-Python model."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from brute_force import judge_all
from cellgate.plans.verdict_reports import quality_gate_verdicts


def _rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_verdicts_match_model(spark, request, which):
    root = request.getfixturevalue(which)
    expected = judge_all(_rows(root, "change_messages"), _rows(root, "monitored_tables"), _rows(root, "rule_specs"))
    got = {
        (r.topic, r.kafka_partition, r.kafka_offset): r
        for r in quality_gate_verdicts(spark, root).collect()
    }
    assert set(got) == set(expected)
    mismatches = []
    for key, want in expected.items():
        row = got[key]
        for col in ("stage", "success", "rules_version", "error_fields", "error_count", "table_name", "opcode"):
            if getattr(row, col) != want[col]:
                mismatches.append((key, col, getattr(row, col), want[col]))
    assert not mismatches[:20], mismatches[:20]
