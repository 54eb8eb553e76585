"""Reports agree with the plain-Python model and keep their laws."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

from brute_force import judge_all
from cellgate.plans import verdict_reports as ver


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def model(sf001):
    return judge_all(_rows(sf001, "change_messages"), _rows(sf001, "monitored_tables"), _rows(sf001, "rule_specs"))


def test_counts_match_model(spark, sf001, model):
    got = {r.table_name: r.rejects for r in ver.rejects_by_table(spark, sf001).collect()}
    want = collections.Counter(v["table_name"] for v in model.values() if not v["success"])
    assert got == dict(want)
    got = {(r.table_name, r.stage): r.records for r in ver.stage_counts(spark, sf001).collect()}
    assert got == dict(collections.Counter((v["table_name"], v["stage"]) for v in model.values()))


def test_laws(spark, sf001, model):
    counts = {r.verdict: r.records for r in ver.verdict_counts(spark, sf001).collect()}
    assert sum(counts.values()) == len(model)
    total = ver.reject_total(spark, sf001).first().rejects
    assert total == counts.get("invalid", 0)
    assert sum(r.rejects for r in ver.rejects_by_primary_error(spark, sf001).collect()) == total
    for r in ver.quality_stats_hourly(spark, sf001).collect():
        assert r.valid_count + r.invalid_count == r.total_count
        assert 0 <= r.invalid_rate <= 100
    top = ver.top_reject_tables(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [r.rejects for r in top] == sorted((r.rejects for r in top), reverse=True)
