"""Whole rows of the reports, against the plain-Python model of the gate."""

from __future__ import annotations

import collections
import json
import math
import os
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from brute_force import as_text, decode, java_trim, judge, parse_ts, record_fields, rule_versions
from cellgate.plans import verdict_reports as ver

KEY = ("topic", "kafka_partition", "kafka_offset")


class Model:
    """Every distinct record of a folder with its verdict and first record."""

    def __init__(self, root: str):
        def rows(name):
            return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()

        self.root = root
        self.monitored = {m["table_name"]: m for m in rows("monitored_tables")}
        self.versions = rule_versions(rows("rule_specs"))
        self.fields = rows("table_fields")
        self.records = {}
        for m in rows("change_messages"):
            key = tuple(m[k] for k in KEY)
            if key in self.records:
                continue
            ok, records = decode(m["msg_value"])
            first = record_fields(records[0]) if ok and records else dict.fromkeys(
                ("database_name", "table_name", "opcode", "record_timestamp", "after"))
            cfg = self.monitored.get(first["table_name"])
            self.records[key] = m | first | judge(m, self.monitored, self.versions) | {
                "later": records[1:] if ok else [], "keyfields": as_text(records[0].get("keyfields")) if ok and records else None,
                "configured": cfg is not None and cfg["onboarded_at"] <= m["kafka_ts"]}

    def where(self, *stages: str) -> dict:
        return {k: r for k, r in self.records.items() if r["stage"] in stages}

    @property
    def rejects(self) -> dict:
        return {k: r for k, r in self.records.items() if not r["success"]}

    def in_force(self):
        """(key, record, rule) for each applied rule of each checked record."""
        for key, r in self.where("rules", "passed").items():
            started = [v for v in self.versions.get(r["table_name"], []) if v[0] <= r["kafka_ts"]]
            for rule in started[-1][2] if started else []:
                yield key, r, rule


@pytest.fixture(scope="module", params=["sf001", "odd"])
def model(request):
    return Model(request.getfixturevalue(request.param))


def same(df, want) -> None:
    """``df`` holds exactly the rows of ``want``, repeated rows included."""
    got, want = collections.Counter(tuple(r) for r in df.collect()), collections.Counter(want)
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])


def grouped(records, key):
    out = collections.defaultdict(list)
    for r in records:
        out[key(r)].append(r)
    return out.items()


def test_hidden_records(spark, model):
    want = []
    for key, r in model.records.items():
        for index, record in enumerate(r["later"], 2):
            alone = {"msg_value": json.dumps({"data": [record]}), "kafka_ts": r["kafka_ts"]}
            v = judge(alone, model.monitored, model.versions)
            want.append((*key, index, v["table_name"], v["opcode"], v["stage"], v["error_count"]))
    same(ver.hidden_records(spark, model.root), want)


def test_reject_breakdowns(spark, model):
    rejects = model.rejects
    same(ver.rejects_by_opcode(spark, model.root), collections.Counter(r["opcode"] for r in rejects.values()).items())
    same(ver.rejects_by_day(spark, model.root), collections.Counter(r["kafka_ts"].date() for r in rejects.values()).items())
    newest = sorted(sorted(rejects), key=lambda k: rejects[k]["kafka_ts"], reverse=True)[:10]
    got = [tuple(r) for r in ver.recent_rejects(spark, model.root).collect()]
    assert got == [(*k, r["msg_key"], r["table_name"], r["opcode"], (r["after"] or {}).get("personid"), (r["after"] or {}).get("name"),
                    r["stage"], r["error_fields"], r["kafka_ts"]) for k, r in ((k, rejects[k]) for k in newest)]


def _rate(invalid: int, total: int) -> Decimal:
    return (Decimal(100 * invalid) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_hourly_statistics(spark, model):
    def stats(time):
        timed = [(time(r), r) for r in model.records.values() if time(r)]
        for (day, hour, table), rows in grouped(timed, lambda x: (x[0].date(), x[0].hour, x[1]["table_name"])):
            bad = sum(not r["success"] for _, r in rows)
            yield (day, hour, table), len(rows), bad, sum(r["kafka_ts"] - t > timedelta(hours=1) for t, r in rows)

    same(ver.quality_stats_by_source_hour(spark, model.root),
         [(*k, n, n - bad, bad, _rate(bad, n), late) for k, n, bad, late in stats(lambda r: parse_ts(r["record_timestamp"]))])
    hours = list(stats(lambda r: r["kafka_ts"]))
    hours.sort(key=lambda s: (s[0][2] is None, s[0][2] or ""))
    hours.sort(key=lambda s: s[0][:2], reverse=True)
    got = [tuple(r) for r in ver.latest_quality_stats(spark, model.root).collect()]
    assert got == [(*k, n, bad, n - bad, _rate(bad, n)) for k, n, bad, _ in hours[:10]]


def test_deletes_and_one_table(spark, model):
    deletes = {k: r for k, r in model.where("passed", "skipped", "rules").items() if r["opcode"] == "D"}
    same(ver.delete_route(spark, model.root),
         [(*k, r["table_name"], r["keyfields"], r["after"].get(r["keyfields"]), r["success"]) for k, r in deletes.items()])
    mine = {k: r for k, r in model.where("structure", "passed", "skipped", "rules").items() if r["table_name"] == "orderinfo"}
    same(ver.single_table_verdicts(spark, model.root),
         [(*k, r["msg_key"], "orderinfo", r["opcode"], r["stage"], r["success"], r["rules_version"], r["error_fields"],
           r["error_count"], r["kafka_ts"]) for k, r in mine.items()])


def _two_places(number: float) -> str:
    if math.isinf(number):
        return "Infinity" if number > 0 else "-Infinity"
    return f"{Decimal(repr(number)).quantize(Decimal('0.01'), ROUND_HALF_UP):f}"


def _failure(rule: dict, code: str, value: str) -> str:
    text, length = java_trim(value), len(value.encode("utf-16-be")) // 2
    if rule["message"] is not None:
        return rule["message"].replace("{value}", text)
    if code in ("below_min", "above_max"):
        number = _two_places(float(text.replace("Infinity", "inf")))
        low = code == "below_min"
        return f"值{number} {'小于最小值' if low else '大于最大值'}{_two_places(rule['min_value' if low else 'max_value'])}"
    return {"enum": lambda: f"值'{text}'不在允许范围内，允许值：{','.join(rule['allowed_values'])}",
            "not_numeric": lambda: f"值必须是数字类型：{value}",
            "regex": lambda: f"值'{text}'不符合格式要求：{rule['description'] or 'null'}",
            "too_short": lambda: f"长度{length} 小于最小长度{rule['min_length']}",
            "too_long": lambda: f"长度{length} 大于最大长度{rule['max_length']}"}[code]()


def test_incremental_gate(spark, model, tmp_path):
    from cellgate.plans.incremental_gate import GROUP, run_pending

    commits = pq.read_table(os.path.join(model.root, "offset_commits.parquet")).to_pylist()
    latest = {}
    for c in sorted((c for c in commits if c["group_id"] == GROUP), key=lambda c: (c["commit_ts"], c["committed_offset"])):
        latest[c["topic"], c["kafka_partition"]] = c["committed_offset"]
    want = []
    for part, rows in grouped(((k, r["success"]) for k, r in model.records.items()), lambda x: x[0][:2]):
        start = latest.get(part, min(k[2] for k, _ in rows))
        new = [(k, good) for k, good in rows if k[2] >= start]
        if new:
            valid = sum(good for _, good in new)
            want.append((*part, start, max(k[2] for k, _ in new) + 1, len(new), valid, len(new) - valid))
    out = str(tmp_path)
    same(run_pending(spark, model.root, out), want)
    before = sorted(os.listdir(tmp_path / "_verdicts"))
    assert run_pending(spark, model.root, out).isEmpty()
    assert sorted(os.listdir(tmp_path / "_verdicts")) == before
