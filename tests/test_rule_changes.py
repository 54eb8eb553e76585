"""Rule versions side by side, invalid patterns, offset ranges and late columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from brute_force import decode, judge_all, record_fields, rule_code, rule_versions
from cellgate.plans import rule_changes
from cellgate.plans.batch_gate import POISON, read_target, run_batch_gate
from cellgate.plans.context import GateRun
from cellgate.sources.sinks import target_path


def covered(spark, root):
    """Checked records with the fields each rule version rejects, from plain rows."""
    rows = {n: [r.asDict() for r in spark.read.parquet(f"{root}/{n}.parquet").collect()] for n in ("change_messages", "monitored_tables", "rule_specs")}
    monitored = {m["table_name"]: m for m in rows["monitored_tables"]}
    versions = rule_versions(rows["rule_specs"])
    messages = {(m["topic"], m["kafka_partition"], m["kafka_offset"]): m for m in rows["change_messages"]}
    for place, v in judge_all(rows["change_messages"], rows["monitored_tables"], rows["rule_specs"]).items():
        table, at = v["table_name"], messages[place]["kafka_ts"]
        if v["stage"] in ("passed", "rules") and table in monitored and monitored[table]["onboarded_at"] <= at:
            after = record_fields(decode(messages[place]["msg_value"])[1][0])["after"]
            failed = {name: {r["field_name"] for r in rules if rule_code(r, after.get(r["field_name"]))} for _, name, rules in versions.get(table, [])}
            yield table, at, v["rules_version"], failed


def test_versions_side_by_side(spark, odd):
    records, counts, fields = Counter(), defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for r in rule_changes.effective_rules(spark.read.parquet(f"{odd}/rule_specs.parquet")).collect():
        fields[r.table_name].add(r.field_name)
    names = {}
    for table, at, version, failed in covered(spark, odd):
        records[at.date(), table] += 1
        names[table] = list(failed)
        before = failed.get(version, set())
        for name, own in failed.items():
            for field in own | before:
                c = counts[at.date(), table, name, field]
                c[0] += field in own
                c[1] += field in own - before
                c[2] += field in before - own
    want = {(day, table, v, f): (n, *counts[day, table, v, f]) for (day, table), n in records.items() for v in names[table] for f in fields[table]}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rule_changes.rule_version_diff(spark, odd).collect()}
    assert got == want and any(c[2] or c[3] for c in got.values())


def test_an_invalid_pattern_stops_nothing(spark, sf0001, tmp_path):
    rules = spark.read.parquet(f"{sf0001}/rule_specs.parquet")
    broken = rules.withColumn("pattern", F.when((F.col("rule_type") == "regex") & (F.col("table_name") == "baseinfo"), "[a-").otherwise(F.col("pattern")))
    run, whole = GateRun(spark, sf0001, rules=broken), GateRun(spark, sf0001)
    assert run.config.invalid == ("[a-",) and whole.config.invalid == ()
    staged = run_batch_gate(spark, sf0001, str(tmp_path), run=run).staged
    key = ["topic", "kafka_partition", "kafka_offset"]
    same = whole.records("stage", "error_fields").withColumnsRenamed({"stage": "s", "error_fields": "e"}).join(staged, key)
    assert same.where("table_name <> 'baseinfo' AND NOT (s <=> stage AND e <=> error_fields)").count() == 0
    report = rule_changes.invalid_pattern_rules(run).collect()
    aside = spark.read.parquet(target_path(str(tmp_path), POISON)).where("reason = 'invalid_pattern'")
    assert len(report) >= 1 and aside.count() == same.where("stage = 'system' AND s <> 'system'").count() > 0
    assert max(r.unchecked for r in report) <= aside.count() <= sum(r.unchecked for r in report)
    assert aside.where("raw_value IS NULL").count() == 0


def test_a_column_added_between_two_batches(spark, sf0001, tmp_path):
    """The first batch lacks the last column of the person table."""
    config, out_dir = str(tmp_path / "config"), str(tmp_path / "out")
    for name in ("monitored_tables", "rule_specs", "change_messages", "table_fields"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "table_fields":
            rows = rows.where("field_name <> 'housingareas'")
        rows.write.parquet(f"{config}/{name}.parquet")
    messages = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    middle = datetime(2026, 3, 2) + timedelta(days=7)
    run_batch_gate(spark, config, out_dir, 0, GateRun(spark, config, messages=messages.where(F.col("kafka_ts") < F.lit(middle))))
    assert "housingareas" not in read_target(spark, out_dir, "baseinfo").columns
    run_batch_gate(spark, sf0001, out_dir, 1, GateRun(spark, sf0001, messages=messages.where(F.col("kafka_ts") >= F.lit(middle))))
    for name in ("baseinfo", "e_baseinfo"):
        rows = read_target(spark, out_dir, name)
        assert dict(rows.dtypes)["housingareas"] == "decimal(10,2)"
        filled = {r.batch_id: r.n for r in rows.groupBy("batch_id").agg(F.count("housingareas").alias("n")).collect()}
        assert filled[0] == 0 < filled[1]
