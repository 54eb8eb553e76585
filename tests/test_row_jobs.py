"""Current rows, row history and later decisions, against a plain replay of the changes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cellgate.plans import row_jobs
from cellgate.plans.batch_gate import read_target, run_batch_gate
from cellgate.plans.context import GateRun
from brute_force import decode, judge_all, parse_ts, record_fields, rule_code, rule_versions

KEY = ("topic", "kafka_partition", "kafka_offset")


def replayed(spark, root):
    """Changes by source row in order, all verdicts, and the rule versions, from plain rows."""
    def rows(name):
        return [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]

    messages, rules = rows("change_messages"), rows("rule_specs")
    keys: dict[str, dict] = {}
    for f in rows("table_fields"):
        if f["is_primary_key"]:
            keys.setdefault(f["table_name"], {})[f["field_seq"]] = f["field_name"]
    by_key = {tuple(m[k] for k in KEY): m for m in messages}
    verdicts = judge_all(messages, rows("monitored_tables"), rules)
    changes: dict[tuple, list] = {}
    for place, v in verdicts.items():
        if v["stage"] not in ("passed", "skipped", "rules"):
            continue
        m = by_key[place]
        record = record_fields(decode(m["msg_value"])[1][0])
        at = record["record_timestamp"]
        at = parse_ts(at and at.strip())
        change = v | {"at": at, "after": record["after"], "place": place, "kafka_ts": m["kafka_ts"]}
        names = [n for _, n in sorted(keys.get(v["table_name"], {}).items())]
        values = tuple(record["after"].get(n) for n in names)
        own = (v["table_name"], values) if names and None not in values else (None, place)
        changes.setdefault(own, []).append(change)
    for own in changes.values():
        own.sort(key=lambda c: (c["at"] is not None, c["at"] or 0, c["kafka_ts"], c["place"]))
    return changes, rule_versions(rules)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_current_rows_and_history(spark, folder, request):
    root = request.getfixturevalue(folder)
    changes, _ = replayed(spark, root)
    current, history = {}, {}
    for (table, values), own in changes.items():
        if table is None:
            continue
        if own[-1]["opcode"] != "D":
            current[table, values] = (own[-1]["after"], own[-1]["success"], own[-1]["at"], own[-1]["place"])
        state = last = None
        for c in own:
            new = None if c["opcode"] == "D" else c["after"]
            if new is None or new != state:
                if last:
                    history[last] = (*history[last][:2], c["at"], False)
                last = None
            if new is not None and new != state:
                last, history[c["place"]] = c["place"], (new, c["at"], None, True)
            state = new
    got = row_jobs.current_table_rows(spark, root).collect()
    assert {(r.table_name, tuple(r.key_values)): (r.row_values, r.success, r.changed_at, tuple(r[k] for k in KEY)) for r in got} == current
    got = row_jobs.row_history(spark, root).collect()
    assert {tuple(r[k] for k in KEY): (r.row_values, r.valid_from, r.valid_to, r.is_current) for r in got} == history
    assert len(got) == len(history) > len(current)


def test_outcomes_follow_rules_and_later_changes(spark, odd):
    changes, versions = replayed(spark, odd)
    want = {}
    for (table, _), own in changes.items():
        for i, c in enumerate(own):
            if c["stage"] != "rules":
                continue
            start, _, rules = versions[c["table_name"]][-1]
            later = next((x for x in own[i + 1:] if x["success"]), None) if table else None
            if not any(rule_code(r, c["after"].get(r["field_name"])) for r in rules):
                want[c["place"]] = ("released", start)
            else:
                want[c["place"]] = ("superseded", max(c["kafka_ts"], later["kafka_ts"])) if later else ("open", None)
    got = row_jobs.settle_quarantine(spark, odd).collect()
    assert {tuple(r[k] for k in KEY): (r.outcome, r.dispute_settlement_time) for r in got} == want and len(got) == len(want)


START = datetime(2026, 3, 2)


@pytest.fixture
def small(spark, tmp_path):
    """A made-up table ``t`` whose second rule version takes 'blue' in and 'red' out."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/{name}.parquet")

    def message(offset, key, colour, opcode="I"):
        after = {"id": {"value": key}, "colour": {"value": colour}}
        at = START + timedelta(minutes=offset)
        record = {"databasename": "d", "tablename": "t", "opcode": opcode, "timestamp": f"{at}.0", "allfields": {"afterData": after}}
        return "x", 0, offset, None, json.dumps({"data": [record]}), at

    save("change_messages", [message(0, 1, "red"), message(1, 2, "blue"), message(2, 3, "grey"), message(3, 3, "red", "U"), message(4, 4, "grey")],
         "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, kafka_ts timestamp_ntz")
    save("monitored_tables", [("t", START, False, None)], "table_name string, onboarded_at timestamp_ntz, skip_validation boolean, invalid_prefix string")
    save("table_fields", [("t", 1, "id", "INT", True), ("t", 2, "colour", "STRING", False)],
         "table_name string, field_seq int, field_name string, field_type string, is_primary_key boolean")
    save("rule_specs", [(v, "t", f"v{v}", START + timedelta(days=v - 1), 1, "colour", "enum", True, ["red", "blue"][v - 1:] if v > 1 else ["red"],
                         None, None, None, None, None, None, None) for v in (1, 2)],
         "rule_id bigint, table_name string, rules_version string, effective_from timestamp_ntz, rule_seq int, field_name string, rule_type string, "
         "enabled boolean, allowed_values array<string>, min_value double, max_value double, pattern string, min_length int, max_length int, "
         "description string, message string")
    return f"{tmp_path}/in", f"{tmp_path}/out"


def test_each_record_is_released_or_moved_once(spark, small):
    root, out_dir = small
    run = GateRun(spark, root)
    run_batch_gate(spark, root, out_dir, run=run)

    def ids(name):
        return sorted(r.id_ for r in read_target(spark, out_dir, name).select(F.col("kafka_offset").alias("id_")).collect())

    assert ids("t") == [0, 3] and ids("e_t") == [1, 2, 4]
    first = {r.kafka_offset: r.outcome for r in row_jobs.settle(run, out_dir).collect()}
    assert first == {1: "released", 2: "superseded", 4: "open"}
    assert {r.kafka_offset for r in row_jobs.settle(run, out_dir).collect()} == {4}
    assert ids("t") == [0, 1, 3]
    times = {r.kafka_offset: r.dispute_settlement_time for r in read_target(spark, out_dir, "e_t").collect()}
    assert times == {1: START + timedelta(days=1), 2: START + timedelta(minutes=3), 4: None}
    moved = row_jobs.recheck(run, out_dir).collect()
    assert {(r.kafka_offset, r.cause, r.error_fields, r.rules_version) for r in moved} == {(0, "rule_edit", "colour", "v2"), (3, "rule_edit", "colour", "v2")}
    assert row_jobs.recheck(run, out_dir).count() == 0
    assert ids("t") == [1] and ids("e_t") == [0, 1, 2, 3, 4]


def test_current_rows_are_typed(spark, small):
    root, out_dir = small
    run = GateRun(spark, root)
    row_jobs.write_current_rows(run, out_dir)
    rows = row_jobs.read_current_rows(run, out_dir, "t")
    assert dict(rows.dtypes) == {"id": "int", "colour": "string"}
    assert sorted(map(tuple, rows.collect())) == [(1, "red"), (2, "blue"), (3, "red"), (4, "grey")]


def test_current_rows_of_a_table_lie_together(spark, sf0001, tmp_path):
    """Files do not grow with the number of tables, and in each the rows of one table follow each other."""
    from cellgate.plans.context import GateRun
    from cellgate.plans.row_jobs import CURRENT, write_current_rows

    write_current_rows(GateRun(spark, sf0001), str(tmp_path))
    folder = tmp_path / CURRENT / "batch_id=0"
    assert not [x for x in folder.iterdir() if x.is_dir()]
    for file in folder.glob("*.parquet"):
        tables = [r.table_name for r in spark.read.parquet(str(file)).select("table_name").coalesce(1).collect()]
        assert tables == sorted(tables)
