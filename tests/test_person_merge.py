"""The person snapshot after all passing changes, against a plain merge of the typed rows."""

from __future__ import annotations

import base64
from datetime import datetime
from decimal import Decimal

import pytest

from cellgate.operators.envelope import decode_messages, first_records
from cellgate.plans.batch_gate import clean_baseinfo_rows
from cellgate.plans.context import GateRun
from cellgate.plans.person_merge import SNAPSHOT, net_changes


def text(v):
    if isinstance(v, (bytes, bytearray)):
        return base64.b64encode(v).decode()
    if isinstance(v, datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    return f"{v:.2f}" if isinstance(v, Decimal) else str(v)


def order(v):
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_net_changes(spark, folder, request, tmp_path):
    root, out_dir = request.getfixturevalue(folder), str(tmp_path)
    snapshot = spark.read.parquet(f"{root}/person_snapshot.parquet")
    names, old, last = snapshot.columns, {}, {}
    for r in snapshot.collect():
        rank = [order(r.updatetime), *map(order, r)]
        if r.idcard not in old or rank > old[r.idcard][0]:
            old[r.idcard] = (rank, r)
    for r in clean_baseinfo_rows(spark, root).collect():
        rank = [order(r[c]) for c in ("record_timestamp", "log_timestamp", "topic", "kafka_partition", "kafka_offset")]
        if r.idcard is not None and (r.idcard not in last or rank > last[r.idcard][0]):
            last[r.idcard] = (rank, r)

    def image(found):
        return found and {n: text(found[1][n]) for n in names if found[1][n] is not None}

    before = {k: image(v) for k, v in old.items()}
    after = before | {k: None if v[1].opcode == "D" else image(v) for k, v in last.items()}
    want = {k: ("I" if not before.get(k) else "U" if new else "D", before.get(k), new or before[k])
            for k, new in after.items() if new != before.get(k)}
    got = net_changes(GateRun(spark, root), out_dir).collect()
    assert {r.idcard: (r.opcode, r.before, r.after) for r in got} == want and len(got) == len(want) > 0
    new = spark.read.parquet(f"{out_dir}/{SNAPSHOT}")
    assert dict(new.drop("batch_id").dtypes) == dict(snapshot.dtypes) and new.count() == sum(v is not None for v in after.values())
    sent = first_records(decode_messages(spark.read.json(f"{out_dir}/topics"), "value")).select("opcode", "before", "after").collect()
    assert sorted((r.opcode, str(sorted(r.after.items()))) for r in sent) == sorted((o, str(sorted(a.items()))) for o, _, a in want.values())
    assert all((r.before is None) == (r.opcode == "I") for r in sent)
