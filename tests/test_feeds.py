"""Feed jobs: exact round trip, fault statistics and synthetic-row properties."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellgate.operators.envelope import decode_messages, first_records
from cellgate.operators.feeds import text_image
from cellgate.plans import feed_jobs as fee


def test_export_round_trip(spark, sf001):
    exported = fee.change_feed_export(spark, sf001)
    decoded = first_records(decode_messages(exported, "msg_value"))
    snap = spark.read.parquet(os.path.join(sf001, "person_snapshot.parquet"))
    want = sorted((r.idcard, sorted(r.m.items())) for r in snap.select("idcard", text_image(snap).alias("m")).collect())
    got = sorted((r.after["idcard"], sorted(r.after.items())) for r in decoded.collect())
    assert got == want
    row = decoded.first()
    assert (row.database_name, row.table_name, row.opcode, row.source_type, row.dialect) == (
        "crm", "baseinfo", "I", "mysql", "v2")
    assert all(r.msg_key.endswith(":I:1773619200000") for r in exported.collect())


def test_fault_injection_rates(spark, sf001):
    cells = fee.fault_injection(spark, sf001, seed=7).collect()
    n = pq.read_table(os.path.join(sf001, "person_snapshot.parquet")).num_rows
    specs = {r["field_name"]: r for r in pq.read_table(os.path.join(sf001, "feed_specs.parquet")).to_pylist()
             if r["table_name"] == "baseinfo" and r["bad_values"]}
    row_pct = [r for r in pq.read_table(os.path.join(sf001, "monitored_tables.parquet")).to_pylist()
               if r["table_name"] == "baseinfo"][0]["bad_row_pct"]
    for field, spec in specs.items():
        c = sum(1 for r in cells if r.field_name == field)
        p = row_pct / 100 * spec["bad_probability"] / 100
        assert abs(c / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n, field
        assert {r.bad_value for r in cells if r.field_name == field} <= set(spec["bad_values"])
    again = fee.fault_injection(spark, sf001, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, cells))


def test_synthetic_rows(spark, sf0001):
    rows = fee.synthesize_table(spark, sf0001, n=2000, seed=3).collect()
    run = datetime(2026, 3, 16)
    assert sorted(r.personid for r in rows) == list(range(1, 2001))
    for r in rows:
        assert re.fullmatch(r"[0-9]{17}[0-9X]", r.idcard)
        datetime.strptime(r.idcard[6:14], "%Y%m%d")
        assert 2 <= len(r.name) <= 3 and r.name.strip() == r.name
        assert re.fullmatch(r"1[3-9][0-9]{9}", r.telephone)
        assert 18 <= (run - r.birthdate).days / 365.25 <= 80
        assert r.updatetime == run
        assert r.sex in ("男", "女") and r.bloodtype in ("A", "B", "O", "AB")
        assert 18 <= r.age <= 80
    again = fee.synthesize_table(spark, sf0001, n=2000, seed=3).collect()
    assert again == rows


def test_cell_text_of_doubles_and_bytes(spark):
    from pyspark.sql import functions as F

    from cellgate.operators.feeds import cell_text

    df = spark.createDataFrame([(0.00012345678901234567, bytes(60)), (1e-13, b""), (1e30, b"a"), (-1.25e7, None)], "x double, b binary")
    rows = df.select(cell_text(F.col("x"), df.schema["x"].dataType).alias("x"), cell_text(F.col("b"), df.schema["b"].dataType).alias("b")).collect()
    assert [r.x for r in rows] == ["0.00012345678901234567", "0.0000000000001", "1" + "0" * 30, "-12500000"]
    assert [r.b for r in rows] == ["A" * 80, "", "YQ==", None]


def test_text_after_a_message_is_no_message(spark):
    from cellgate.operators.envelope import decode_messages

    values = ['{"data":[]}', '{"data":[]},"x":1', '{"data":[]},{"data":[]}', '{"data":[]},"x":{"y":1}']
    df = decode_messages(spark.createDataFrame(list(enumerate(values)), "n int, msg_value string"))
    assert [r.decoded for r in df.orderBy("n").collect()] == [True, False, False, False]
