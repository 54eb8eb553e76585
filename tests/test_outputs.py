"""The batch gate's outputs: each record written once, typed by the declared schema."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cellgate.plans.batch_gate import UNROUTED, read_target, run_batch_gate, target_schemas
from cellgate.plans.verdict_reports import quality_gate_verdicts


def test_rerun_writes_each_record_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cellgate-out-")
    first = run_batch_gate(spark, sf0001, out, batch_id=7)
    second = run_batch_gate(spark, sf0001, out, batch_id=7)
    assert first.row_counts == second.row_counts
    verdicts = quality_gate_verdicts(spark, sf0001)
    written = 0
    for name in second.outputs:
        df = spark.read.parquet(f"{out}/{UNROUTED}") if name == UNROUTED else read_target(spark, out, name)
        n = df.count()
        assert n == df.select("topic", "kafka_partition", "kafka_offset").distinct().count(), name
        assert n == second.row_counts[name], name
        written += n
    routed = verdicts.where(~F.col("stage").isin("system", "empty")).count()
    assert written == routed


def test_files_do_not_grow_with_tables(spark, sf0001):
    """Result tables of a kind share files, in which the rows of one table follow each other."""
    import os

    from cellgate.plans.batch_gate import SHARED

    out = tempfile.mkdtemp(prefix="cellgate-out-")
    run_batch_gate(spark, sf0001, out)
    for name in SHARED.values():
        folder = f"{out}/{name}/batch_id=0"
        assert not [x for x in os.listdir(folder) if os.path.isdir(f"{folder}/{x}")]
        for file in [x for x in os.listdir(folder) if x.endswith(".parquet")]:
            targets = [r.target for r in spark.read.parquet(f"{folder}/{file}").select("target").coalesce(1).collect()]
            assert targets == sorted(targets)


def test_clean_rows_follow_declared_schema(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cellgate-out-")
    result = run_batch_gate(spark, sf0001, out)
    layout = target_schemas(spark, sf0001).where(F.col("target_table") == "baseinfo").orderBy("position").collect()
    clean = read_target(spark, out, "baseinfo")
    assert clean.count() == result.row_counts["baseinfo"]
    declared = [r.column_name for r in layout if r.column_name != "id"]
    assert [c for c in clean.columns if c in declared] == declared
    assert dict(clean.dtypes)["age"] == "int" and dict(clean.dtypes)["citizen"] == "decimal(10,2)"


def test_every_declared_target_is_queryable(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cellgate-out-")
    result = run_batch_gate(spark, sf0001, out, register=True)
    targets = {r.target_table for r in target_schemas(spark, sf0001).select("target_table").distinct().collect()}
    for name in targets:
        rows = spark.table(f"`{name}`").count()
        assert rows == result.row_counts.get(name, 0), name


def test_rerun_replaces_all_of_its_batch(spark, tmp_path):
    from cellgate.sources.sinks import write_batch

    path = str(tmp_path / "out")
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), path, 7, partition_by=("part",))
    write_batch(spark.createDataFrame([(3, "a")], "n int, part string"), path, 8, partition_by=("part",))
    write_batch(spark.createDataFrame([(2, "c")], "n int, part string"), path, 7, partition_by=("part",))
    assert sorted(map(tuple, spark.read.parquet(path).select("batch_id", "n", "part").collect())) == [(7, 2, "c"), (8, 3, "a")]


def test_repeated_cell_name_keeps_the_last(spark):
    from pyspark.sql import functions as F

    from cellgate.operators.envelope import decode_messages, first_records

    value = '{"data":[{"tablename":"t","allfields":{"afterData":{"a":{"value":"old"},"a":{"value":"new"}}}}]}'
    row = first_records(decode_messages(spark.createDataFrame([(value,)], "msg_value string"))).select(
        F.size("after").alias("n"), F.try_element_at("after", F.lit("a")).alias("a")).first()
    assert (row.n, row.a) == (1, "new")


def test_text_after_a_message_and_number_spelling(spark):
    from cellgate.operators.envelope import decode_messages, first_records

    cells = '"a":{"value":1e12},"b":{"value": 1.50 },"c":{"value":-7},"d":{"value":"x \\"value\\":2.50,"}'
    value = '{"data":[{"tablename":"t","allfields":{"afterData":{%s}}}]}' % cells
    texts = [value, value + " ", value + " xx", value + "{}", value + "]", value[:-1]]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, msg_value string")
    rows = first_records(decode_messages(df)).orderBy("n").collect()
    assert [r.decoded for r in rows] == [True, True, False, False, False, False]
    assert rows[0].after == {"a": "1e12", "b": "1.50", "c": "-7", "d": 'x "value":2.50,'}


def test_conversion_limits(spark):
    from cellgate.functions.convert import convert_text

    df = spark.createDataFrame([("12.344999999999999999999", "-1000"), ("12.345", "9" * 19), ("1e3", "9" * 30)], "d string, t string")
    rows = df.select(convert_text(F.col("d"), "decimal(10,2)").cast("string").alias("d"),
                     convert_text(F.col("t"), "timestamp_ntz").cast("string").alias("t")).collect()
    assert [tuple(r) for r in rows] == [("12.34", "1969-12-31 23:59:59"), ("12.35", None), ("1000.00", None)]


def test_topic_numbers_never_change(spark, tmp_path):
    from cellgate.plans.batch_gate import topic_numbers

    def numbers(*topics):
        df = spark.createDataFrame([(t,) for t in topics], "topic string")
        return {r.topic: r.topic_number for r in topic_numbers(spark, df, str(tmp_path)).collect()}

    first = numbers("m", "z", "m")
    second = numbers("a", "z")
    assert first == {"m": 0, "z": 1} and second == {"m": 0, "z": 1, "a": 2}


def test_person_tables_hold_what_the_gate_writes(spark, sf0001):
    from cellgate.plans.batch_gate import clean_baseinfo_rows, quarantine_baseinfo_rows, unrouted_records

    result = run_batch_gate(spark, sf0001, tempfile.mkdtemp(prefix="cellgate-out-"))
    for name, rows in (("baseinfo", clean_baseinfo_rows), ("e_baseinfo", quarantine_baseinfo_rows), (UNROUTED, unrouted_records)):
        assert rows(spark, sf0001).count() == result.row_counts.get(name, 0), name


def test_result_tables_are_queryable_whatever_their_names(spark, tmp_path):
    """Many tables are registered within seconds, those with quotes in their names and columns included."""
    import time

    from cellgate.operators.project import DeclaredField
    from cellgate.plans.batch_gate import TargetLayout, register_targets

    fields = [DeclaredField(n, "int") for n in ("a'b", 'c"d', "e`f", "g\\h", *[f"n{i}" for i in range(10)])]
    names = ["o'clock", "back`tick", "back\\slash", *[f"made_up_{i}" for i in range(1000)]]
    started = time.monotonic()
    register_targets(spark, str(tmp_path / "out"), {n: TargetLayout("clean", fields) for n in names})
    assert time.monotonic() - started < 50
    for name in names[:4]:
        table = spark.table("`" + name.replace("`", "``") + "`")
        assert table.columns[1:5] == ["a'b", 'c"d', "e`f", "g\\h"] and table.count() == 0
