"""Jobs on single source rows: their current state, their history, and later decisions about judged records.

The gate judges a record once, by the rules of its arrival.  ``settle`` and
``recheck`` look at written records again.  They never rewrite what the gate wrote:
rows that change sides are appended to the other dataset, and one small dataset of
decisions says which rows are settled or moved, which ``read_target`` applies.
These runs count down from batch -1.  Decisions are written last, so a run that
failed is repeated under its number and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.operators.envelope import MESSAGE_KEY
from cellgate.operators.gate import sized_broadcast
from cellgate.operators.project import read_value, schemas_for, shared_rows, table_layouts, typed_values
from cellgate.operators.row_changes import ROW, beside, last_changes, row_changes
from cellgate.operators.rules import error_fields, latest_rule_sets, violations
from cellgate.plans.batch_gate import DECISIONS, SHARED, STAGED, read_decisions, run_batch_gate
from cellgate.plans.context import GateRun
from cellgate.session import run_dir
from cellgate.sources.sinks import target_path, write_batch, written

CURRENT = "_current_rows"


def write_current_rows(run: GateRun, out_dir: str) -> DataFrame:
    """The current row of every source row that was not deleted, typed by its table's schema."""
    last = last_changes(row_changes(run.judged, run.tables.fields), "after", "success", "opcode").where("opcode <> 'D'")
    layouts = sized_broadcast(table_layouts(run.tables.fields))
    rows = last.join(layouts, F.col("table_name") == F.col("layout_table")).select(
        *ROW, F.col("after").alias("row_values"), "success", "changed_at", *MESSAGE_KEY,
        typed_values(F.col("after"), F.col("fields"), F.col("kafka_ts")).alias("typed"))
    # The rows of one table lie together in few files, however many tables there are.
    return written(rows.hint("rebalance", "table_name").sortWithinPartitions("table_name"), target_path(out_dir, CURRENT))


def read_current_rows(run: GateRun, out_dir: str, table: str) -> DataFrame:
    """The current rows of one source table with its declared columns."""
    fields = schemas_for(run.tables.fields, [table])[table]
    rows = run.spark.read.parquet(target_path(out_dir, CURRENT)).where(F.col("table_name") == table)
    return rows.selectExpr(*[read_value("typed", f) for f in fields])


def current_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every source row as its last change left it, with that change's verdict; deleted rows are gone.

    A change that arrives late does not replace one with a later source time.
    """
    return write_current_rows(GateRun(spark, root), run_dir(spark, "current-rows")).drop("typed")


def row_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every source row, with the span of source time in which it held.

    A change opens a version unless it repeats the one before it; the next deletion
    or new version closes it.
    """
    run = GateRun(spark, root)
    judged = run.judged.select(*MESSAGE_KEY, "kafka_ts", "stage", "success", "opcode", "table_name", "after", "record_timestamp")
    changes = row_changes(judged, run.tables.fields).where("key_values IS NOT NULL").dropDuplicates(list(MESSAGE_KEY))
    content = F.sha2(F.to_json(F.array_sort(F.map_entries("after"))), 256)
    changes = changes.withColumn("state", F.when(F.col("opcode") != "D", content))  # NULL once deleted
    seen = beside(changes, "before", F.col("state"), F.lit(True), later=False)
    opens = F.col("state").isNotNull() & ~F.coalesce(F.col("before.value") == F.col("state"), F.lit(False))
    events = seen.withColumn("opens", opens).where("opens OR opcode = 'D'")
    closed = beside(events, "closing", F.col("changed_at"), F.lit(True), later=True).where("opens")
    return closed.select(
        *ROW, F.col("changed_at").alias("valid_from"), F.col("closing.value").alias("valid_to"),
        F.col("closing").isNull().alias("is_current"), F.col("after").alias("row_values"), "success", *MESSAGE_KEY)


def _under_latest_rules(run: GateRun, staged: DataFrame) -> DataFrame:
    """Records with the violations they have under the latest rules of their table, and when these began."""
    latest = latest_rule_sets(run.rules).select(F.col("table_name").alias("rule_table"), F.col("rules_version").alias("latest_version"),
                                                F.col("effective_from").alias("latest_start"), "rules")
    return staged.join(sized_broadcast(latest), F.col("table_name") == F.col("rule_table"), "left").withColumn(
        "now_violated", F.coalesce(violations(F.col("rules"), F.col("after"), run.config.patterns), F.array())).drop("rules", "rule_table")


def _append(run: GateRun, out_dir: str, batch_id: int, rows: DataFrame, kind: str) -> None:
    """Append typed rows to the result tables of a kind."""
    layouts = sized_broadcast(table_layouts(run.tables.fields))
    routed = rows.withColumn("route", F.lit(kind)).join(layouts, F.col("table_name") == F.col("layout_table"))
    write_batch(shared_rows(routed, kind, F.localtimestamp()).sortWithinPartitions("target"), target_path(out_dir, SHARED[kind]), batch_id)


def _open_decisions(run: GateRun, out_dir: str) -> tuple[DataFrame, int]:
    """What was decided so far, and the number of the next run."""
    decided = read_decisions(run.spark, out_dir)
    return decided, decided.agg(F.least(F.min("batch_id"), F.lit(0)) - 1).first()[0] or -1


def settle(run: GateRun, out_dir: str) -> DataFrame:
    """Settle quarantined records of a gate's outputs; returns all that were open, with their outcome.

    ``released``: the latest rules accept the record, which is appended to its clean
    table.  ``superseded``: a later change of the same source row passed.  Both set
    ``dispute_settlement_time`` in the quarantine table.  The others stay ``open``.
    Records settled by an earlier run are left alone.
    """
    decided, number = _open_decisions(run, out_dir)
    staged = run.spark.read.parquet(target_path(out_dir, STAGED))
    changes = row_changes(staged, run.tables.fields)
    followed = beside(changes.where("key_values IS NOT NULL"), "next_good", F.col("kafka_ts"), F.col("success"), later=True)
    good = changes.where("key_values IS NULL").withColumn("next_good", F.lit(None).cast(followed.schema["next_good"].dataType))
    rejected = _under_latest_rules(run, followed.unionByName(good).where("stage = 'rules'"))
    released = F.size("now_violated") == 0
    outcome = F.when(released, "released").when(F.col("next_good").isNotNull(), "superseded").otherwise("open")
    time = F.when(released, F.col("latest_start")).otherwise(F.when(
        F.col("next_good").isNotNull(), F.greatest("kafka_ts", "next_good.value")))
    settled = rejected.withColumns({"outcome": outcome, "dispute_settlement_time": time}).join(
        decided.where("action <> 'moved'").select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
    kept = written(settled.drop("fields", "now_violated"), target_path(out_dir, "_settling"), number)
    _append(run, out_dir, number, kept.where("outcome = 'released'").withColumn("target", F.col("table_name")), "clean")
    decisions = kept.where("outcome <> 'open'").select(*MESSAGE_KEY, F.col("outcome").alias("action"), F.col("dispute_settlement_time").alias("at"))
    write_batch(decisions, target_path(out_dir, DECISIONS), number)
    return kept.select(*MESSAGE_KEY, "table_name", "error_fields", "outcome", "dispute_settlement_time")


def recheck(run: GateRun, out_dir: str) -> DataFrame:
    """Move rows of the clean tables that the latest rules reject to quarantine; returns them.

    ``cause`` is ``onboarded`` for records that came before their table was
    monitored, and so were never checked, else ``rule_edit``.  Rows that an earlier
    run moved are left alone.
    """
    decided, number = _open_decisions(run, out_dir)
    staged = run.spark.read.parquet(target_path(out_dir, STAGED))
    checked = run.tables.monitored.where(~F.col("skip_validation")).select(F.col("table_name").alias("checked_table"), "onboarded_at")
    passed = staged.where("stage = 'passed' AND route = 'clean'").join(
        sized_broadcast(checked), F.col("table_name") == F.col("checked_table")).drop("checked_table")
    failed = _under_latest_rules(run, passed).where(F.size("now_violated") > 0).withColumns({
        "error_fields": error_fields(F.col("now_violated")), "rules_version": F.col("latest_version"),
        "cause": F.when(F.col("kafka_ts") < F.col("onboarded_at"), "onboarded").otherwise("rule_edit"),
    }).join(decided.where("action = 'moved'").select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
    moved = written(failed.drop("now_violated"), target_path(out_dir, "_moving"), number)
    _append(run, out_dir, number, moved.withColumn("target", F.concat("invalid_prefix", "table_name")), "quarantine")
    write_batch(moved.select(*MESSAGE_KEY, F.lit("moved").alias("action"), F.localtimestamp().alias("at")), target_path(out_dir, DECISIONS), number)
    return moved.select(*MESSAGE_KEY, "table_name", "rules_version", "error_fields", "cause")


def settle_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Settle the quarantine of a whole gate run."""
    run, out_dir = GateRun(spark, root), run_dir(spark, "settle")
    run_batch_gate(spark, root, out_dir, run=run)
    return settle(run, out_dir)


def recheck_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Recheck the clean tables of a whole gate run under the latest rules."""
    run, out_dir = GateRun(spark, root), run_dir(spark, "recheck")
    run_batch_gate(spark, root, out_dir, run=run)
    return recheck(run, out_dir)
