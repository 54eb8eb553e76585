"""The batch gate job and the outputs it writes.

Stages:
1. drop redelivered copies, then judge each message (narrow: decode, broadcast
   config join, checks);
2. stage the verdicts once, rebalanced by target table, so one hot table
   spreads over many files and tasks;
3. append typed rows to two datasets, clean and quarantine, sorted by
   target table, and keep records without a target with their raw JSON.

All tables of a kind share one dataset, so the number of jobs and of files does not
grow with the number of tables; the rows of one table lie together, so Parquet's
statistics let a reader skip most others.  ``read_target`` gives a table its own columns.
A row's business columns are one VARIANT value, so it is converted to the columns
of its own table only, and a column added later needs no rewriting of older files.
Every write replaces its batch's partition, so running the job again with
the same batch id leaves each record exactly once in every output.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.functions.convert import convert_text, spark_type_column
from cellgate.functions.text import is_present
from cellgate.operators.envelope import MESSAGE_KEY
from cellgate.operators.gate import VERDICT_COLUMNS, judge_messages, sized_broadcast
from cellgate.operators.project import (
    DEFAULT_PREFIX,
    DeclaredField,
    clean_rows,
    declared_fields,
    delete_rows,
    poison_rows,
    quarantine_rows,
    quoted,
    record_id,
    routes,
    schemas_for,
    shared_rows,
    shared_schema,
    table_layouts,
    target_columns,
    target_layouts,
)
from cellgate.plans.context import GateRun
from cellgate.session import run_dir
from cellgate.sources.sinks import path_exists, publish_messages, register_view, target_path, write_batch, written

_LOG = logging.getLogger(__name__)

UNROUTED = "_unrouted"
STAGED = "_verdicts"
POISON = "_poison"
DELETES = "_deletes"
TOPICS = "_topics"
DECISIONS = "_decisions"
SHARED = {"clean": "_clean", "quarantine": "_quarantine"}

_STAGED_EXTRA = ("kafka_ts", "raw_value", "record_timestamp", "keyfields", "after", "invalid_prefix", "violated_fields")


@dataclass
class GateResult:
    out_dir: str
    batch_id: int
    verdicts: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)  # table -> kind
    row_counts: dict[str, int] = field(default_factory=dict)
    staged: DataFrame | None = None


@dataclass(frozen=True)
class TargetLayout:
    kind: str  # clean or quarantine
    fields: list[DeclaredField]


def topic_numbers(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """The number of each topic, given when the output folder first sees it and never changed."""
    path = target_path(out_dir, TOPICS)
    new = messages.select("topic").distinct()
    start = 0
    if path_exists(spark, path):
        known = spark.read.parquet(path)
        start = known.agg(F.coalesce(F.max("topic_number") + 1, F.lit(0))).first()[0]
        new = new.join(known, "topic", "left_anti")
    number = F.row_number().over(Window.orderBy("topic")) - 1 + F.lit(start)
    new.select("topic", number.alias("topic_number")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def staged_verdicts(run: GateRun, out_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct verdicts with their route, target table and record id.

    Without a filter, copies are dropped before they are decoded; with one, the
    copies of the few records kept are dropped last.
    """
    if where is None:
        judged = judge_messages(run.messages.dropDuplicates(list(MESSAGE_KEY)), run.config)
    else:
        judged = run.judged.where(where)
    judged = judged.withColumn("violated_fields", F.array_distinct(F.col("violations.field_name")))
    recs = judged.select(*VERDICT_COLUMNS, *_STAGED_EXTRA)
    if where is not None:
        recs = recs.dropDuplicates(list(MESSAGE_KEY))
    schema_tables = run.tables.fields.select(F.col("table_name").alias("_schema_table")).distinct()
    numbers = topic_numbers(run.spark, run.messages, out_dir).withColumnRenamed("topic", "_topic")
    target = F.when(F.col("route") == "clean", F.col("table_name")).when(
        F.col("route") == "quarantine", F.concat("invalid_prefix", "table_name"))
    return (
        recs.join(sized_broadcast(schema_tables), F.col("table_name") == F.col("_schema_table"), "left")
        .join(sized_broadcast(numbers), F.col("topic").eqNullSafe(F.col("_topic")), "left")
        .select(
            *VERDICT_COLUMNS, *_STAGED_EXTRA,
            routes(F.col("_schema_table").isNotNull()).alias("route"),
            record_id(F.col("topic_number"), F.col("kafka_partition"), F.col("kafka_offset")).alias("record_id"),
        )
        .withColumn("target", target)
    )


LAYOUT_FILE = "_layout.json"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def ensure_targets(spark: SparkSession, run: GateRun, out_dir: str) -> dict[str, TargetLayout]:
    """Create the declared clean and quarantine tables that are missing, and add new columns to the others.

    The output folder's layout catalog (one file, JSON Lines) records the fields
    of each table, and when those that came later were added; a table without
    rows reads as empty.  A column that is no longer declared stays.  A new type
    applies to all rows, and values that it cannot hold read as NULL.
    """
    declared = schemas_for(run.tables.fields)
    prefixes = {r["table_name"]: r["invalid_prefix"] or DEFAULT_PREFIX
                for r in run.tables.monitored.select("table_name", "invalid_prefix").collect()}
    catalog = read_layouts(spark, out_dir)
    now, found = str(datetime.now(UTC).replace(tzinfo=None)), dict(catalog)
    for table, fields in declared.items():
        for kind, name in (("clean", table), ("quarantine", prefixes.get(table, DEFAULT_PREFIX) + table)):
            known = {f.name: f for f in catalog[name].fields} if name in catalog else None
            for f in fields if known is not None else ():
                added = known[f.name].added_at if f.name in known else f.added_at or now
                known[f.name] = DeclaredField(f.name, f.type_name, added)
            found[name] = TargetLayout(kind, fields if known is None else list(known.values()))
    if found != catalog:
        lines = [json.dumps({"table": n, "kind": x.kind, "fields": [[f.name, f.type_name, f.added_at] for f in x.fields]})
                 for n, x in sorted(found.items())]
        _write_text(spark, f"{out_dir.rstrip('/')}/{LAYOUT_FILE}", "\n".join(lines))
    return found


def read_layouts(spark: SparkSession, out_dir: str) -> dict[str, TargetLayout]:
    """Result tables recorded in an output folder's layout catalog."""
    path = f"{out_dir.rstrip('/')}/{LAYOUT_FILE}"
    out = {}
    for line in _read_text(spark, path).split("\n") if path_exists(spark, path) else []:
        entry = json.loads(line)
        out[entry["table"]] = TargetLayout(entry["kind"], [DeclaredField(*f) for f in entry["fields"]])
    return out


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Later decisions about written records: settled in quarantine, or moved there from a clean table."""
    schema = "topic string, kafka_partition int, kafka_offset bigint, action string, at timestamp_ntz, batch_id bigint"
    path = target_path(out_dir, DECISIONS)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_shared(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The dataset that all tables of a kind share, as later decisions left it; empty before the first write.

    A decision applies to rows written before it, which have a greater batch id.
    """
    schema = ", ".join(f"{n} {t}" for n, t in shared_schema(kind).items())
    path = target_path(out_dir, SHARED[kind])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    if not path_exists(spark, target_path(out_dir, DECISIONS)):
        return rows
    decided = read_decisions(spark, out_dir).where((F.col("action") == "moved") == F.lit(kind == "clean"))
    decided = decided.select(*[F.col(c).alias(f"_{c}") for c in (*MESSAGE_KEY, "batch_id")], "at")
    same = F.expr(" AND ".join([*(f"{c} = _{c}" for c in MESSAGE_KEY), "batch_id > _batch_id"]))
    if kind == "clean":
        return rows.join(decided, same, "left_anti")
    return rows.join(decided, same, "left").withColumn("dispute_settlement_time", F.coalesce("at", "dispute_settlement_time")).select(*rows.columns)


def read_target(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One result table with its declared layout."""
    layout = read_layouts(spark, out_dir)[name]
    return read_shared(spark, out_dir, layout.kind).where(F.col("target") == F.lit(name)).selectExpr(
        *target_columns(layout.kind, layout.fields))


def register_targets(spark: SparkSession, out_dir: str, layouts: dict[str, TargetLayout]) -> None:
    """Make each result table queryable by name, empty ones included.

    There may be very many tables, so a view is one statement over a view of its
    kind's dataset, of which Spark keeps the text only, and several are made at a time.
    """
    run = hashlib.sha256(out_dir.encode()).hexdigest()[:16]
    for kind in SHARED:
        read_shared(spark, out_dir, kind).createOrReplaceTempView(f"{SHARED[kind]}_{run}")

    def register(table: tuple[str, TargetLayout]) -> None:
        name, layout = table
        literal = name.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS SELECT {', '.join(target_columns(layout.kind, layout.fields))} "
                  f"FROM {SHARED[layout.kind]}_{run} WHERE target = '{literal}'")

    with ThreadPoolExecutor(8) as pool:
        for _ in pool.map(register, layouts.items()):
            pass


def run_batch_gate(spark: SparkSession, root: str, out_dir: str, batch_id: int = 0, run: GateRun | None = None,
                   register: bool = False, observation=None) -> GateResult:
    """Judge all landed messages and write clean, quarantine and unrouted outputs.

    ``run`` may carry other messages (a micro-batch) or a rule snapshot;
    ``observation`` (a pyspark Observation) collects processed, valid and
    invalid counts while the verdicts are staged.
    """
    run = run or GateRun(spark, root)
    layouts = ensure_targets(spark, run, out_dir)
    for pattern in run.config.invalid:
        _LOG.warning("invalid rule pattern %r: records that it applies to are set aside unchecked", pattern)
    # AQE rebalances by target: small tables share a file, a hot table is
    # split into advisory-size files instead of one huge task.
    to_write = staged_verdicts(run, out_dir).hint("rebalance", "target")
    if observation is not None:
        to_write = to_write.observe(
            observation,
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("success")).alias("valid"),
            F.count_if(~F.col("success")).alias("invalid"),
            F.min("kafka_ts").alias("first_ts"),
            F.max("kafka_ts").alias("last_ts"),
        )
    staged = written(to_write, target_path(out_dir, STAGED), batch_id, partition_by=("route",))

    layout = sized_broadcast(table_layouts(run.tables.fields))
    routed = staged.join(layout, F.col("table_name") == F.col("layout_table"))
    stamp = F.lit(spark.sql("SELECT localtimestamp() AS t").first()["t"]).cast("timestamp_ntz")
    for kind, name in SHARED.items():
        write_batch(shared_rows(routed, kind, stamp).sortWithinPartitions("target"), target_path(out_dir, name), batch_id)
    unrouted = staged.where(F.col("route") == "unrouted")
    write_batch(unrouted_rows(unrouted), target_path(out_dir, UNROUTED), batch_id)
    # Side outputs: undecodable messages and deletes, each record once per batch.
    write_batch(poison_rows(staged), target_path(out_dir, POISON), batch_id)
    write_batch(delete_rows(staged), target_path(out_dir, DELETES), batch_id)

    result = GateResult(out_dir=out_dir, batch_id=batch_id, verdicts=staged.select(*VERDICT_COLUMNS), staged=staged)
    # One row per result table: configuration-sized.
    for r in staged.where(F.col("route") != "none").groupBy("route", "target").count().collect():
        name = r["target"] or UNROUTED
        result.outputs[name] = r["route"]
        result.row_counts[name] = result.row_counts.get(name, 0) + r["count"]
    if register:
        register_targets(spark, out_dir, layouts)
        register_view(spark, UNROUTED, target_path(out_dir, UNROUTED))
    return result


def unrouted_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(
        "topic", "kafka_partition", "kafka_offset", "table_name", "stage", "success", "raw_value",
        F.col("kafka_ts").alias("log_timestamp"),
    )


def quality_gate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch gate with all its writes; return one verdict per record."""
    result = run_batch_gate(spark, root, run_dir(spark, "quality-gate"))
    return result.verdicts


def result_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Result tables written by the batch gate, with kind and row count."""
    result = run_batch_gate(spark, root, run_dir(spark, "quality-gate"), register=True)
    rows = [(name, kind, result.row_counts[name]) for name, kind in sorted(result.outputs.items())]
    return spark.createDataFrame(rows, "result_table string, kind string, row_count bigint")


def target_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Create the clean and quarantine tables that are missing; return their column layouts."""
    run = GateRun(spark, root)
    ensure_targets(spark, run, run_dir(spark, "targets"))
    return target_layouts(run.tables.fields, run.tables.monitored)


def clean_table_rows(spark: SparkSession, root: str, out_dir: str, table: str) -> DataFrame:
    """Typed rows of a table's passing changes, appended to its clean table."""
    run = GateRun(spark, root)
    fields = schemas_for(run.tables.fields, [table]).get(table, [])
    passing = staged_verdicts(run, out_dir, (F.col("table_name") == table) & (F.col("stage") == "passed"))
    return written(clean_rows(passing, fields), target_path(out_dir, table))


def quarantine_table_rows(spark: SparkSession, root: str, out_dir: str, table: str) -> DataFrame:
    """Typed rows of a table's failing changes, appended to its quarantine table."""
    run = GateRun(spark, root)
    fields = schemas_for(run.tables.fields, [table]).get(table, [])
    failing = staged_verdicts(run, out_dir, (F.col("table_name") == table) & ~F.col("success"))
    prefix = run.tables.monitored.where(F.col("table_name") == table).select("invalid_prefix").first()
    name = ((prefix and prefix[0]) or DEFAULT_PREFIX) + table
    return written(quarantine_rows(failing, fields), target_path(out_dir, name))


def clean_baseinfo_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clean person table: passing person changes as typed rows."""
    return clean_table_rows(spark, root, run_dir(spark, "clean-rows"), "baseinfo")


def quarantine_baseinfo_rows(spark: SparkSession, root: str) -> DataFrame:
    """The person quarantine table: person changes that failed a gate or their rules."""
    return quarantine_table_rows(spark, root, run_dir(spark, "quarantine-rows"), "baseinfo")


def unrouted_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with no target table, kept with their raw JSON in the unrouted output."""
    out_dir = run_dir(spark, "unrouted")
    staged = staged_verdicts(GateRun(spark, root), out_dir, ~F.col("stage").isin("system", "empty"))
    return written(unrouted_rows(staged.where(F.col("route") == "unrouted")), target_path(out_dir, UNROUTED))


def cast_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column, passing values lost to the declared-type conversion."""
    run = GateRun(spark, root)
    fields = declared_fields(run.tables.fields).select(
        "table_name", "field_name", spark_type_column(F.col("field_type")).alias("_type")
    )
    recs = run.records("table_name", "after", where=F.col("stage").isin("passed", "skipped"))
    cells = recs.join(sized_broadcast(fields), "table_name").select(
        *MESSAGE_KEY, "table_name", "field_name", "_type",
        F.try_element_at("after", F.col("field_name")).alias("v"),
    ).where(is_present(F.col("v")))
    converted = F.lit(None)
    for type_name in ("bigint", "int", "double", "decimal(10,2)", "timestamp_ntz", "binary"):
        converted = F.when(F.col("_type") == type_name, convert_text(F.col("v"), type_name).isNull()).otherwise(converted)
    lost = cells.where(F.coalesce(converted, F.lit(False)))
    return lost.groupBy("table_name", "field_name").agg(
        F.count("*").alias("lost"), F.min("v").alias("example")
    )


# Verdict timestamps keep their microseconds in published JSON.
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def verdict_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every verdict as a JSON message under the input key, published to a valid or invalid topic."""
    run = GateRun(spark, root)
    extra = [c for c in VERDICT_COLUMNS if c not in MESSAGE_KEY]
    recs = run.records(*extra, "raw_value")
    out_topic = F.concat(F.col("topic"), F.when(F.col("success"), F.lit("-valid")).otherwise(F.lit("-invalid")))
    body = F.to_json(F.struct(*VERDICT_COLUMNS, "raw_value"), _JSON_OPTIONS)
    out_dir = run_dir(spark, "verdict-messages")
    messages = written(recs.select(
        *MESSAGE_KEY, out_topic.alias("out_topic"), F.col("record_key").alias("msg_key"), body.alias("msg_value")
    ), target_path(out_dir, "_outbox"))
    publish_messages(messages, target_path(out_dir, "topics"))
    return messages
