"""Bring the person snapshot up to date with the changes that passed the gate, and publish what changed in total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.functions.convert import convert_text
from cellgate.operators.feeds import cell_text, encode_row_changes
from cellgate.operators.project import schemas_for
from cellgate.operators.row_changes import ORDER
from cellgate.plans.context import GateRun
from cellgate.plans.feed_jobs import DEFAULT_EXPORT_TIME, PERSON_DATABASE, PERSON_KEY, PERSON_TABLE, PERSON_TOPIC
from cellgate.session import run_dir
from cellgate.sources.sinks import publish_messages, target_path, written

SNAPSHOT = "person_snapshot"


def merged_persons(run: GateRun) -> DataFrame:
    """``(idcard, old, new, opcode)``: each person's row in the snapshot and after its last passing change.

    Of several snapshot rows the one updated last counts, of equally new ones the
    greater by its columns in order.  Any change is later than the snapshot.
    """
    snapshot = run.tables.snapshot
    old = snapshot.groupBy(PERSON_KEY).agg(F.max(F.struct(F.col("updatetime").alias("_updated"), F.struct("*").alias("row"))).alias("old"))
    types = {f.name: f.type_name for f in schemas_for(run.tables.fields, [PERSON_TABLE]).get(PERSON_TABLE, [])}

    def typed(name: str, kind: str) -> Column:
        value = convert_text(F.try_element_at("after", F.lit(name)), types[name]) if name in types else F.lit(None)
        return value.cast(kind).alias(name)

    changes = run.judged.where((F.col("table_name") == PERSON_TABLE) & (F.col("stage") == "passed")).withColumn(
        "changed_at", convert_text(F.col("record_timestamp"), "timestamp_ntz"))
    rows = changes.select(*ORDER, "opcode", F.struct(*[typed(*c) for c in snapshot.dtypes]).alias("row"))
    last = rows.where(F.col(f"row.{PERSON_KEY}").isNotNull()).groupBy(F.col(f"row.{PERSON_KEY}").alias(PERSON_KEY)).agg(
        F.max_by(F.struct("opcode", "row"), F.struct(*ORDER)).alias("last"))
    new = F.when(F.col("last").isNull(), F.col("old.row")).when(F.col("last.opcode") != "D", F.col("last.row"))
    return old.join(last, PERSON_KEY, "full").select(PERSON_KEY, F.col("old.row").alias("old"), new.alias("new"))


def net_changes(run: GateRun, out_dir: str, at: str = DEFAULT_EXPORT_TIME) -> DataFrame:
    """Write the new snapshot and publish each person's net change; returns the changes."""
    schema = run.tables.snapshot.schema
    persons = written(merged_persons(run), target_path(out_dir, "_merged"))
    written(persons.where("new IS NOT NULL").select("new.*"), target_path(out_dir, SNAPSHOT))

    def image(row: str) -> Column:
        cells = F.create_map(*[x for f in schema for x in (F.lit(f.name), cell_text(F.col(f"{row}.{f.name}"), f.dataType))])
        return F.when(F.col(row).isNotNull(), F.map_filter(cells, lambda k, v: v.isNotNull()))

    images = persons.select(PERSON_KEY, image("old").alias("before"), image("new").alias("image"))
    differ = ~F.array_sort(F.map_entries("before")).eqNullSafe(F.array_sort(F.map_entries("image")))
    opcode = F.when(F.col("before").isNull(), "I").when(F.col("image").isNull(), "D").otherwise("U")
    changes = written(images.where(differ).select(PERSON_KEY, opcode.alias("opcode"), "before", F.coalesce("image", "before").alias("after")),
                      target_path(out_dir, "_net_changes"))
    messages = encode_row_changes(changes, schema, topic=PERSON_TOPIC, database=PERSON_DATABASE, table=PERSON_TABLE, key_field=PERSON_KEY, at=at)
    publish_messages(messages, target_path(out_dir, "topics"))
    return changes


def person_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each person whose row differs from the snapshot after all passing changes, with the images before and after."""
    return net_changes(GateRun(spark, root), run_dir(spark, "person-merge"))
