"""Typed projections of verdicts into clean, quarantine and unrouted rows.

Target layouts come from the declared schema (one row per table column).
Clean tables hold the business columns plus record metadata and raw JSON;
quarantine tables add the governance columns used to track disputes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgate.functions.convert import DECLARED_TYPES, convert_text, spark_type_column, spark_type_name
from cellgate.functions.text import is_blank

DEFAULT_PREFIX = "e_"

# Fixed text of the quarantine governance columns: the rule-description
# label ("field validation failed: [") and the source label ("data governance").
RULE_DESCRIPTION_LABEL = "字段验证失败：["
GOVERNANCE_SOURCE = "数据治理"

CLEAN_TAIL = (
    ("record_key", "string"),
    ("record_timestamp", "timestamp_ntz"),
    ("opcode", "string"),
    ("raw_data", "string"),
    ("log_timestamp", "timestamp_ntz"),
)
QUARANTINE_TAIL = (
    ("record_id", "bigint"),
    ("dw_insert_time", "timestamp_ntz"),
    ("dispute_settlement_time", "timestamp_ntz"),
    ("rule_description", "string"),
    ("dispute_ticket_no", "string"),
    ("inspection_job_id", "string"),
    ("source", "string"),
    ("source_dept_id", "string"),
    ("log_timestamp", "timestamp_ntz"),
)


@dataclass(frozen=True)
class DeclaredField:
    name: str
    type_name: str  # Spark type name, from convert.DECLARED_TYPES
    added_at: str | None = None  # when the column joined a table that existed before


def declared_fields(table_fields: DataFrame) -> DataFrame:
    """One row per table and column name in field order (copies and repeated names dropped)."""
    w = Window.partitionBy("table_name", "field_name").orderBy("field_seq")
    return (
        table_fields.dropDuplicates(["table_name", "field_seq"])
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("table_name", "field_seq", "field_name", "field_type", _in_force_from(table_fields).alias("effective_from"))
    )


def _in_force_from(table_fields: DataFrame) -> Column:
    """When a field starts to be declared; schemas that do not say so declare it for all time."""
    return F.col("effective_from") if "effective_from" in table_fields.columns else F.lit(None).cast("timestamp_ntz")


def table_layouts(table_fields: DataFrame) -> DataFrame:
    """One row per table, ``(layout_table, fields)``: its fields in order, each with name, type and start."""
    field = F.struct("field_seq", F.col("field_name").alias("name"), spark_type_column(F.col("field_type")).alias("type"), "effective_from")
    return declared_fields(table_fields).groupBy(F.col("table_name").alias("layout_table")).agg(
        F.array_sort(F.collect_list(field)).alias("fields"))


def typed_values(after: Column, fields: Column, at: Column) -> Column:
    """The fields a row's own table declares at time ``at``, as one VARIANT object of typed values."""
    def cell(f: Column) -> Column:
        text, value = F.try_element_at(after, f["name"]), F.lit(None).cast("variant")
        for type_name in sorted(set(DECLARED_TYPES.values())):
            value = F.when(f["type"] == type_name, convert_text(text, type_name).cast("variant")).otherwise(value)
        return F.struct(f["name"], value)

    declared = F.filter(fields, lambda f: f["effective_from"].isNull() | (f["effective_from"] <= at))
    return F.to_variant_object(F.map_from_entries(F.transform(declared, cell)))


def quoted(name: str) -> str:
    """A name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def read_value(values: str, field: DeclaredField) -> str:
    """One typed column of a VARIANT object, as SQL text; NULL for rows from before the column was declared."""
    path = '$["' + field.name.replace("\\", "\\\\").replace('"', '\\"') + '"]'
    literal = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"try_variant_get({values}, '{literal}', '{field.type_name}') AS {quoted(field.name)}"


def schemas_for(table_fields: DataFrame, tables: list[str] | None = None) -> dict[str, list[DeclaredField]]:
    """Declared columns per table, for building typed projections.

    Reads schema configuration only (it grows with the number of tables).
    """
    df = declared_fields(table_fields)
    if tables is not None:
        df = df.where(F.col("table_name").isin(*tables))
    out: dict[str, list[DeclaredField]] = {}
    for r in df.orderBy("table_name", "field_seq").collect():
        out.setdefault(r["table_name"], []).append(
            DeclaredField(r["field_name"], spark_type_name(r["field_type"]), r["effective_from"] and str(r["effective_from"])))
    return out


def target_layouts(table_fields: DataFrame, monitored: DataFrame) -> DataFrame:
    """Column layout of every clean and quarantine target table."""
    fields = declared_fields(table_fields)
    prefixes = monitored.select("table_name", "invalid_prefix")
    tables = fields.select("table_name").distinct().join(prefixes, "table_name", "left").select(
        "table_name", F.coalesce("invalid_prefix", F.lit(DEFAULT_PREFIX)).alias("prefix")
    )
    body = fields.select(
        "table_name",
        F.row_number().over(Window.partitionBy("table_name").orderBy("field_seq")).alias("_i"),
        F.col("field_name").alias("column_name"),
        spark_type_column(F.col("field_type")).alias("spark_type"),
    )
    counts = body.groupBy("table_name").agg(F.max("_i").alias("_n"))

    def fixed(cols: tuple[tuple[str, str], ...]) -> Column:
        return F.array(*[F.struct(F.lit(i + 1).alias("_k"), F.lit(n).alias("column_name"), F.lit(t).alias("spark_type"))
                         for i, (n, t) in enumerate(cols)])

    def layout(kind: str, tail: tuple[tuple[str, str], ...]) -> DataFrame:
        name = F.col("table_name") if kind == "clean" else F.concat(F.col("prefix"), F.col("table_name"))
        head = tables.select(name.alias("target_table"), F.lit(1).alias("position"), F.lit("id").alias("column_name"),
                             F.lit("bigint").alias("spark_type"), F.lit(False).alias("nullable"))
        mid = body.join(tables, "table_name").select(
            name.alias("target_table"), (F.col("_i") + 1).alias("position"), "column_name", "spark_type",
            F.lit(True).alias("nullable"))
        end = tables.join(counts, "table_name").select(
            name.alias("target_table"), F.col("_n").alias("_n"), F.explode(fixed(tail)).alias("c")
        ).select("target_table", (F.col("_n") + 1 + F.col("c._k")).alias("position"), "c.column_name",
                 "c.spark_type", F.lit(True).alias("nullable"))
        return head.unionByName(mid).unionByName(end)

    out = layout("clean", CLEAN_TAIL).unionByName(layout("quarantine", QUARANTINE_TAIL))
    return out.select("target_table", F.col("position").cast("int"), "column_name", "spark_type", "nullable")


def typed_columns(fields: list[DeclaredField], after: Column | None = None) -> list[Column]:
    """Business columns from the after image, converted to their declared types."""
    after = F.col("after") if after is None else after
    return [convert_text(F.try_element_at(after, F.lit(f.name)), f.type_name).alias(f.name) for f in fields]


def record_id(topic_number: Column, partition: Column, offset: Column) -> Column:
    """A deterministic id unique per (topic, partition, offset).

    Packs an 11-bit topic number, a 12-bit partition and a 40-bit offset
    into one positive bigint; records outside those bounds take a 63-bit hash
    of their position instead.
    """
    packed = (
        topic_number.cast("bigint") * F.lit(1 << 52)
        + partition.cast("bigint") * F.lit(1 << 40)
        + offset.cast("bigint")
    )
    fits = (topic_number < 2048) & partition.between(0, 4095) & offset.between(0, (1 << 40) - 1)
    hashed = F.xxhash64(F.lit("cellgate"), topic_number, partition, offset).bitwiseAND(F.lit((1 << 63) - 1))
    return F.when(fits, packed).otherwise(hashed)


_LINEAGE = ("topic", "kafka_partition", "kafka_offset")
_LINEAGE_TYPES = ("string", "int", "bigint")
# The business columns of all tables, each row with those of its own table.
VALUES = "row_values"
TAILS = {"clean": CLEAN_TAIL, "quarantine": QUARANTINE_TAIL}


def stored_name(name: str, declared: set[str]) -> str:
    """Name of a fixed column in a result table.

    A fixed column (``id``, metadata, governance or position) whose name a
    declared business column already uses, compared case-insensitively as
    Spark does, is shown with a leading underscore.
    """
    while name.lower() in declared:
        name = "_" + name
    return name


def shared_schema(kind: str) -> dict[str, str]:
    """Columns and type names of the dataset that all tables of a kind (clean or quarantine) share."""
    return {"id": "bigint", VALUES: "variant", **dict(TAILS[kind]), **dict(zip(_LINEAGE, _LINEAGE_TYPES)),
            "target": "string", "batch_id": "bigint"}


def target_columns(kind: str, fields: list[DeclaredField]) -> list[str]:
    """Columns of one result table, read from the shared dataset, in layout order and as SQL text."""
    declared = {f.name.lower() for f in fields}
    fixed = [*[n for n, _ in TAILS[kind]], *_LINEAGE, "batch_id"]
    return [
        f"id AS {quoted(stored_name('id', declared))}",
        *[read_value(VALUES, f) for f in fields],
        *[f"{n} AS {quoted(stored_name(n, declared))}" for n in fixed],
    ]


def _clean_tail() -> list[Column]:
    cols = [
        F.col("record_key"),
        convert_text(F.col("record_timestamp"), "timestamp_ntz"),
        F.col("opcode"),
        F.col("raw_value"),
        F.col("kafka_ts"),
    ]
    return [c.alias(n) for c, (n, _) in zip(cols, CLEAN_TAIL)]


def _quarantine_tail(write_time: Column | None = None) -> list[Column]:
    stamp = write_time if write_time is not None else F.current_timestamp().cast("timestamp_ntz")
    reason = F.coalesce(F.col("error_fields"), F.col("stage"))
    cols = [
        F.col("record_id").cast("bigint"),
        stamp,
        F.lit(None).cast("timestamp_ntz"),
        F.concat(F.lit(RULE_DESCRIPTION_LABEL), reason, F.lit("]")),
        F.lit(None).cast("string"),
        F.lit(None).cast("string"),
        F.lit(GOVERNANCE_SOURCE),
        F.lit(None).cast("string"),
        F.col("kafka_ts"),
    ]
    return [c.alias(n) for c, (n, _) in zip(cols, QUARANTINE_TAIL)]


def clean_rows(verdicts: DataFrame, fields: list[DeclaredField]) -> DataFrame:
    """Clean-table rows: position, business columns, record metadata and raw JSON."""
    return verdicts.select(*_LINEAGE, *typed_columns(fields), *_clean_tail())


def quarantine_rows(verdicts: DataFrame, fields: list[DeclaredField], write_time: Column | None = None) -> DataFrame:
    """Quarantine-table rows: position, business columns and governance columns."""
    return verdicts.select(*_LINEAGE, *typed_columns(fields), *_quarantine_tail(write_time))


def shared_rows(verdicts: DataFrame, kind: str, write_time: Column) -> DataFrame:
    """Rows of all tables of a kind as their shared dataset holds them; ``fields`` is the layout of each row's table."""
    tail = _clean_tail() if kind == "clean" else _quarantine_tail(write_time)
    return verdicts.where(F.col("route") == kind).select(
        F.col("record_id").alias("id"), typed_values(F.col("after"), F.col("fields"), F.col("kafka_ts")).alias(VALUES),
        *tail, *_LINEAGE, "target")


def poison_rows(verdicts: DataFrame) -> DataFrame:
    """Messages that did not decode, with key, raw text and why."""
    raw = F.col("raw_value")
    # A message that did decode is here because a rule with an invalid pattern applies to it.
    unchecked = F.col("after").isNotNull() if "after" in verdicts.columns else F.lit(False)
    reason = F.when(unchecked, F.lit("invalid_pattern")).when(raw.isNull(), F.lit("null")).when(is_blank(raw), F.lit("blank")).otherwise(F.lit("malformed"))
    return verdicts.where(F.col("stage") == "system").select(
        *_LINEAGE, "record_key", raw, reason.alias("reason"), F.col("kafka_ts").alias("log_timestamp"))


def delete_rows(verdicts: DataFrame) -> DataFrame:
    """Delete changes that reached the rules or skip gate, with their key value."""
    key_value = F.when(F.col("keyfields").isNotNull(), F.try_element_at("after", F.col("keyfields")))
    return verdicts.where((F.col("opcode") == "D") & F.col("stage").isin("passed", "skipped", "rules")).select(
        *_LINEAGE, "table_name", F.col("keyfields").alias("key_field"), key_value.alias("key_value"), "success")


def routes(has_schema: Column) -> Column:
    """Where a verdict is written: clean, quarantine, unrouted, or nowhere."""
    no_target = is_blank(F.col("table_name")) | ~has_schema
    return (
        F.when(F.col("stage").isin("system", "empty"), F.lit("none"))
        .when(no_target, F.lit("unrouted"))
        .when(F.col("success"), F.lit("clean"))
        .otherwise(F.lit("quarantine"))
    )
