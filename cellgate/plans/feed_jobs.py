"""Feed jobs: export a table as a change feed, corrupt it, measure what rules catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.functions.convert import spark_type_name
from cellgate.operators.envelope import decode_messages, first_records
from cellgate.operators.feeds import cell_text, encode_changes, text_image, uniform
from cellgate.operators.gate import sized_broadcast
from cellgate.operators.rules import latest_rule_sets, regex_patterns, violations
from cellgate.session import run_dir
from cellgate.sources.sinks import publish_messages, target_path, write_batch
from cellgate.sources.tables import load_tables

PERSON_TABLE = "baseinfo"
PERSON_TOPIC = "cdc.crm.baseinfo"
PERSON_DATABASE = "crm"
PERSON_KEY = "idcard"
DEFAULT_EXPORT_TIME = "2026-03-16 00:00:00"
DEFAULT_SEED = 42


def _with_one_row(df: DataFrame, one: DataFrame, table: str) -> DataFrame:
    """Attach a one-row-per-table configuration row to every row of ``df``.

    An equi-join on the table name against a size-checked broadcast, so the
    big side is never shuffled.
    """
    return df.withColumn("_cfg_key", F.lit(table)).join(
        sized_broadcast(one.withColumnRenamed("table_name", "_cfg_key")), "_cfg_key"
    ).drop("_cfg_key")


def change_feed_export(spark: SparkSession, root: str, export_time: str = DEFAULT_EXPORT_TIME) -> DataFrame:
    """The person snapshot as insert messages of the person topic (and publish them)."""
    snap = load_tables(spark, root).snapshot
    messages = encode_changes(snap, topic=PERSON_TOPIC, database=PERSON_DATABASE, table=PERSON_TABLE,
                              key_field=PERSON_KEY, export_time=export_time)
    out = target_path(run_dir(spark, "change-feed"), "messages")
    publish_messages(messages.select(F.col("topic").alias("out_topic"), "msg_key", "msg_value"), out)
    return spark.read.json(out, schema="key string, value string, topic string, batch_id bigint").select(
        "topic", F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))


def _latest_person_rules(spark: SparkSession, root: str) -> tuple[DataFrame, list[str] | None]:
    rules = load_tables(spark, root).rules
    latest = latest_rule_sets(rules).where(F.col("table_name") == PERSON_TABLE).select("table_name", "rules")
    return latest, regex_patterns(rules)


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """The typed person snapshot checked at rest with the latest person rules."""
    snap = load_tables(spark, root).snapshot
    latest, patterns = _latest_person_rules(spark, root)
    rows = _with_one_row(snap.select("personid", "idcard", text_image(snap).alias("_after")), latest, PERSON_TABLE)
    return rows.select(
        "personid", "idcard", F.explode(violations(F.col("rules"), F.col("_after"), patterns)).alias("v")
    ).select("personid", "idcard", "v.field_name", "v.code")


def _fault_specs(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One row: the table's bad-row percentage and its corruptible fields."""
    tables = load_tables(spark, root)
    fields = (
        tables.feeds.where((F.col("table_name") == table) & (F.size("bad_values") > 0))
        .dropDuplicates(["table_name", "field_seq"])
        .groupBy("table_name")
        .agg(F.array_sort(F.collect_list(F.struct("field_seq", "field_name", "bad_values", "bad_probability")))
             .alias("_fields"))
    )
    pct = tables.monitored.where(F.col("table_name") == table).select("table_name", "bad_row_pct")
    return pct.join(fields, "table_name")


def corrupted_snapshot(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Snapshot rows with ``_bad``: a map from replaced column to its bad value.

    A row is picked with probability bad_row_pct / 100; in a picked row each
    corruptible field is replaced with probability bad_probability / 100 by
    a uniformly chosen bad value.  Draws hash the seed and the row's values.
    """
    snap = load_tables(spark, root).snapshot
    row_hash = F.md5(F.to_json(F.struct(*snap.columns)))
    rows = _with_one_row(snap.withColumn("_row", row_hash), _fault_specs(spark, root, PERSON_TABLE), PERSON_TABLE)
    picked = uniform(seed, "_row", F.lit("row")) < F.col("bad_row_pct") / F.lit(100.0)

    def replacement(f: Column) -> Column:
        hit = uniform(seed, "_row", f["field_name"], F.lit("cell")) < f["bad_probability"] / F.lit(100.0)
        index = F.floor(uniform(seed, "_row", f["field_name"], F.lit("value")) * F.size(f["bad_values"])) + 1
        return F.struct(f["field_name"].alias("field_name"),
                        F.when(picked & hit, F.element_at(f["bad_values"], index.cast("int"))).alias("bad_value"),
                        (picked & hit).alias("hit"))

    chosen = F.filter(F.transform(F.col("_fields"), replacement), lambda x: x["hit"])
    bad = F.map_from_entries(F.transform(chosen, lambda x: F.struct(x["field_name"], x["bad_value"])))
    return rows.select(*snap.columns, bad.alias("_bad"))


def fault_injection(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replaced cells of the corrupted person snapshot (and write the corrupted copy)."""
    corrupted = corrupted_snapshot(spark, root, seed)
    cols = [c for c in corrupted.columns if c != "_bad"]
    texts = {c: F.coalesce(F.try_element_at("_bad", F.lit(c)), cell_text(F.col(c), corrupted.schema[c].dataType))
             for c in cols}
    out = target_path(run_dir(spark, "fault-injection"), "person_snapshot_corrupted")
    write_batch(corrupted.select(*[texts[c].alias(c) for c in cols]), out, seed)
    return corrupted.select("personid", F.explode("_bad").alias("field_name", "bad_value"))


def fault_detection_rate(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                         export_time: str = DEFAULT_EXPORT_TIME) -> DataFrame:
    """Share of injected faults per field that the latest person rules catch.

    The corrupted snapshot goes through the real path: encoded as change
    messages, decoded, then checked.
    """
    corrupted = corrupted_snapshot(spark, root, seed)
    cols = [c for c in corrupted.columns if c != "_bad"]
    texts = {c: F.coalesce(F.try_element_at("_bad", F.lit(c)), cell_text(F.col(c), corrupted.schema[c].dataType))
             for c in cols}
    messages = encode_changes(corrupted, topic=PERSON_TOPIC, database=PERSON_DATABASE, table=PERSON_TABLE,
                              key_field=PERSON_KEY, export_time=export_time, texts=texts, columns=cols,
                              keep=("_bad",))
    decoded = first_records(decode_messages(messages, "msg_value"))
    latest, patterns = _latest_person_rules(spark, root)
    judged = _with_one_row(decoded.select("_bad", "after"), latest, PERSON_TABLE)
    failed = F.transform(violations(F.col("rules"), F.col("after"), patterns), lambda v: v["field_name"])
    cells = judged.select(F.explode("_bad").alias("field_name", "bad_value"), failed.alias("_failed"))
    per_field = cells.groupBy("field_name").agg(
        F.count("*").alias("injected"),
        F.count_if(F.array_contains("_failed", F.col("field_name"))).alias("caught"),
    )
    return per_field.select("field_name", "injected", "caught",
                            (F.col("caught") / F.col("injected")).cast("double").alias("catch_rate"))


# Synthetic person names are made of characters of the basic CJK block.
NAME_FIRST, NAME_LAST = 0x4E00, 0x9FA5
# Leading six digits of resident ID numbers (region codes) used for synthetic IDs.
ID_REGIONS = ("110101", "310101", "320102", "320508", "330102", "350103", "370102", "410105", "420102", "440103")
# Resident ID check digit: weights of the 17 digits, and the digit for each remainder mod 11.
ID_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
ID_CHECK = "10X98765432"


def _idcard(seed: int, ident: Column) -> Column:
    region = F.element_at(F.array(*[F.lit(r) for r in ID_REGIONS]),
                          (F.floor(uniform(seed, ident, F.lit("id-region")) * len(ID_REGIONS)) + 1).cast("int"))
    birth = F.date_format(F.date_add(F.lit("1940-01-01").cast("date"),
                                     F.floor(uniform(seed, ident, F.lit("id-birth")) * 24000).cast("int")), "yyyyMMdd")
    serial = F.lpad(F.floor(uniform(seed, ident, F.lit("id-serial")) * 1000).cast("string"), 3, "0")
    body = F.concat(region, birth, serial)
    total = sum((F.substring(body, i + 1, 1).cast("int") * w for i, w in enumerate(ID_WEIGHTS)), F.lit(0))
    return F.concat(body, F.substring(F.lit(ID_CHECK), (total % 11 + 1).cast("int"), 1))


def _name_char(seed: int, ident: Column, salt: str) -> Column:
    code = F.floor(uniform(seed, ident, F.lit(salt)) * (NAME_LAST - NAME_FIRST + 1)) + NAME_FIRST
    return F.decode(F.unhex(F.hex(code)), "UTF-16BE")


def _name(seed: int, ident: Column) -> Column:
    three = uniform(seed, ident, F.lit("name-len")) < 0.5
    return F.concat(_name_char(seed, ident, "name-1"), _name_char(seed, ident, "name-2"),
                    F.when(three, _name_char(seed, ident, "name-3")).otherwise(F.lit("")))


def _uuid(seed: int, ident: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("uuid"), ident.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1),
                                F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def fill_column(spec, seed: int, ident: Column, run_time: Column) -> Column:
    """One synthetic column from its feed field spec (a Row)."""
    name, method = spec["field_name"], (spec["fill_method"] or "").lower()

    def u(salt: str) -> Column:
        return uniform(seed, ident, F.lit(name), F.lit(salt))

    lo, hi = spec["min_value"], spec["max_value"]
    if method == "sequence":
        value = ident
    elif method in ("random", "random_select") and spec["choices"]:
        value = F.element_at(F.array(*[F.lit(c) for c in spec["choices"]]),
                             (F.floor(u("choice") * len(spec["choices"])) + 1).cast("int"))
    elif method == "random_int" and lo is not None and hi is not None:
        value = F.lit(int(lo)) + F.floor(u("int") * (int(hi) - int(lo) + 1)).cast("bigint")
    elif method == "random_double" and lo is not None and hi is not None:
        value = F.lit(float(lo)) + u("double") * F.lit(float(hi) - float(lo))
    elif method == "idcard":
        value = _idcard(seed, ident)
    elif method == "name":
        value = _name(seed, ident)
    elif method == "phone":
        value = F.concat(F.lit("1"), (F.floor(u("phone-2") * 7) + 3).cast("string"),
                         F.lpad(F.floor(u("phone-rest") * 1e9).cast("bigint").cast("string"), 9, "0"))
    elif method == "birthdate":
        days = F.lit(6580) + F.floor(u("birth") * (29200 - 6580))
        value = F.timestamp_add("SECOND", (-days * 86400).cast("bigint"), run_time)
    elif method == "current_timestamp":
        value = run_time
    elif method == "recent_timestamp" and spec["days_back"] is not None:
        value = F.timestamp_add("SECOND", (-F.floor(u("recent") * spec["days_back"] * 86400)).cast("bigint"), run_time)
    elif method == "uuid":
        value = _uuid(seed, ident)
    else:
        value = F.lit(None)
    target = spark_type_name(spec["field_type"])
    if target == "decimal(10,2)":
        return F.round(value.cast("double"), 2).try_cast(target).alias(name)
    if target == "binary":
        return value.cast("string").cast("binary").alias(name)
    return value.try_cast(target).alias(name)


def synthesize_table(spark: SparkSession, root: str, table: str = PERSON_TABLE, n: int = 100_000,
                     seed: int = DEFAULT_SEED, run_time: str = DEFAULT_EXPORT_TIME) -> DataFrame:
    """A load-test table of n rows built from the table's feed field specs.

    The field specs are configuration (one row per column) and become one
    expression each; rows come from ``spark.range`` and are generated in
    parallel with no shuffle.
    """
    specs = (
        load_tables(spark, root).feeds.where(F.col("table_name") == table)
        .dropDuplicates(["table_name", "field_seq"]).orderBy("field_seq").collect()
    )
    ident = F.col("id")
    rt = F.lit(run_time).cast("timestamp_ntz")
    return spark.range(1, n + 1).select(*[fill_column(s, seed, ident, rt) for s in specs])
