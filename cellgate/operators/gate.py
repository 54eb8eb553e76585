"""The gate: envelope stages, rule dispatch and one verdict per record.

Stages run in a fixed order and the first failure wins:

``system``     the message does not decode, or a rule that applies to it has an
               invalid pattern; a message does not decode (NULL, blank, broken JSON, a JSON
               value other than an object or null, ``data`` not an array, or
               ``data[0]`` not an object);
``empty``      no records;
``auth``       blank database, table or opcode, or an opcode other than
               exactly ``I``, ``U`` or ``D``;
``structure``  no after image in either dialect (an empty image is present);
``skipped``    the table is configured with ``skip_validation``;
``rules``/``passed``  the record was checked, with or without violations.

A table is configured for a record when the monitored-table configuration
names it exactly and its ``onboarded_at`` is not after the record's arrival
time.  Configuration is one row per table, joined by broadcast after a size
check, so the record stream is never shuffled for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgate.functions.text import is_blank
from cellgate.operators.envelope import decode_messages, first_records, later_records
from cellgate.operators.rules import (
    MAX_LITERAL_PATTERNS,
    UNCHECKED,
    error_fields,
    invalid_patterns,
    regex_patterns,
    set_aside,
    table_rule_config,
    version_at,
    violations,
)

VALID_OPCODES = ("I", "U", "D")

# Configuration rows broadcast without question up to this many rows; the
# configuration grows with the number of monitored tables, not with the data.
MAX_BROADCAST_ROWS = 200_000

STAGES = ("system", "empty", "auth", "structure", "skipped", "rules", "passed")

VERDICT_COLUMNS = (
    "topic",
    "kafka_partition",
    "kafka_offset",
    "record_key",
    "table_name",
    "opcode",
    "stage",
    "success",
    "rules_version",
    "error_fields",
    "error_count",
    "log_timestamp",
)


# Rule rows whose arrays may ride along on the broadcast configuration.
MAX_BROADCAST_RULES = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows``.

    Past the bound the join is left to the planner (and AQE's skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame, bounds: list[tuple[DataFrame, int]]) -> DataFrame:
    """Hint a broadcast when each source of ``df`` is within its row bound.

    For a DataFrame derived from small inputs (one output row per input row
    of the first, arrays drawn from the others) counting the inputs proves
    the size of ``df`` without computing it.
    """
    fits = all(src.limit(limit + 1).count() <= limit for src, limit in bounds)
    return F.broadcast(df) if fits else df


@dataclass(frozen=True)
class GateConfig:
    """Per-table configuration as one DataFrame, plus literal regex patterns."""

    tables: DataFrame
    patterns: list[str] | None
    broadcast: bool = True
    invalid: tuple[str, ...] = ()  # patterns that do not compile; what reaches them is not checked


def gate_config(monitored: DataFrame, rule_specs: DataFrame) -> GateConfig:
    """Join monitored tables with their versioned rule sets (one row per table)."""
    n_tables, n_rules, patterns = config_profile(monitored, rule_specs)
    named = patterns if patterns is not None else regex_patterns(rule_specs, limit=None)
    invalid = invalid_patterns(rule_specs.sparkSession, named)
    rules = table_rule_config(set_aside(rule_specs, invalid))
    tables = monitored.select(
        F.col("table_name").alias("_cfg_table"),
        F.col("onboarded_at").alias("_cfg_onboarded_at"),
        F.col("skip_validation").alias("_cfg_skip"),
        F.col("invalid_prefix").alias("_cfg_prefix"),
    ).join(rules.withColumnRenamed("table_name", "_cfg_table").withColumnRenamed("versions", "_cfg_versions"),
           "_cfg_table", "left")
    # One row per monitored table (names are unique), carrying its rule arrays,
    # so the two input row counts bound what is broadcast.
    fits = n_tables <= MAX_BROADCAST_ROWS and n_rules <= MAX_BROADCAST_RULES
    literals = None if patterns is None else [p for p in patterns if p not in invalid]
    return GateConfig(F.broadcast(tables) if fits else tables, literals, fits, tuple(invalid))


def config_profile(monitored: DataFrame, rule_specs: DataFrame) -> tuple[int, int, list[str] | None]:
    """Row counts of both configuration tables and the distinct regex patterns, in one job.

    Patterns come back only when there are at most MAX_LITERAL_PATTERNS of them.
    """
    regex = F.coalesce(F.col("enabled"), F.lit(False)) & (F.col("rule_type") == "regex") & (
        F.col("pattern").isNotNull()) & (F.col("pattern") != "")
    rows = (
        monitored.select(F.lit("tables").alias("k"), F.lit(None).cast("string").alias("p"))
        .unionByName(rule_specs.select(F.lit("rules").alias("k"), F.when(regex, F.col("pattern")).alias("p")))
        .groupBy("k", "p").count()
        .limit(MAX_LITERAL_PATTERNS + 3)
        .collect()
    )
    n_tables = sum(r["count"] for r in rows if r["k"] == "tables")
    patterns = sorted(r["p"] for r in rows if r["k"] == "rules" and r["p"] is not None)
    if len(rows) > MAX_LITERAL_PATTERNS + 2:
        return monitored.count(), rule_specs.count(), None
    n_rules = sum(r["count"] for r in rows if r["k"] == "rules")
    return n_tables, n_rules, patterns


def auth_failed(database_name: Column, table_name: Column, opcode: Column) -> Column:
    return (
        is_blank(database_name)
        | is_blank(table_name)
        | is_blank(opcode)
        | ~F.coalesce(opcode.isin(*VALID_OPCODES), F.lit(False))
    )


def envelope_stage(decoded: Column, record_count: Column, database_name: Column, table_name: Column,
                   opcode: Column, after: Column, configured: Column, skip: Column,
                   source_type: Column | None = None, source_types: tuple[str, ...] | None = None) -> Column:
    """First envelope gate a record fails, else 'skipped' or 'checked'.

    ``source_types``, when given, also fails records whose source type is not
    exactly one of them at the metadata gate (off by default).
    """
    meta_bad = auth_failed(database_name, table_name, opcode)
    if source_types is not None and source_type is not None:
        meta_bad = meta_bad | ~F.coalesce(source_type.isin(*source_types), F.lit(False))
    return (
        F.when(~decoded, F.lit("system"))
        .when(record_count == 0, F.lit("empty"))
        .when(meta_bad, F.lit("auth"))
        .when(after.isNull(), F.lit("structure"))
        .when(configured & F.coalesce(skip, F.lit(False)), F.lit("skipped"))
        .otherwise(F.lit("checked"))
    )


def apply_gates(records: DataFrame, config: GateConfig, time_col: str = "kafka_ts",
                source_types: tuple[str, ...] | None = None) -> DataFrame:
    """Stage, rule checks and verdict for decoded records.

    ``records`` holds the columns of ``first_records`` (or ``later_records``;
    a non-object element of those is a ``system`` failure).
    """
    ts = F.col(time_col)
    joined = records.join(config.tables, F.col("table_name") == F.col("_cfg_table"), "left")
    configured = F.coalesce(F.col("_cfg_onboarded_at") <= ts, F.lit(False))
    decoded = F.col("decoded")
    if "is_object" in records.columns:
        decoded = decoded & F.col("is_object")
    envelope = envelope_stage(
        decoded, F.col("record_count"), F.col("database_name"), F.col("table_name"),
        F.col("opcode"), F.col("after"), configured, F.col("_cfg_skip"),
        F.col("source_type"), source_types,
    )
    version = version_at(F.col("_cfg_versions"), ts)
    checked = (F.col("envelope_stage") == "checked") & F.col("configured")
    staged = joined.select(
        *records.columns,
        configured.alias("configured"),
        F.coalesce(F.col("_cfg_prefix"), F.lit("e_")).alias("invalid_prefix"),
        envelope.alias("envelope_stage"),
        version.alias("_version"),
    )
    viol = F.when(checked & F.col("_version").isNotNull(),
                  violations(F.col("_version.rules"), F.col("after"), config.patterns))
    judged = staged.select(
        *[c for c in staged.columns if c != "_version"],
        F.when(checked, F.col("_version.rules_version")).alias("rules_version"),
        F.coalesce(viol, F.array().cast("array<struct<field_name:string,rule_id:bigint,rule_seq:int,"
                                        "rule_type:string,code:string,value:string,message:string>>"))
        .alias("violations"),
    )
    failed = F.col("violations")
    if config.invalid:  # the other rules' violations stay visible
        judged = judged.withColumns({
            "unchecked": F.exists(failed, lambda x: x["code"] == UNCHECKED),
            "violations": F.filter(failed, lambda x: x["code"] != UNCHECKED)})
        failed = F.when(F.col("unchecked"), F.filter(failed, lambda x: F.lit(False))).otherwise(failed)
    stage = F.when(F.col("envelope_stage") != "checked", F.col("envelope_stage")).when(F.size(failed) > 0, "rules").otherwise("passed")
    if config.invalid:
        stage = F.when(F.col("unchecked"), "system").otherwise(stage)
    return judged.select(
        "*",
        stage.alias("stage"),
        stage.isin("passed", "skipped").alias("success"),
        error_fields(failed).alias("error_fields"),
        F.size(failed).cast("int").alias("error_count"),
        F.col(time_col).alias("log_timestamp"),
    )


def as_records(messages: DataFrame) -> DataFrame:
    """Landed messages with the input key and value under verdict names."""
    return messages.select(
        "topic", "kafka_partition", "kafka_offset",
        F.col("msg_key").alias("record_key"), "kafka_ts",
        F.col("msg_value").alias("raw_value"),
    )


def judge_messages(messages: DataFrame, config: GateConfig) -> DataFrame:
    """Verdict row per landed message (copies not yet removed)."""
    decoded = decode_messages(as_records(messages), "raw_value")
    return apply_gates(first_records(decoded), config)


def judge_later_records(messages: DataFrame, config: GateConfig) -> DataFrame:
    """Verdict rows for records after the first, each judged as if it were first."""
    decoded = decode_messages(as_records(messages), "raw_value")
    return apply_gates(later_records(decoded), config)
