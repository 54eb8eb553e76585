"""Versioned rule configuration and the rule checks as native expressions.

A rule version is the set of rule rows with one table name and version
label.  It starts at the least ``effective_from`` of its rows and applies to
records of that table that arrive at or after its start, until the next
later start of the same table.  Within a version only enabled rules count,
and the last rule on a field (greatest ``rule_seq``, then ``rule_id``) is the
one applied, whatever its type.

Checks (``enum``, ``range``, ``regex``, ``length``) turn into one
``transform`` over the record's array of applicable rules, so a record is
checked in a single pass with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.functions.text import is_java_double, java_trim, utf16_length

CHECKED_TYPES = ("enum", "range", "regex", "length")

# Type that regex rules take whose pattern is no valid Java pattern, and their code.
INVALID_REGEX = "invalid_regex"
UNCHECKED = "unchecked"

# Struct field order matters: rule sets sort by (rule_seq, rule_id).
RULE_FIELDS = (
    "rule_seq",
    "rule_id",
    "field_name",
    "rule_type",
    "allowed_values",
    "min_value",
    "max_value",
    "pattern",
    "min_length",
    "max_length",
    "message",
    "description",
)

# Distinct regex patterns up to this many become literal branches, so each is
# compiled once per task; beyond it patterns are compiled per row.
MAX_LITERAL_PATTERNS = 256


def rule_versions(rule_specs: DataFrame) -> DataFrame:
    """(table_name, rules_version, effective_from): each version's start."""
    return rule_specs.groupBy("table_name", "rules_version").agg(
        F.min("effective_from").alias("effective_from")
    )


def effective_rule_rows(rule_specs: DataFrame) -> DataFrame:
    """The single applied rule per table, version and field, all rule columns kept."""
    versions = rule_versions(rule_specs)
    enabled = rule_specs.where(F.coalesce(F.col("enabled"), F.lit(False)))
    w = Window.partitionBy("table_name", "rules_version", "field_name").orderBy(
        F.col("rule_seq").desc(), F.col("rule_id").desc()
    )
    winners = (
        enabled.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "effective_from")
    )
    return winners.join(versions, ["table_name", "rules_version"])


def effective_rules(rule_specs: DataFrame) -> DataFrame:
    """The rule applied per table, version and field, with the version's start."""
    return effective_rule_rows(rule_specs).select(
        "table_name", "rules_version", "effective_from", "field_name", "rule_id", "rule_type"
    )


def version_rule_sets(rule_specs: DataFrame) -> DataFrame:
    """One row per table and version: start and its applied rules in rule order."""
    versions = rule_versions(rule_specs)
    rules = effective_rule_rows(rule_specs)
    per_version = rules.groupBy("table_name", "rules_version").agg(
        F.array_sort(F.collect_list(F.struct(*RULE_FIELDS))).alias("rules")
    )
    return versions.join(per_version, ["table_name", "rules_version"], "left").select(
        "table_name",
        "rules_version",
        "effective_from",
        F.coalesce(F.col("rules"), F.array().cast(per_version.schema["rules"].dataType)).alias("rules"),
    )


def latest_rule_sets(rule_specs: DataFrame) -> DataFrame:
    """Each table's latest version (greatest start) with its applied rules."""
    sets = version_rule_sets(rule_specs)
    w = Window.partitionBy("table_name").orderBy(F.col("effective_from").desc(), F.col("rules_version").desc())
    return sets.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def table_rule_config(rule_specs: DataFrame) -> DataFrame:
    """One row per table: its versions sorted by start, each with its rules."""
    sets = version_rule_sets(rule_specs)
    return sets.groupBy("table_name").agg(
        F.array_sort(
            F.collect_list(F.struct("effective_from", "rules_version", "rules"))
        ).alias("versions")
    )


def version_at(versions: Column, ts: Column) -> Column:
    """The version in force at ``ts``: the last one whose start is not after it."""
    started = F.filter(versions, lambda v: v["effective_from"] <= ts)
    return F.try_element_at(started, F.lit(-1))


def regex_patterns(rule_specs: DataFrame, limit: int | None = MAX_LITERAL_PATTERNS) -> list[str] | None:
    """Distinct patterns of enabled regex rules, or None when there are more than ``limit``.

    Reads the rule configuration only, which grows with the number of tables.
    """
    found = (
        rule_specs.where(F.coalesce(F.col("enabled"), F.lit(False)) & (F.col("rule_type") == "regex"))
        .where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
        .select("pattern")
        .distinct()
    )
    rows = (found if limit is None else found.limit(limit + 1)).collect()
    return None if limit is not None and len(rows) > limit else sorted(r["pattern"] for r in rows)


def _anchored(pattern: str) -> str:
    return "\\A(?:" + pattern + ")\\z"


def _regex_match(t: Column, pattern: Column, literals: list[str] | None) -> Column:
    """``t`` wholly matches ``pattern`` (Java syntax)."""
    dynamic = F.rlike(t, F.concat(F.lit("\\A(?:"), pattern, F.lit(")\\z")))
    if not literals:
        return dynamic
    expr = dynamic
    for p in reversed(literals):
        expr = F.when(pattern == F.lit(p), t.rlike(_anchored(p))).otherwise(expr)
    return expr


def invalid_patterns(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Those of ``patterns`` that Java cannot compile."""
    invalid = []
    for pattern in patterns:
        try:
            spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException:  # what Spark makes of a PatternSyntaxException
            invalid.append(pattern)
    return invalid


def set_aside(rule_specs: DataFrame, invalid: list[str]) -> DataFrame:
    """``rule_specs`` with regex rules of invalid patterns marked, so that they never run."""
    broken = (F.col("rule_type") == "regex") & F.col("pattern").isin(invalid)
    return rule_specs.withColumn("rule_type", F.when(broken, INVALID_REGEX).otherwise(F.col("rule_type"))) if invalid else rule_specs


def rule_codes(rule: Column, v: Column, literals: list[str] | None = None) -> Column:
    """Failure codes of one rule on one cell value; empty when it passes.

    A value can break both bounds of a range or length whose least is above its greatest.

    NULL, absent and blank values (after trimming characters up to U+0020)
    pass every rule.  Types other than the four checked ones pass.
    """
    t = java_trim(v)
    present = v.isNotNull() & (t != F.lit(""))
    rtype = rule["rule_type"]

    allowed = rule["allowed_values"]
    enum_code = F.when(
        allowed.isNotNull() & (F.size(allowed) > 0) & ~F.coalesce(F.array_contains(allowed, t), F.lit(False)),
        F.lit("enum"),
    )

    d = F.when(is_java_double(t), t.try_cast("double"))
    number = F.when(~F.isnan(d), d)
    range_codes = F.when(~is_java_double(t), F.array(F.lit("not_numeric"))).otherwise(
        F.array(F.when(number < rule["min_value"], "below_min"), F.when(number > rule["max_value"], "above_max")))

    pattern = rule["pattern"]
    regex_code = F.when(
        pattern.isNotNull() & (pattern != F.lit("")) & ~_regex_match(t, pattern, literals), F.lit("regex")
    )

    n = utf16_length(v)
    length_codes = F.array(F.when(n < rule["min_length"], "too_short"), F.when(n > rule["max_length"], "too_long"))
    codes = (
        F.when(~present, F.lit(None))
        .when(rtype == "enum", F.array(enum_code))
        .when(rtype == "range", range_codes)
        .when(rtype == "regex", F.array(regex_code))
        .when(rtype == "length", length_codes)
        .when(rtype == INVALID_REGEX, F.array(F.lit(UNCHECKED)))
    )
    return F.coalesce(F.array_compact(codes), F.array().cast("array<string>"))


def rule_code(rule: Column, v: Column, literals: list[str] | None = None) -> Column:
    """The first failure code of one rule on one cell value, NULL when it passes."""
    return F.get(rule_codes(rule, v, literals), 0)


def violations(rules: Column, after: Column, literals: list[str] | None = None) -> Column:
    """All violations of a record, in rule order: array<struct<field_name,
    rule_id, rule_seq, rule_type, code, value, message>>.  Nothing short-circuits."""
    def failed(r: Column) -> Column:
        value = F.try_element_at(after, r["field_name"])
        return F.transform(rule_codes(r, value, literals), lambda code: F.struct(
            *[r[c].alias(c) for c in ("field_name", "rule_id", "rule_seq", "rule_type")],
            code.alias("code"), value.alias("value"), r["message"].alias("message")))

    return F.flatten(F.transform(rules, failed))


def error_fields(viol: Column) -> Column:
    """Distinct violated field names, in rule order, joined by ','; NULL if none."""
    names = F.array_distinct(F.transform(viol, lambda x: x["field_name"]))
    return F.when(F.size(viol) > 0, F.array_join(names, ","))
