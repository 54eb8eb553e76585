"""Reports for people who edit rules: what another version would decide, and what an invalid pattern leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.functions.text import is_present
from cellgate.operators.gate import sized_broadcast
from cellgate.operators.rules import INVALID_REGEX, effective_rules, rule_versions, set_aside, table_rule_config, version_at, violations
from cellgate.plans.context import GateRun


def rule_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per day, table and field, what every rule version of the table would reject, and how that differs from what did apply.

    One pass over the records: each is checked under all versions of its table.
    """
    run = GateRun(spark, root)
    versions = table_rule_config(run.rules).select(F.col("table_name").alias("_table"), "versions")
    judged = run.judged.where("envelope_stage = 'checked' AND configured").join(
        sized_broadcast(versions), F.col("table_name") == F.col("_table"))
    each = F.transform("versions", lambda v: F.struct(v["rules_version"].alias("rules_version"), F.array_distinct(
        violations(v["rules"], F.col("after"), run.config.patterns)["field_name"]).alias("failed")))
    records = run.records(F.to_date("kafka_ts").alias("log_date"), "table_name", each.alias("each"),
                          F.array_distinct(F.col("violations.field_name")).alias("in_force"), source=judged)
    day = ("log_date", "table_name")
    verdicts = records.select(*day, "in_force", F.inline("each")).select(
        *day, "rules_version", "in_force", "failed", F.explode(F.array_union("failed", "in_force")).alias("field_name"))
    now, before = F.array_contains("failed", F.col("field_name")), F.array_contains("in_force", F.col("field_name"))
    counts = verdicts.groupBy(*day, "rules_version", "field_name").agg(
        F.count_if(now).alias("rejects"), F.count_if(now & ~before).alias("newly_rejected"), F.count_if(~now & before).alias("newly_accepted"))
    rows = rule_versions(run.rules).select("table_name", "rules_version").join(
        effective_rules(run.rules).select("table_name", "field_name").distinct(), "table_name")
    return records.groupBy(*day).agg(F.count("*").alias("records")).join(rows, "table_name").join(
        counts, [*day, "rules_version", "field_name"], "left").select(
        *day, "rules_version", "field_name", "records",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rejects", "newly_rejected", "newly_accepted")])


def invalid_pattern_rules(run: GateRun) -> DataFrame:
    """Each applied rule whose pattern is invalid: the records it applies to, those left unchecked, and those that other rules reject."""
    rules = table_rule_config(set_aside(run.rules, list(run.config.invalid))).select(F.col("table_name").alias("_table"), "versions")
    judged = run.judged.where("envelope_stage = 'checked' AND configured").join(
        sized_broadcast(rules), F.col("table_name") == F.col("_table"))
    broken = F.filter(version_at(F.col("versions"), F.col("kafka_ts"))["rules"], lambda r: r["rule_type"] == INVALID_REGEX)
    reached = F.transform(broken, lambda r: F.struct(
        r["rule_id"].alias("rule_id"), r["field_name"].alias("field_name"), is_present(F.try_element_at("after", r["field_name"])).alias("present")))
    version = version_at(F.col("versions"), F.col("kafka_ts"))["rules_version"]
    records = run.records("table_name", version.alias("rules_version"), (F.size("violations") > 0).alias("rejected"),
                          reached.alias("reached"), source=judged)
    return records.select("table_name", "rules_version", "rejected", F.inline("reached")).groupBy(
        "rule_id", "table_name", "rules_version", "field_name").agg(
        F.count("*").alias("records"), F.count_if("present").alias("unchecked"), F.count_if("rejected").alias("other_rejects"))
