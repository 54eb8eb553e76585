"""Reports over the gate's verdicts: counts, reject breakdowns, hourly stats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.functions.text import parse_timestamp_text
from cellgate.operators.gate import VERDICT_COLUMNS
from cellgate.operators.project import delete_rows
from cellgate.plans.context import GateRun
from cellgate.session import run_dir
from cellgate.sources.sinks import target_path, written

# The six person fields the quality dashboard breaks rejects down by, in the
# priority order used to give each reject a single primary label.
PERSON_FIELDS = ("sex", "age", "telephone", "bloodtype", "creditscore", "housingareas")

_VERDICT_EXTRA = [c for c in VERDICT_COLUMNS if c not in ("topic", "kafka_partition", "kafka_offset")]


def gate_verdicts(run: GateRun, where: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One verdict row per distinct record, in the batch gate's columns."""
    return run.records(*_VERDICT_EXTRA, *extra, where=where).select(*VERDICT_COLUMNS, *extra)


def _failed_on(field: str) -> Column:
    return F.array_contains(F.col("violations.field_name"), F.lit(field))


def verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid against invalid record counts."""
    recs = GateRun(spark, root).records("success")
    verdict = F.when(F.col("success"), F.lit("valid")).otherwise(F.lit("invalid"))
    return recs.groupBy(verdict.alias("verdict")).agg(F.count("*").alias("records"))


def reject_total(spark: SparkSession, root: str) -> DataFrame:
    """Number of rejected records (one row, 0 when none)."""
    recs = GateRun(spark, root).records(where=~F.col("success"))
    return recs.agg(F.count("*").alias("rejects"))


def rejects_by_opcode(spark: SparkSession, root: str) -> DataFrame:
    recs = GateRun(spark, root).records("opcode", where=~F.col("success"))
    return recs.groupBy("opcode").agg(F.count("*").alias("rejects"))


def rejects_by_table(spark: SparkSession, root: str) -> DataFrame:
    recs = GateRun(spark, root).records("table_name", where=~F.col("success"))
    return recs.groupBy("table_name").agg(F.count("*").alias("rejects"))


def rejects_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per person field (multi-label); six rows, zero counts kept.

    One aggregate computes all six counts; ``unpivot`` turns them into rows.
    """
    run = GateRun(spark, root)
    flags = [_failed_on(f).alias(f) for f in PERSON_FIELDS]
    recs = run.records(*flags, where=F.col("stage") == "rules")
    counts = recs.agg(*[F.count_if(F.col(f)).alias(f) for f in PERSON_FIELDS])
    return counts.unpivot([], list(PERSON_FIELDS), "field_name", "rejects").select(
        "field_name", F.col("rejects").cast("bigint")
    )


def rejects_by_primary_error(spark: SparkSession, root: str) -> DataFrame:
    """Each reject once, by its first failing person field in priority order."""
    label: Column = F.lit("other")
    for f in reversed(PERSON_FIELDS):
        label = F.when(_failed_on(f), F.lit(f)).otherwise(label)
    recs = GateRun(spark, root).records(label.alias("primary_error"), where=~F.col("success"))
    return recs.groupBy("primary_error").agg(F.count("*").alias("rejects"))


def rejects_by_day(spark: SparkSession, root: str) -> DataFrame:
    recs = GateRun(spark, root).records("log_timestamp", where=~F.col("success"))
    return recs.groupBy(F.to_date("log_timestamp").alias("log_date")).agg(F.count("*").alias("rejects"))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    recs = GateRun(spark, root).records("table_name", "stage")
    return recs.groupBy("table_name", "stage").agg(F.count("*").alias("records"))


def invalid_rate(invalid: Column, total: Column) -> Column:
    """100 * invalid / total rounded half up to two places.

    floor((20000 * invalid + total) / (2 * total)) is the half-up rounded rate
    in hundredths; the double quotient is exact enough for any count below
    2**40, since a non-integer quotient lies at least 1 / (2 * total) away
    from the next integer.
    """
    hundredths = F.floor((invalid * F.lit(20000) + total) / (total * F.lit(2)))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def hourly_stats(recs: DataFrame, time_col: str, extra: list[Column] | None = None) -> DataFrame:
    """Quality statistics per date, hour and table over verdict rows.

    ``recs`` needs ``table_name``, ``success``, ``time_col`` and one boolean
    column per person field (true when the record failed on it).
    """
    aggs = [
        F.count("*").alias("total_count"),
        F.count_if(F.col("success")).alias("valid_count"),
        F.count_if(~F.col("success")).alias("invalid_count"),
        *[F.count_if(F.col(f"_{f}")).alias(f"{f}_error_count") for f in PERSON_FIELDS],
        *(extra or []),
    ]
    out = recs.groupBy(
        F.to_date(time_col).alias("stat_date"), F.hour(time_col).cast("int").alias("stat_hour"), "table_name"
    ).agg(*aggs)
    return out.withColumn("invalid_rate", invalid_rate(F.col("invalid_count"), F.col("total_count")))


HOURLY_COLUMNS = (
    "stat_date", "stat_hour", "table_name", "total_count", "valid_count", "invalid_count", "invalid_rate",
    *[f"{f}_error_count" for f in PERSON_FIELDS],
)


def person_flags() -> list[Column]:
    return [_failed_on(f).alias(f"_{f}") for f in PERSON_FIELDS]


def quality_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The statistics table: hourly totals per table, valid/invalid counts, rate and person-field failures."""
    recs = GateRun(spark, root).records("table_name", "success", "log_timestamp", *person_flags())
    stats = hourly_stats(recs, "log_timestamp").select(*HOURLY_COLUMNS)
    return written(stats, target_path(run_dir(spark, "statistics"), "quality_stats"))


def quality_stats_by_source_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics keyed by the source commit time, with late arrivals counted."""
    run = GateRun(spark, root)
    commit = parse_timestamp_text(F.col("record_timestamp"))
    recs = run.records(
        "table_name", "success", "kafka_ts", commit.alias("_commit_ts"), *person_flags(),
    ).where(F.col("_commit_ts").isNotNull())
    late = F.count_if(F.col("kafka_ts") > F.col("_commit_ts") + F.expr("INTERVAL 1 HOUR")).alias("late_count")
    out = hourly_stats(recs, "_commit_ts", [late])
    return out.select(
        "stat_date", "stat_hour", "table_name", "total_count", "valid_count", "invalid_count", "invalid_rate",
        "late_count",
    )


def latest_quality_stats(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most recent hourly statistics rows."""
    stats = quality_stats_hourly(spark, root)
    top = stats.orderBy(
        F.col("stat_date").desc(), F.col("stat_hour").desc(), F.col("table_name").asc_nulls_last()
    ).limit(n)
    return top.select(
        "stat_date", "stat_hour", "table_name", "total_count", "invalid_count", "valid_count",
        F.round("invalid_rate", 2).cast("decimal(5,2)").alias("invalid_rate"),
    )


def top_reject_tables(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n tables with the most rejects, ranked 1..n."""
    order = [F.col("rejects").desc(), F.col("table_name").asc_nulls_last()]
    top = rejects_by_table(spark, root).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "table_name", "rejects")


def recent_rejects(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n newest rejected records with person id, name and failing fields."""
    run = GateRun(spark, root)
    recs = run.records(
        "record_key", "table_name", "opcode",
        F.try_element_at("after", F.lit("personid")).alias("personid"),
        F.try_element_at("after", F.lit("name")).alias("name"),
        "stage", "error_fields", "log_timestamp",
        where=~F.col("success"),
    )
    return recs.orderBy(
        F.col("log_timestamp").desc(), "topic", "kafka_partition", "kafka_offset"
    ).limit(n).select(
        "topic", "kafka_partition", "kafka_offset", "record_key", "table_name", "opcode", "personid", "name",
        "stage", "error_fields", "log_timestamp",
    )


def delete_route(spark: SparkSession, root: str) -> DataFrame:
    """Delete changes that reached the rules or skip gate, with their key value.

    They are kept in a delete output, as the batch gate does.
    """
    run = GateRun(spark, root)
    recs = run.records("table_name", "opcode", "stage", "keyfields", "after", "success",
                       where=(F.col("opcode") == "D") & F.col("stage").isin("passed", "skipped", "rules"))
    return written(delete_rows(recs), target_path(run_dir(spark, "deletes"), "_deletes"))


def single_table_verdicts(spark: SparkSession, root: str, table: str = "orderinfo") -> DataFrame:
    """Verdicts of one named source table, after the metadata gate."""
    run = GateRun(spark, root)
    where = (F.col("table_name") == F.lit(table)) & ~F.col("stage").isin("system", "empty", "auth")
    return gate_verdicts(run, where)


def hidden_records(spark: SparkSession, root: str) -> DataFrame:
    """Records after the first in multi-record envelopes, judged as if first."""
    run = GateRun(spark, root)
    key = ("topic", "kafka_partition", "kafka_offset", "record_index")
    return run.records("table_name", "opcode", "stage", "error_count", source=run.judged_later, key=key)


def quality_gate_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The batch gate's verdict rows without writing any output."""
    return gate_verdicts(GateRun(spark, root))
