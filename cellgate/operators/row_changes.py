"""Changes of single source rows, in the order in which the source made them.

A source row is known by its table and the values of the table's primary-key
columns.  Its changes are ordered by their source time (none comes first), then by
arrival and position, so a change that arrives late takes its place among the
earlier ones.

One row may have a large share of all changes.  To look from a change to others of
the same row, changes are therefore grouped by row and hour of source time; what
lies in other hours is found through one value per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgate.functions.convert import convert_text
from cellgate.operators.envelope import MESSAGE_KEY
from cellgate.operators.gate import sized_broadcast

ROW = ("table_name", "key_values")
ORDER = ("changed_at", "kafka_ts", *MESSAGE_KEY)


def row_keys(table_fields: DataFrame) -> DataFrame:
    """``(key_table, key_names)``: the primary-key columns of each table, in field order."""
    keys = table_fields.where("is_primary_key").dropDuplicates(["table_name", "field_seq"])
    return keys.groupBy(F.col("table_name").alias("key_table")).agg(
        F.array_sort(F.collect_list(F.struct("field_seq", "field_name")))["field_name"].alias("key_names"))


def row_changes(judged: DataFrame, table_fields: DataFrame) -> DataFrame:
    """Judged records that reached the rules or skip gate, with ``key_values`` and ``changed_at``.

    ``key_values`` is NULL if the table has no key or the record lacks part of it.
    """
    values = F.transform("key_names", lambda n: F.try_element_at("after", n))
    reached = judged.where(F.col("stage").isin("passed", "skipped", "rules"))
    return reached.join(sized_broadcast(row_keys(table_fields)), F.col("table_name") == F.col("key_table"), "left").withColumns({
        "key_values": F.when(F.forall(values, lambda v: v.isNotNull()), values),
        "changed_at": convert_text(F.col("record_timestamp"), "timestamp_ntz"),
    }).drop("key_table", "key_names")


def last_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """The last change of every source row, with its ``columns``.  Copies of a change make no difference."""
    last = F.max_by(F.struct(*ORDER, *columns), F.struct(*ORDER)).alias("last")
    return changes.where("key_values IS NOT NULL").groupBy(*ROW).agg(last).select(*ROW, "last.*")


def beside(changes: DataFrame, name: str, value: Column, where: Column, later: bool) -> DataFrame:
    """``changes`` with the struct ``name``, whose ``value`` is that of the nearest other change of the row that meets ``where``.

    Looks at later changes, or else at earlier ones; the struct is NULL if there is
    none.  Each record must come once.
    """
    def nearest(found: str, *order: str) -> Column:
        passed = Window.orderBy(*[F.desc(c) if later else F.asc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(found, ignorenulls=True).over(passed.partitionBy(*ROW, *(["_hour"] if "_hour" not in order else [])))

    hour = F.floor(F.unix_seconds(F.col("changed_at").cast("timestamp")) / 3600)
    marked = changes.withColumns({
        "_hour": F.coalesce(hour, F.lit(-(2**62))),  # no source time comes first
        "_found": F.when(where, F.struct(value.alias("value"))),
    })
    place = F.when(F.col("_found").isNotNull(), F.struct(*ORDER))
    hours = marked.groupBy(*ROW, "_hour").agg((F.min_by if later else F.max_by)("_found", place).alias("_found"))
    others = hours.select(*ROW, "_hour", nearest("_found", "_hour").alias("_other"))
    return marked.withColumn("_own", nearest("_found", *ORDER)).join(others, [*ROW, "_hour"], "left").select(
        *changes.columns, F.coalesce("_own", "_other").alias(name))
