"""Persons whose identity is in doubt: identity numbers with several persons, and persons with several numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.functions.convert import convert_text
from cellgate.functions.text import is_present
from cellgate.operators.components import components
from cellgate.operators.project import schemas_for
from cellgate.plans.context import GateRun
from cellgate.plans.feed_jobs import PERSON_TABLE
from cellgate.session import run_dir
from cellgate.sources.sinks import written


def identity_links(run: GateRun) -> DataFrame:
    """Each distinct ``(personid, idcard)`` of the snapshot and of the person changes that passed the gate, deletes included."""
    types = {f.name: f.type_name for f in schemas_for(run.tables.fields, [PERSON_TABLE]).get(PERSON_TABLE, [])}
    links = run.tables.snapshot.select("personid", "idcard")
    if {"personid", "idcard"} <= types.keys():
        sent = [convert_text(F.try_element_at("after", F.lit(c)), types[c]).cast(t).alias(c) for c, t in links.dtypes]
        links = links.union(run.judged.where((F.col("table_name") == PERSON_TABLE) & (F.col("stage") == "passed")).select(*sent))
    return links.where(F.col("personid").isNotNull() & is_present(F.col("idcard"))).distinct()


def identity_conflicts(links: DataFrame) -> DataFrame:
    """Groups of ``links(personid, idcard)`` that hang together, if they hold more than one link.

    Persons that share a number are linked to the least of them, not to each
    other, so a number with very many persons costs one edge for each.
    """
    least = links.groupBy("idcard").agg(F.min("personid").alias("b"))
    groups = components(links.join(least, "idcard").select(F.col("personid").alias("a"), "b"))
    return (links.join(groups, F.col("personid") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "personid").alias("group_id"))
            .agg(F.array_sort(F.collect_set("personid")).alias("personids"), F.array_sort(F.collect_set("idcard")).alias("idcards"),
                 F.count("*").alias("links"))
            .where("links > 1"))


def person_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of persons and identity numbers that cannot all be right, from the snapshot and the change feed."""
    return identity_conflicts(written(identity_links(GateRun(spark, root)), run_dir(spark, "identity-links")))
