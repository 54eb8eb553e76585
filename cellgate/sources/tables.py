"""The gate's input tables: landed change messages and the configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellgate.session import ensure_conf

TABLE_NAMES = (
    "change_messages",
    "offset_commits",
    "person_snapshot",
    "monitored_tables",
    "table_fields",
    "rule_specs",
    "feed_specs",
)


@dataclass(frozen=True)
class GateTables:
    """Lazily read tables of one data folder (one Parquet dataset each)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def messages(self) -> DataFrame:
        return spread_scan(self.table("change_messages"))

    @property
    def monitored(self) -> DataFrame:
        return self.table("monitored_tables")

    @property
    def fields(self) -> DataFrame:
        return self.table("table_fields")

    @property
    def rules(self) -> DataFrame:
        return self.table("rule_specs")

    @property
    def feeds(self) -> DataFrame:
        return self.table("feed_specs")

    @property
    def snapshot(self) -> DataFrame:
        return self.table("person_snapshot")

    @property
    def commits(self) -> DataFrame:
        return self.table("offset_commits")


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Decoding JSON is CPU-bound; a small file with few row groups would
    otherwise be decoded by one or two tasks.  Large inputs already split
    into many more partitions than cores and are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def load_tables(spark: SparkSession, root: str) -> GateTables:
    """Bind the tables under ``root`` and apply the gate's session settings."""
    ensure_conf(spark)
    return GateTables(spark, root)
