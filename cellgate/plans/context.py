"""Shared set-up of a gate run: tables, configuration and judged records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.operators.envelope import MESSAGE_KEY, decode_messages, distinct_records, first_records
from cellgate.operators.gate import GateConfig, as_records, gate_config, judge_later_records, judge_messages
from cellgate.sources.tables import GateTables, load_tables


_CONFIGS: dict[tuple, GateConfig] = {}


def _stamp(spark: SparkSession, path: str) -> int:
    """Latest modification time under ``path`` (a file or a dataset folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return int(status.getModificationTime())
    return max([int(status.getModificationTime())] + [int(c.getModificationTime()) for c in fs.listStatus(p)])


class GateRun:
    """One gate run over the tables of a folder.

    ``judged`` holds one verdict per landed message, copies included; use
    ``records`` to filter and project first and drop redelivered copies last,
    so the de-duplicating shuffle carries only the columns a report needs.
    Copies are identical, so filtering before de-duplication is exact.
    """

    def __init__(self, spark: SparkSession, root: str, messages: DataFrame | None = None,
                 rules: DataFrame | None = None):
        """``messages`` replaces the landed table (e.g. one micro-batch);
        ``rules`` replaces the rule configuration (e.g. a saved snapshot)."""
        self.spark = spark
        self.tables: GateTables = load_tables(spark, root)
        self._messages = messages
        self._rules = rules

    @property
    def messages(self) -> DataFrame:
        return self.tables.messages if self._messages is None else self._messages

    @property
    def rules(self) -> DataFrame:
        return self.tables.rules if self._rules is None else self._rules

    @cached_property
    def config(self) -> GateConfig:
        if self._rules is not None:
            return gate_config(self.tables.monitored, self.rules)
        key = (self.spark.sparkContext.applicationId, self.tables.root,
               _stamp(self.spark, self.tables.path("monitored_tables")),
               _stamp(self.spark, self.tables.path("rule_specs")))
        if key not in _CONFIGS:
            built = gate_config(self.tables.monitored, self.rules)
            # The configuration is small (one row per monitored table); keeping
            # it cached lets every report of the session reuse it.
            _CONFIGS[key] = GateConfig(tables=F.broadcast(built.tables.cache()) if built.broadcast
                                       else built.tables, patterns=built.patterns, broadcast=built.broadcast,
                                       invalid=built.invalid)
        return _CONFIGS[key]

    @cached_property
    def judged(self) -> DataFrame:
        return judge_messages(self.messages, self.config)

    @cached_property
    def judged_later(self) -> DataFrame:
        return judge_later_records(self.messages, self.config)

    @cached_property
    def decoded(self) -> DataFrame:
        """First record of every landed message, copies included."""
        return first_records(decode_messages(as_records(self.messages), "raw_value"))

    def records(self, *cols: str | Column, where: Column | None = None, source: DataFrame | None = None,
                key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
        df = self.judged if source is None else source
        if where is not None:
            df = df.where(where)
        wanted = list(key) + [c for c in cols if not (isinstance(c, str) and c in key)]
        return distinct_records(df.select(*wanted), key)
