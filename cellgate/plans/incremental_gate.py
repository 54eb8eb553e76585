"""The batch gate over what landed since a consumer group's last commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgate.operators.gate import sized_broadcast
from cellgate.plans.batch_gate import run_batch_gate
from cellgate.plans.context import GateRun
from cellgate.session import run_dir
from cellgate.sources.sinks import path_exists, target_path, written

COMMITS = "_commits"
GROUP = "dq-gate"

_PARTITION = ["topic", "kafka_partition"]
_COMMIT = "group_id string, topic string, kafka_partition int, committed_offset bigint, commit_ts timestamp_ntz"
_RESULT = "topic string, kafka_partition int, start_offset bigint, next_offset bigint, judged bigint, valid bigint, invalid bigint"


def committed_positions(commits: DataFrame, group: str) -> DataFrame:
    """The next offset to read and the time of the latest commit, per partition of ``group``."""
    return commits.where(F.col("group_id") == group).groupBy(*_PARTITION).agg(
        F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("committed"),
        F.max("commit_ts").alias("last_commit_ts"),
    )


def run_pending(spark: SparkSession, root: str, out_dir: str, group: str = GROUP) -> DataFrame:
    """Judge and write what ``group`` has not read yet, then commit its new positions.

    Positions come from the commit table and from earlier runs into
    ``out_dir``, which belongs to one group.  They are written last, and they
    number the batches: a run that failed before is repeated under the same
    batch id and replaces what it left.  With nothing new landed, nothing is
    written and the result is empty.
    """
    run = GateRun(spark, root)
    names = [c.split()[0] for c in _COMMIT.split(", ")]
    commits, batch_id, path = run.tables.commits.select(*names), 0, target_path(out_dir, COMMITS)
    if path_exists(spark, path):
        own = spark.read.schema(f"{_COMMIT}, batch_id bigint").parquet(path)
        batch_id = own.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
        commits = commits.unionByName(own.select(*names))
    # One row per partition that was ever committed.
    positions = sized_broadcast(committed_positions(commits, group))
    pending = run.messages.join(positions, _PARTITION, "left").where(
        F.col("committed").isNull() | (F.col("kafka_offset") >= F.col("committed"))).select(*run.messages.columns)
    if pending.isEmpty():
        return spark.createDataFrame([], _RESULT)
    judged = run_batch_gate(spark, root, out_dir, batch_id, GateRun(spark, root, messages=pending)).staged
    done = judged.groupBy(*_PARTITION).agg(
        F.min("kafka_offset").alias("first_offset"), (F.max("kafka_offset") + 1).alias("next_offset"),
        F.count("*").alias("judged"), F.count_if("success").alias("valid"), F.count_if(~F.col("success")).alias("invalid"),
    ).join(positions, _PARTITION, "left")
    rows = done.select(
        F.lit(group).alias("group_id"), *_PARTITION, F.col("next_offset").alias("committed_offset"),
        F.greatest(F.localtimestamp(), "last_commit_ts").alias("commit_ts"),
        F.coalesce("committed", "first_offset").alias("start_offset"), "next_offset", "judged", "valid", "invalid",
    )
    return written(rows, path, batch_id).select(*[c.split()[0] for c in _RESULT.split(", ")])


def incremental_gate_run(spark: SparkSession, root: str) -> DataFrame:
    """Positions and verdict counts of one gate run over what landed since the last commit."""
    return run_pending(spark, root, run_dir(spark, "incremental-gate"))
