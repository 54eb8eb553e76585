"""Writers for the gate's outputs.

Every output is a Parquet dataset partitioned by ``batch_id``.  A write
replaces all that its batch wrote before and nothing else, so running a batch
again, or replaying a streaming micro-batch after a crash, never leaves a
record twice.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def target_path(out_dir: str, table: str) -> str:
    """Folder of one output table; the name is escaped for file systems."""
    return f"{out_dir.rstrip('/')}/{quote(table, safe='')}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``batch_id``'s rows of the dataset at ``path`` with ``df``."""
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by).parquet(f"{path}/batch_id={int(batch_id)}")
    )


def written(df: DataFrame, path: str, batch_id: int = 0, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as one batch of the dataset at ``path``, and read back from it."""
    write_batch(df, path, batch_id, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch_id={int(batch_id)}").select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def register_view(spark: SparkSession, name: str, path: str) -> None:
    """Make an output table queryable by name in this session."""
    spark.read.parquet(path).createOrReplaceTempView(f"`{name.replace('`', '``')}`")


def publish_messages(df: DataFrame, destination: str, kafka_options: dict[str, str] | None = None,
                     batch_id: int = 0) -> None:
    """Publish ``(out_topic, msg_key, msg_value)`` rows to their topics.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and security
    settings) the rows go to Kafka, one record per row under its key;
    otherwise they are written as JSON Lines under ``destination``, one
    folder per topic and batch, replaced when the batch runs again.
    """
    rows = df.select(F.col("out_topic").alias("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).save()
        return
    (
        rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .json(destination)
    )
