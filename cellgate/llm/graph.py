"""Steps written to the shared folder, for graphs and other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellgate.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    What follows no longer depends on the steps before it, so the loss of an
    executor repeats none of them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
