"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cellgate


def whole_text(column: str = "text") -> Column:
    """The text with NULL read as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, extended until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def share_library(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it; once per application."""
    context = spark.sparkContext
    if not any(f.endswith("/cellgate.zip") for f in context.listFiles):
        package = os.path.dirname(os.path.abspath(cellgate.__file__))
        folder = tempfile.mkdtemp(prefix="cellgate-")
        context.addPyFile(shutil.make_archive(os.path.join(folder, "cellgate"), "zip", os.path.dirname(package), "cellgate"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of ``folder``, ready for the operators."""
    share_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
