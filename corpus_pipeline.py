"""The corpus pipeline: from raw documents to packed training sequences.

Bad texts go first, then near duplicates, then passages that an earlier
document holds; secrets are masked, and what is left is packed.  Each stage
takes (spark, docs, folder) and its result is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgate.llm.columns import read_documents
from cellgate.llm.graph import saved
from cellgate.llm.near_dedup import near_dedup_stage
from cellgate.llm.packing import pack_stage
from cellgate.llm.passages import passage_stage
from cellgate.llm.quality import quality_stage
from cellgate.llm.secrets import redact_stage

STAGES = [
    ("quality", quality_stage),
    ("near_duplicates", near_dedup_stage),
    ("repeated_passages", passage_stage),
    ("secrets", redact_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
