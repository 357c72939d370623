"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the one before it kept. A stage's result
is written as Parquet in the shared workspace and read back, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import stages
from meterflow.sources.workspace import workspace

STAGES = [
    ("quality rules", stages.keep_good_quality),
    ("line dedup", stages.cut_repeated_lines),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the documents in ``sf_dir`` that all stages keep."""
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
