"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one before it kept.
:func:`run` writes every stage's result as Parquet to the shared folder and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardex.llm.line_dedup import drop_shared_lines
from shardex.llm.mixing import mix_sources, repeat_documents
from shardex.llm.near_dedup import near_duplicate_groups
from shardex.llm.packing import pack_documents
from shardex.llm.quality_rules import judge_quality
from shardex.llm.queries import tokenizer_definition
from shardex.session import work_path
from shardex.sources.parquet import table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return judge_quality(docs, table(spark, folder, "labels"), whole_rows=True).filter("kept").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that five or more share, except in the last one that holds them."""
    return drop_shared_lines(docs, min_chars=40, min_docs=5).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows that share an id stay together."""
    first = near_duplicate_groups(docs, shingle=3, radius=2).select("component_id").distinct()
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, F.col("id").eqNullSafe(F.col("component_id")), "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the target weights of the sources ask for."""
    return repeat_documents(docs, mix_sources(docs, (5, 2, 1)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup), ("source mix", mix), ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs, base = table(spark, folder, "documents"), work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
