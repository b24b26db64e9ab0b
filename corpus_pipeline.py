"""The corpus pipeline: from raw documents to token digests, one stage after the other.

Every stage is a function of (spark, docs, root), where ``docs`` is what the stage before kept and
``root`` the folder of the tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlens.llm import byte_bpe, decontaminate, language_id, line_chunks, near_duplicates
from brewlens.session import scratch_path
from brewlens.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without text in any known language go."""
    return language_id.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Passages that an earlier document has are cut out."""
    return line_chunks.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class stays."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents contaminated by the benchmark go."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return byte_bpe.token_digests(docs, byte_bpe.rank_file())


STAGES = [
    ("language", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is a table that the next one reads."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
