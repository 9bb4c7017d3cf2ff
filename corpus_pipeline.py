"""From stored documents to token files, in five stages.

Each stage takes the documents that the one before it kept; its result is
written as Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import contamination, language, mixing, near_duplicates, token_files
from shelfrank.llm.storage import load, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.identify(docs).where("accepted").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    return contamination.clean_documents(docs, load(spark, tables_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source is near its target."""
    return mixing.mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return what each document has in them."""
    return token_files.tokenized_documents(spark, tables_dir, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("contamination", drop_benchmark_passages),
    ("mixing", mix_to_targets),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
