"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. Its result is
written as Parquet and read again, so a stage that fails can be repeated alone and a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.llm import contamination, line_dedup, near_copies, quality_rules, tokens
from candela.llm.tables import read_table
from candela.plans.tables import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return quality_rules.drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that stand on many sites."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, text): each document's tokens, and the text that they decode to."""
    return tokens.encode(docs, tokens.read_vocabulary(), decoded=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; the result of the last."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
