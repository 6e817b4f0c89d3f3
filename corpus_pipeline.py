"""A training corpus from raw documents: quality rules, toxicity, near duplicates, packing.

``run`` applies the stages to a tables folder; each stage works on everything that its
predecessor kept, and only the last returns other columns than those of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.near_duplicates import without_near_duplicates
from encore.llm.quality import judge_documents
from encore.llm.queries import TOXIC_FROM, pack_documents, table, toxicity_model
from encore.llm.toxicity import score_toxicity
from encore.session import new_work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs certified for their language."""
    rows = docs.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    return judge_documents(rows, table(spark, sf_dir, "labels")).where("kept").select("row.*")


def harmless_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not count as toxic, by a model learnt from the labelled ones."""
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return score_toxicity(rows, model, keep=["row"]).where(F.col("score") < TOXIC_FROM).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as token pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality", good_documents),
    ("toxicity", harmless_documents),
    ("near_duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
