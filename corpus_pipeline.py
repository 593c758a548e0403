"""Turns raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before has kept and the folder of
the corpus tables, and is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontamination import drop_leaking
from tidewater.llm.language import UNDETERMINED, identify_languages
from tidewater.llm.packing import pack_documents
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.llm.tables import fold, read_table, saved
from tidewater.llm.toxicity import drop_toxic, labelled_texts


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    return drop_toxic(docs, labelled_texts(spark, sf_dir, docs))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text or letters, which are in no language."""
    labelled = docs.where(fold("doc_id", 4) != 2)
    return identify_languages(docs, labelled).where(f"lang_pred <> '{UNDETERMINED}'").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every remaining document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
