"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and is written as Parquet before the next
one reads it, so a stage that fails can be run again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachwise.llm.decontamination import clean_documents
from reachwise.llm.near_duplicates import without_near_duplicates
from reachwise.llm.packing import pack
from reachwise.llm.quality_classifier import good_documents
from reachwise.llm.quality_rules import passing_documents
from reachwise.llm.tables import read
from reachwise.llm.tokens import tokenizer_json
from reachwise.workspace import checkpointed


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier learned from ``labels`` rejects."""
    return good_documents(docs, read(spark, sf_dir, "labels"))


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, by themselves or with their host."""
    return passing_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, which share four fifths of their shingles or more."""
    return without_near_duplicates(docs, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of ``benchmark``."""
    return clean_documents(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the rest into training sequences, with little memory, as earlier stages hold some."""
    return pack(docs, tokenizer_json("word_bpe_49k.json"), slots=1 << 19)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_passing_rules),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
