"""Readers and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that models never learn from (null ids included)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def once(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
