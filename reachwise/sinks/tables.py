"""Catalog tables: create-if-absent, empty, append by position, publish as text.

Tables are external Parquet tables whose folders live in the shared job
folder, so they survive the session that made them and every executor can
read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.sources.files import NULL_MARKER, upper_case_strings
from reachwise.workspace import checkpointed, new_folder


def ensure_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> None:
    """Create ``name`` with ``df``'s schema if it does not exist; else leave it alone."""
    if spark.catalog.tableExists(name):
        return
    path = location or new_folder(spark, f"table-{name}")
    df.limit(0).write.mode("ignore").format("parquet").option("path", path).saveAsTable(name)


def ensure_empty_table(spark: SparkSession, df: DataFrame, name: str, location: str | None = None) -> None:
    """Make sure ``name`` exists and holds no rows, keeping an existing schema."""
    if spark.catalog.tableExists(name):
        empty = spark.createDataFrame([], spark.table(name).schema)
        empty.write.mode("overwrite").insertInto(name, overwrite=True)
    else:
        ensure_table(spark, df, name, location)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df``'s rows to an existing table by column position."""
    df.write.insertInto(name, overwrite=False)


def publish_as_strings(spark: SparkSession, df: DataFrame, name: str, preview: int = 5) -> DataFrame:
    """Drop and recreate ``name`` with all-text columns holding ``df``'s rows.

    Returns the first ``preview`` rows read back from the new table.  A table
    that is empty although ``df`` has rows raises an error.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    text = upper_case_strings(df)
    text = text.toDF(*df.columns)
    text.write.format("parquet").option("path", new_folder(spark, f"table-{name}")).saveAsTable(name)
    back = spark.table(name)
    if back.isEmpty() and not df.isEmpty():
        raise RuntimeError(f"{name} is empty after loading")
    return back.orderBy(*back.columns).limit(preview)


def reload_table(spark: SparkSession, name: str, path: str, sep: str = "|") -> DataFrame:
    """Empty ``name`` and load delimited text into it by column position.

    A line is rejected when it has the wrong number of fields or a non-empty
    field that does not parse as its column's type; empty fields load as
    NULL.  Returns the rejected lines with their text (column ``line``).
    """
    target = spark.table(name)
    as_text = ", ".join(f"`{f.name}` string" for f in target.schema.fields)
    raw = spark.read.csv(
        path, schema=f"{as_text}, _corrupt string", sep=sep, mode="PERMISSIVE",
        columnNameOfCorruptRecord="_corrupt", nullValue=NULL_MARKER,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    checks = []
    typed = []
    for f in target.schema.fields:
        raw_col = F.col(f"`{f.name}`")
        value = F.when(raw_col == "", F.lit(None)).otherwise(raw_col)
        parsed = value.try_cast(f.dataType)
        typed.append(parsed.alias(f.name))
        checks.append(value.isNotNull() & parsed.isNull())
    bad = F.col("_corrupt").isNotNull()
    for c in checks:
        bad = bad | c
    staged = raw.select(bad.alias("_bad"), F.col("_corrupt"), *typed,
                        F.concat_ws(sep, *[F.coalesce(F.col(f"`{f.name}`"), F.lit("")) for f in target.schema.fields]).alias("_line"))
    staged = checkpointed(staged)
    ensure_empty_table(spark, target, name)
    good = staged.where(~F.col("_bad")).select(*[f.name for f in target.schema.fields])
    append_rows(good, name)
    return staged.where(F.col("_bad")).select(F.coalesce(F.col("_corrupt"), F.col("_line")).alias("line"))
