"""File scans: delimited text, CSV with a header, Parquet, newest file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

# Marker no data value uses: with it as the reader's NULL text, an unquoted
# empty field reads as NULL and a quoted empty field ("") as a blank string.
NULL_MARKER = "\u0000"

# Timestamps in text files keep all six fraction digits.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def upper_case_strings(df: DataFrame) -> DataFrame:
    """Every value as text under an upper-cased column name; NULL stays NULL.

    Integers print as plain digits, decimals with their scale ('-51.40'),
    dates as yyyy-MM-dd and timestamps with six fraction digits.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name.upper()))
    return df.select(*cols)


def _has_broken_lines(spark: SparkSession, folder: str, sep: str, line_sep: str, **files) -> bool:
    """Whether some line of the parts may not be one whole record: a quote stays open, or the line is blank."""
    whole = rf'(^|\Q{sep}\E)"[^"\\]*"(?=\Q{sep}\E|\z)'
    rest = F.regexp_replace("value", F.lit(whole), F.lit(""))
    lines = spark.read.text(folder, lineSep=line_sep, **files)
    return not lines.where(rest.rlike(r'["\r]') | F.col("value").rlike(r"^[\x00-\x20]*\z")).isEmpty()


def read_delimited(spark: SparkSession, folder: str, schema: StructType | str, sep: str = "|",
                   header: bool = False, line_sep: str = "\n") -> DataFrame:
    """All ``.csv`` and ``.csv.gz`` parts of a folder, parsed with ``schema``.

    Leading and trailing whitespace is kept; an unquoted empty field is
    NULL and a quoted empty field is the blank string.  Quoted values may hold
    line breaks; only then is a part read by one task, else several share it.
    """
    files = {"pathGlobFilter": "{*.csv,*.csv.gz}", "recursiveFileLookup": True}
    return (
        spark.read.options(timestampNTZFormat=TIMESTAMP_TEXT, timestampFormat=TIMESTAMP_TEXT)
        .csv(
            folder,
            schema=schema,
            sep=sep,
            header=header,
            nullValue=NULL_MARKER,
            multiLine=_has_broken_lines(spark, folder, sep, line_sep, **files),
            lineSep=line_sep,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **files,
        )
    )


def read_csv_inferred(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A headered CSV file with inferred types, optional column subset, lower-case names.

    Whole-number columns are widened to bigint so that a column's type does
    not depend on the size of the values in one file.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    if columns:
        df = df.select(*columns)
    df = lower_case_columns(df)
    return df.select(
        *[
            F.col(f.name).cast(LongType()).alias(f.name) if isinstance(f.dataType, IntegerType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_parquet_lower(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset with every column name lower-cased."""
    return lower_case_columns(spark.read.parquet(path))


def latest_file(spark: SparkSession, prefix: str) -> str:
    """Path of the most recently modified file under ``prefix`` (subfolders too).

    The listing runs as a Spark job over file metadata only (the content
    column of the binary-file source is pruned); only the winning path comes
    back to the driver.  Equal times go to the greater path.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix)
        .select("path", "modificationTime")
    )
    row = listing.agg(F.max(F.struct("modificationTime", "path")).alias("m")).first()
    if row is None or row["m"] is None:
        raise FileNotFoundError(f"no file under {prefix}")
    return row["m"]["path"]


def read_latest_file(spark: SparkSession, prefix: str, fmt: str = "parquet") -> DataFrame:
    """The rows of the newest file under ``prefix``."""
    return spark.read.format(fmt).load(latest_file(spark, prefix))
