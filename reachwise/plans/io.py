"""Load and publish jobs over the raw tables: scans, sinks and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.sinks import files
from reachwise.sources import SCHEMAS, Sources
from reachwise.sources.files import read_delimited, upper_case_strings
from reachwise.sources.tables import validate_sources as _validate
from reachwise.workspace import checkpointed, new_folder


def scan_as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with upper-cased column names and every value as text."""
    return upper_case_strings(Sources(spark, data_dir).sales_lines)


def sink_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales lines written as a Parquet dataset and read back."""
    path = files.write_parquet(Sources(spark, data_dir).sales_lines, out_dir or new_folder(spark, "sink_parquet"))
    return spark.read.parquet(path)


def sink_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer segments written as JSON Lines and read back with their schema."""
    path = files.write_json_lines(Sources(spark, data_dir).customer_segments, out_dir or new_folder(spark, "sink_json"))
    return spark.read.schema(SCHEMAS["customer_segments"]).json(path)


def sink_gzip_delimited(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer addresses written as pipe-delimited gzip with and without a header."""
    base = out_dir or new_folder(spark, "sink_gzip_delimited")
    emails = Sources(spark, data_dir).customer_emails
    files.write_gzip_delimited(emails, f"{base}/with_header", header=True)
    headerless = files.write_gzip_delimited(emails, f"{base}/without_header", header=False)
    return read_delimited(spark, headerless, SCHEMAS["customer_emails"], sep="|")


def sink_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales lines written as CSV with a header and read back with their schema."""
    path = files.write_csv(Sources(spark, data_dir).sales_lines, out_dir or new_folder(spark, "sink_csv"), header=True)
    return read_delimited(spark, path, SCHEMAS["sales_lines"], sep=",", header=True)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULLs per declared column of all twelve raw tables."""
    return _validate(spark, data_dir)


def quarantine_reason(status: str = "item_status", amount: str = "amount"):
    s, a = F.col(status), F.col(amount)
    return (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(s.isNull() | ~s.isin("S", "R", "O"), F.lit("bad_status"))
        .when(a.isNull(), F.lit("no_amount"))
        .when((s.isin("S", "O") & (a < 0)) | ((s == "R") & (a > 0)), F.lit("bad_sign"))
    )


def quarantine_sales_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split sales lines into clean and quarantined tables; return the quarantined.

    The reason is computed once and the lines are checkpointed, then written
    to two folders; each line lands in exactly one of them.
    """
    base = out_dir or new_folder(spark, "quarantine_sales_lines")
    lines = Sources(spark, data_dir).sales_lines.withColumn("reason", quarantine_reason())
    lines = checkpointed(lines)
    lines.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{base}/clean")
    lines.where(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined").select("txn_id", "line_no", "reason")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five sales lines by (txn_id, line_no): a repeatable load check."""
    return Sources(spark, data_dir).sales_lines.orderBy("txn_id", "line_no").limit(n)
