"""Declared schemas of the raw feeds and a validating reader.

Each raw table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading
checks every declared column against the file's schema (name and type) and
fails with the table's name on a mismatch; undeclared extra columns are
ignored and pruned, so the scan reads only what a query needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(), "decimal(18,2)": DecimalType(18, 2),
}


def _columns(spec: str) -> StructType:
    """A schema from 'name type, name type' pairs of the simple types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Declared column names and types of the raw tables, in source order.
SCHEMAS: dict[str, StructType] = {
    "customer_emails": _columns("customer_id bigint, email string"),
    "customer_flags": _columns("customer_id bigint, flags string"),
    "customer_segments": _columns(
        "customer_id bigint, cluster_id int, measure double"
    ),
    "sms_messages": _columns(
        "email string, message_id bigint, message_name string, brand string, "
        "sent_at timestamp_ntz"
    ),
    "sms_conversions": _columns(
        "email string, message_id bigint, brand string, converted_at timestamp_ntz"
    ),
    "email_deliveries": _columns(
        "delivery_id bigint, email string, subject string, delivered_at timestamp_ntz"
    ),
    "email_clicks": _columns("delivery_id bigint, clicked_at timestamp_ntz"),
    "conversation_log": _columns(
        "email string, subject string, source_id string, direction string, "
        "medium string, created_at timestamp_ntz, delivered_at timestamp_ntz, "
        "clicked_at timestamp_ntz"
    ),
    "campaign_sends": _columns(
        "email string, message_id bigint, send_date date, click_date date"
    ),
    "campaign_activity": _columns(
        "message_id bigint, brand string, email_type string, event_at timestamp_ntz"
    ),
    "sales_lines": _columns(
        "customer_id bigint, txn_id bigint, line_no int, brand string, txn_date date, "
        "item_status string, amount decimal(18,2), channel string, "
        "discount_amount decimal(18,2)"
    ),
    "purchases": _columns(
        "order_id bigint, customer_id bigint, brand string, purchased_at timestamp_ntz"
    ),
}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(name: str, df: DataFrame, declared: StructType) -> DataFrame:
    """Select the declared columns of ``df``, failing on any mismatch."""
    found = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        have = found.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {have.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(found[f.name].name).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` and validate it against its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(name, df, SCHEMAS[name])


class Sources:
    """Lazily read, validated raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def customer_emails(self) -> DataFrame:
        return self.table("customer_emails")

    @cached_property
    def customer_flags(self) -> DataFrame:
        return self.table("customer_flags")

    @cached_property
    def customer_segments(self) -> DataFrame:
        return self.table("customer_segments")

    @cached_property
    def sms_messages(self) -> DataFrame:
        return self.table("sms_messages")

    @cached_property
    def sms_conversions(self) -> DataFrame:
        return self.table("sms_conversions")

    @cached_property
    def email_deliveries(self) -> DataFrame:
        return self.table("email_deliveries")

    @cached_property
    def email_clicks(self) -> DataFrame:
        return self.table("email_clicks")

    @cached_property
    def conversation_log(self) -> DataFrame:
        return self.table("conversation_log")

    @cached_property
    def campaign_sends(self) -> DataFrame:
        return self.table("campaign_sends")

    @cached_property
    def campaign_activity(self) -> DataFrame:
        return self.table("campaign_activity")

    @cached_property
    def sales_lines(self) -> DataFrame:
        return self.table("sales_lines")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")


def validate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs per declared column of every raw table.

    Fails with the table's name if a file does not match its declared schema.
    Each table is scanned once; the per-column NULL counts are computed in a
    single aggregate and unpivoted to one row per column.
    """
    parts = []
    for name, declared in SCHEMAS.items():
        df = read_table(spark, folder, name)
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count_if(F.col(f.name).isNull()).alias(f"n{i}")
            for i, f in enumerate(declared.fields)
        ]
        counts = df.agg(*aggs)
        per_column = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n{i}").alias("null_count"),
                    )
                    for i, f in enumerate(declared.fields)
                ]
            )
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"), "row_count", per_column
            ).select("table_name", "column_name", "row_count", "null_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
