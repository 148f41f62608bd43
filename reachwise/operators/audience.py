"""Audience operators: suppression lists, key exclusion, export addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.address import address_key

# 1-based positions of the suppression string that mean "do not contact".
SUPPRESSION_POSITIONS = (1, 3, 5, 6, 7, 42)

# Characters that count as a set flag (compared case-insensitively).
SET_FLAG_CHARACTERS = ("1", "y", "t")


def flag_set(flags: str, position: int):
    """True when the character at a 1-based position is a set flag.

    A position beyond the end of the string yields the empty string and a
    NULL string yields NULL; neither is set.
    """
    ch = F.lower(F.substring(F.col(flags), position, 1))
    return F.coalesce(ch.isin(*SET_FLAG_CHARACTERS), F.lit(False))


def suppressed_customers(customer_flags: DataFrame) -> DataFrame:
    """Distinct customers with any do-not-contact position set."""
    any_set = reduce(lambda a, b: a | b, [flag_set("flags", p) for p in SUPPRESSION_POSITIONS])
    return customer_flags.where(any_set).select("customer_id").distinct()


def exclude_by_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key columns equal no key row, with NULL equal to NULL.

    A null-safe anti join; Spark plans ``<=>`` keys as ordinary hash keys,
    so this is a broadcast or sort-merge anti join, never a nested loop.
    """
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in columns]).distinct()
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(k[f"_k_{c}"]) for c in columns])
    return rows.join(k, cond, "left_anti")


def apply_suppression(audience: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Audience rows whose customer is not on the suppression list."""
    return audience.join(suppressed.select("customer_id"), "customer_id", "left_anti")


def suppression_audit(audience: DataFrame, suppressed: DataFrame) -> DataFrame:
    """One row: distinct customers before, on the list, and after suppression.

    The three id sets are tagged and stacked, then counted in one aggregate.
    """
    ids = audience.select("customer_id", F.lit("before").alias("tag"))
    ids = ids.unionByName(suppressed.select("customer_id", F.lit("listed").alias("tag")))
    ids = ids.unionByName(
        apply_suppression(audience, suppressed).select("customer_id", F.lit("after").alias("tag"))
    )

    def distinct_of(tag: str, name: str):
        return F.count_distinct(F.when(F.col("tag") == tag, F.col("customer_id"))).cast("bigint").alias(name)

    return ids.agg(
        distinct_of("before", "customers_before"),
        distinct_of("listed", "suppressed"),
        distinct_of("after", "customers_after"),
    )


def contact_address(customer_emails: DataFrame) -> DataFrame:
    """Each customer's smallest non-blank address key."""
    keyed = customer_emails.select("customer_id", address_key("email").alias("address"))
    return keyed.where(F.col("address").isNotNull() & (F.col("address") != "")).groupBy(
        "customer_id"
    ).agg(F.min("address").alias("address"))


def cohort_keys(cohort: DataFrame, column: str | None = None) -> DataFrame:
    """Distinct non-blank address keys of a contact list (its first column by default)."""
    col = column or cohort.columns[0]
    return (
        cohort.select(address_key(col).alias("address"))
        .where(F.col("address").isNotNull() & (F.col("address") != ""))
        .distinct()
    )
