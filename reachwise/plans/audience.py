"""Audience jobs: suppression, key exclusion, export-ready audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.periods import DEFAULT_AS_OF
from reachwise.functions.address import address_key
from reachwise.operators import audience as aud
from reachwise.operators import engagement as eng
from reachwise.operators import features as feat
from reachwise.operators.components import components
from reachwise.plans.features import build_inputs, promotional_table
from reachwise.sinks.files import write_csv
from reachwise.sources import Sources
from reachwise.workspace import checkpointed, new_folder


def suppressed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with any do-not-contact flag set."""
    return aud.suppressed_customers(Sources(spark, data_dir).customer_flags)


def exclude_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose (customer, brand) is not on a key list, NULL equal to NULL.

    The key list is every (customer, brand) with an undated purchase, plus
    guest sales of brand KW.
    """
    src = Sources(spark, data_dir)
    undated = src.purchases.where(F.col("purchased_at").isNull()).select("customer_id", "brand")
    guest = spark.createDataFrame([(None, "KW")], "customer_id bigint, brand string")
    keys = undated.unionByName(guest)
    kept = aud.exclude_by_keys(src.sales_lines, keys, ["customer_id", "brand"])
    return kept.select("txn_id", "line_no", "customer_id", "brand")


def _audience(spark, data_dir, brand, as_of):
    src = Sources(spark, data_dir)
    audience = promotional_table(src, brand, as_of)
    suppressed = aud.suppressed_customers(src.customer_flags)
    return src, audience, suppressed


def apply_suppression(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotional feature customers that are not suppressed, with their label."""
    _, audience, suppressed = _audience(spark, data_dir, brand, as_of)
    return aud.apply_suppression(audience, suppressed).select("customer_id", "preferred_channel")


def suppression_audit(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct customers before suppression, on the list and after."""
    _, audience, suppressed = _audience(spark, data_dir, brand, as_of)
    return aud.suppression_audit(audience.select("customer_id"), suppressed)


def suppressed_audience(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                        as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Unsuppressed labelled customers with one contact address, written as CSV."""
    src, audience, suppressed = _audience(spark, data_dir, brand, as_of)
    kept = aud.apply_suppression(audience, suppressed).select("customer_id", "preferred_channel")
    out = checkpointed(kept.join(aud.contact_address(src.customer_emails), "customer_id").select(
        "customer_id", "address", "preferred_channel"
    ), "audience")
    write_csv(out, out_dir or new_folder(spark, "suppressed_audience"), header=True)
    return out


def cohort_lookup(src: Sources, cohort: DataFrame, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw engagement of each cohort address in all four feeds.

    The cohort (any contact list, its first column holding addresses) is
    reduced to distinct address keys and semi-joined to the per-address feed
    counts: one job in place of batched lookups.
    """
    keys = aud.cohort_keys(cohort)
    counts = eng.feed_counts(src, brand, as_of, typed=False)
    hit = counts.join(keys, "address", "left_semi")
    return hit.groupBy("address", "feed").agg(
        F.sum("received").cast("bigint").alias("received"),
        F.sum("clicked").cast("bigint").alias("clicked"),
    )


class CohortSources:
    """Raw tables with the four send feeds limited to a cohort's address keys."""

    def __init__(self, src: Sources, cohort: DataFrame):
        keys = aud.cohort_keys(cohort)
        self._src = src

        def only(df):
            return df.join(keys, address_key(df["email"]) == keys["address"], "left_semi")

        self.sms_messages = only(src.sms_messages)
        self.email_deliveries = only(src.email_deliveries)
        self.conversation_log = only(src.conversation_log)
        self.campaign_sends = only(src.campaign_sends)

    def __getattr__(self, name):
        return getattr(self._src, name)


def cohort_features(src: Sources, cohort: DataFrame, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotional features built only from feed rows of the cohort's addresses."""
    restricted = CohortSources(src, cohort)
    canon, profile = build_inputs(restricted, brand, as_of)
    return feat.feature_table(canon, profile, "Promotional")


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into households that share contact addresses, directly or through others.

    Everyone at an address is linked to its smallest customer id, never to each
    other, so an address with many owners costs one link for each; households are
    the connected components.  Customers without an address stand alone; rows
    without a customer id are left out.
    """
    customers = Sources(spark, data_dir).customer_emails.where(F.col("customer_id").isNotNull())
    book = customers.select("customer_id", address_key("email").alias("address")).where("address != ''").distinct()
    first = book.groupBy("address").agg(F.min("customer_id").alias("b"))
    links = book.join(first, "address").select(F.col("customer_id").alias("a"), "b").where("a != b")
    groups = components(checkpointed(links, "shared-addresses"))
    housed = checkpointed(customers.select("customer_id").distinct().join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("household_id")), "households")
    sizes = housed.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return housed.join(sizes, "household_id").select("customer_id", "household_id", "household_size")
