"""Engagement feed jobs: the four per-brand stage tables and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.address import address_key
from reachwise.functions.periods import DEFAULT_AS_OF, in_trailing_year
from reachwise.functions.rules import PROMOTIONAL, message_type
from reachwise.operators import engagement as eng
from reachwise.operators.sales import active_customers
from reachwise.sinks.stage import store_and_reload
from reachwise.sources import Sources


def _resolved_feed(src: Sources, feed: str, brand: str, as_of) -> DataFrame:
    active = active_customers(src.sales_lines, brand, as_of)
    return eng.feed_table(eng.engagement(src, brand, as_of, active, feeds=[feed]), feed)


def _feed_job(spark, data_dir, feed, table, brand, as_of, stage_root, store):
    df = _resolved_feed(Sources(spark, data_dir), feed, brand, as_of)
    if not store:
        return df
    return store_and_reload(spark, df, table, brand, stage_root)


def sms_engagement(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                   as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """SMS received and converted counts per active customer and message type.

    Stored as the brand's ``sms_engagement`` stage table, then read back.
    """
    return _feed_job(spark, data_dir, "sms", "sms_engagement", brand, as_of, stage_root, store)


def delivery_engagement(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                        as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """Email delivery-click pairs per active customer and message type (stored)."""
    return _feed_job(spark, data_dir, "delivery", "delivery_engagement", brand, as_of, stage_root, store)


def conversation_engagement(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                            as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """Delivered and clicked outbound log emails per active customer and type (stored)."""
    return _feed_job(spark, data_dir, "conversation", "conversation_engagement", brand, as_of, stage_root, store)


def campaign_engagement(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                        as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """Promotional campaign sends received and clicked per active customer (stored)."""
    return _feed_job(spark, data_dir, "campaign", "campaign_engagement", brand, as_of, stage_root, store)


def first_conversion(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Earliest in-window conversion of the brand per raw address and message."""
    return eng.first_conversion(Sources(spark, data_dir).sms_conversions, brand, as_of)


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message name (SMS rules) and subject (email rules), typed."""
    src = Sources(spark, data_dir)
    sms = src.sms_messages.select(F.lit("sms").alias("rule_set"), F.col("message_name").alias("text"))
    email = src.email_deliveries.select(F.lit("email").alias("rule_set"), F.col("subject").alias("text")).unionByName(
        src.conversation_log.select(F.lit("email").alias("rule_set"), F.col("subject").alias("text"))
    )
    texts = sms.unionByName(email).where(F.col("text").isNotNull()).distinct()
    return texts.select(
        "rule_set",
        "text",
        F.when(F.col("rule_set") == "sms", message_type("text", "sms"))
        .otherwise(message_type("text", "email"))
        .alias("message_type"),
    )


def unmatched_message_names(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-window texts no keyword rule types, with their row counts, per feed."""
    src = Sources(spark, data_dir)
    sms = src.sms_messages.where(
        (F.col("brand") == brand) & in_trailing_year("sent_at", as_of)
    ).select(F.lit("sms").alias("feed"), F.col("message_name").alias("text"))
    delivery = src.email_deliveries.where(in_trailing_year("delivered_at", as_of)).select(
        F.lit("delivery").alias("feed"), F.col("subject").alias("text")
    )
    log = src.conversation_log.where(
        in_trailing_year("created_at", as_of)
        & (F.col("source_id") != "CCC")
        & (F.col("direction") != "Inbound")
        & (F.col("medium") == "EMAIL")
    ).select(F.lit("conversation").alias("feed"), F.col("subject").alias("text"))
    rows = sms.unionByName(delivery).unionByName(log).where(F.col("text").isNotNull())
    counted = rows.groupBy("feed", "text").agg(F.count(F.lit(1)).alias("rows"))
    typed = F.when(F.col("feed") == "sms", message_type("text", "sms")).otherwise(message_type("text", "email"))
    return counted.where(typed.isNull()).select("feed", "text", "rows")


def attach_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: its rows, its click rows and the size of the fan-out join."""
    src = Sources(spark, data_dir)
    deliveries = src.email_deliveries.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("delivery_rows"))
    clicks = eng.click_weights(src.email_clicks)
    j = deliveries.join(clicks, "delivery_id", "left")
    click_rows = F.coalesce(F.col("click_rows"), F.lit(0))
    return j.select(
        "delivery_id",
        "delivery_rows",
        click_rows.cast("bigint").alias("click_rows"),
        (F.col("delivery_rows") * F.greatest(click_rows, F.lit(1))).cast("bigint").alias("joined_rows"),
        (F.col("delivery_rows") * F.coalesce(F.col("clicked_rows"), F.lit(0))).cast("bigint").alias("clicked_rows"),
    )


def match_campaign_activity(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign message: sends, qualifying activity rows and the pairs they form."""
    src = Sources(spark, data_dir)
    sends = eng.windowed_campaign_sends(src.campaign_sends, as_of).groupBy("message_id").agg(
        F.count(F.lit(1)).alias("sends"), F.count("click_date").alias("clicked_sends")
    )
    j = sends.join(eng.promo_activity(src.campaign_activity, brand, as_of), "message_id")
    return j.select(
        "message_id",
        "sends",
        "activity_rows",
        (F.col("sends") * F.col("activity_rows")).alias("pairs"),
        (F.col("clicked_sends") * F.col("activity_rows")).alias("clicked_pairs"),
    )


def merge_email_feeds(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotional counts of the three email feeds side by side per customer."""
    src = Sources(spark, data_dir)
    active = active_customers(src.sales_lines, brand, as_of)
    canon = eng.engagement(src, brand, as_of, active, feeds=eng.EMAIL_FEEDS).where(
        F.col("message_type") == PROMOTIONAL
    )
    aggs = []
    for feed in eng.EMAIL_FEEDS:
        for measure in ("received", "clicked"):
            aggs.append(
                F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col(measure))), F.lit(0))
                .cast("bigint").alias(f"{feed}_{measure}")
            )
    return canon.groupBy("customer_id").agg(*aggs)


def unified_engagement_events(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per counted unit of the four feeds, by address key.

    Fan-out units (a delivery's clicks, a campaign send's activity rows) are
    generated from the per-key counts with ``explode(sequence(...))``, so no
    row-by-row join of the wide tables is needed.
    """
    src = Sources(spark, data_dir)
    sends = eng.typed_sms_sends(src.sms_messages, brand, as_of).where(F.col("email").isNotNull())
    sms = sends.join(eng.converted_keys(src.sms_conversions, brand, as_of), ["brand", "email", "message_id"], "left").select(
        address_key("email").alias("address"), F.lit("sms").alias("feed"), "message_type",
        F.lit(1).alias("received"), F.col("converted").isNotNull().cast("int").alias("clicked"),
    )
    deliveries = eng.typed_deliveries(src.email_deliveries, as_of).where(F.col("email").isNotNull())
    dj = deliveries.join(eng.click_weights(src.email_clicks), "delivery_id", "left")
    pairs = F.greatest(F.coalesce(F.col("click_rows"), F.lit(0)), F.lit(1))
    delivery = dj.select(
        address_key("email").alias("address"), F.lit("delivery").alias("feed"), "message_type",
        F.explode(F.sequence(F.lit(1).cast("bigint"), pairs.cast("bigint"))).alias("i"),
        F.coalesce(F.col("clicked_rows"), F.lit(0)).alias("clicked_rows"),
    ).select("address", "feed", "message_type", F.lit(1).alias("received"),
             (F.col("i") <= F.col("clicked_rows")).cast("int").alias("clicked"))
    log = eng.outbound_email(src.conversation_log, as_of).where(F.col("email").isNotNull()).select(
        address_key("email").alias("address"), F.lit("conversation").alias("feed"), "message_type",
        F.col("delivered_at").isNotNull().cast("int").alias("received"),
        F.col("clicked_at").isNotNull().cast("int").alias("clicked"),
    )
    cs = eng.windowed_campaign_sends(src.campaign_sends, as_of).where(F.col("email").isNotNull())
    cj = cs.join(eng.promo_activity(src.campaign_activity, brand, as_of), "message_id")
    campaign = cj.select(
        address_key("email").alias("address"), F.lit("campaign").alias("feed"),
        F.lit(PROMOTIONAL).alias("message_type"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("activity_rows"))).alias("i"),
        F.col("click_date").isNotNull().cast("int").alias("clicked"),
    ).select("address", "feed", "message_type", F.lit(1).alias("received"), "clicked")
    return sms.unionByName(delivery).unionByName(log).unionByName(campaign)


def feed_engagement_summary(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers reached and total counts per feed and message type, for monitoring."""
    src = Sources(spark, data_dir)
    active = active_customers(src.sales_lines, brand, as_of)
    canon = eng.engagement(src, brand, as_of, active)
    return canon.groupBy("feed", "message_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("received").cast("bigint").alias("received"),
        F.sum("clicked").cast("bigint").alias("clicked"),
    )


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (raw SMS address, customer id) pairs joined by address key.

    Addresses are de-duplicated before the join, so a hot address meets the
    customer table once, not once per send.
    """
    src = Sources(spark, data_dir)
    raw = src.sms_messages.select("email").where(F.col("email").isNotNull()).distinct()
    keyed = raw.withColumn("address", address_key("email"))
    return keyed.join(eng.address_book(src.customer_emails), "address").select("email", "customer_id").distinct()


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS sends and campaign sends stacked by column name, NULL where absent."""
    src = Sources(spark, data_dir)
    return src.sms_messages.unionByName(src.campaign_sends, allowMissingColumns=True).select(
        "email", "message_id", "message_name", "brand", "sent_at", "send_date", "click_date"
    )


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw address values of the customer address table."""
    return Sources(spark, data_dir).customer_emails.select("email").distinct()
