"""Credits purchases to the channel a customer responded to shortly before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.address import address_key
from reachwise.functions.periods import DEFAULT_AS_OF, in_trailing_year, midnight_lit, window_bounds
from reachwise.operators import engagement as eng
from reachwise.sources import Sources


def _micros(at: str) -> Column:
    """Microseconds since 1970 of a time without a zone, the same in every session time zone."""
    since = F.col(at) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def channel_responses(src: Sources, brand: str, start: dt.date, end: dt.date) -> DataFrame:
    """``customer_id, responded_at, channel`` once per customer and instant, from ``start`` through midnight of ``end``.

    Responses are SMS conversions of the brand, clicks on delivered and on logged outbound
    emails, and clicks on campaign sends whose message has activity of the brand (at midnight
    of their day).  A customer who responds on both channels at one instant has ``both``.
    """
    during = lambda at: F.col(at).between(midnight_lit(start), midnight_lit(end))
    clicks = src.email_clicks.where(during("clicked_at")).select("delivery_id", "clicked_at").distinct()
    delivered = src.email_deliveries.select("delivery_id", "email")
    log = src.conversation_log.where(eng.is_outbound_email() & during("clicked_at"))
    messages = src.campaign_activity.where(F.col("brand") == brand).select("message_id").distinct()
    sends = src.campaign_sends.withColumn("clicked_at", F.col("click_date").cast("timestamp_ntz")).where(during("clicked_at"))
    found = [
        src.sms_conversions.where((F.col("brand") == brand) & during("converted_at")).select("email", F.col("converted_at").alias("responded_at"), F.lit("sms").alias("channel")),
        *(rows.select("email", F.col("clicked_at").alias("responded_at"), F.lit("email").alias("channel"))
          for rows in (clicks.join(delivered, "delivery_id"), log, sends.join(messages, "message_id", "left_semi"))),
    ]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rows = rows.select(address_key("email").alias("address"), "responded_at", "channel").where("address != ''").distinct()
    owned = rows.join(eng.address_book(src.customer_emails).where("customer_id IS NOT NULL").distinct(), "address")
    channel = F.when(F.min("channel") != F.max("channel"), F.lit("both")).otherwise(F.min("channel"))
    return owned.groupBy("customer_id", "responded_at").agg(channel.alias("channel"))


def purchase_attribution(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                         lookback_days: int = 7) -> DataFrame:
    """Each purchase of the trailing year with the customer's latest response in the days before it.

    Time is cut into stretches of the lookback's length, and a response stands in its own
    stretch and the next one.  So a purchase finds all it may be credited to within its
    customer's stretch, no pairs are made, and a busy customer's history is spread over many
    groups.  Purchases without such a response or without a customer keep NULLs.
    """
    src = Sources(spark, data_dir)
    start, end = window_bounds(as_of)
    bought = src.purchases.where((F.col("brand") == brand) & in_trailing_year("purchased_at", as_of))
    bought = bought.select("order_id", "customer_id", "purchased_at").distinct()
    span = lookback_days * 86_400_000_000
    stretch = lambda at: F.floor(_micros(at) / span)
    responses = channel_responses(src, brand, start - dt.timedelta(days=lookback_days), end).select(
        "customer_id", F.explode(F.array(stretch("responded_at"), stretch("responded_at") + 1)).alias("stretch"),
        _micros("responded_at").alias("at"), F.struct("responded_at", "channel").alias("response"),
    )
    known = bought.where("customer_id IS NOT NULL").select("customer_id", stretch("purchased_at").alias("stretch"), _micros("purchased_at").alias("at"), "order_id")
    before = Window.partitionBy("customer_id", "stretch").orderBy("at").rangeBetween(-span, 0)
    credited = known.unionByName(responses, allowMissingColumns=True).withColumn("last", F.max("response").over(before)).where("order_id IS NOT NULL")
    alone = bought.where("customer_id IS NULL").select("order_id", "customer_id", F.lit(None).cast("string").alias("channel"), F.lit(None).cast("timestamp_ntz").alias("responded_at"))
    return credited.select("order_id", "customer_id", F.col("last.channel").alias("channel"), F.col("last.responded_at").alias("responded_at")).unionByName(alone)
