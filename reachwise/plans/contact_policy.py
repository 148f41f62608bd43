"""Whom to contact, how often and on which channel, judged by what customers did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.address import address_key
from reachwise.functions.periods import DEFAULT_AS_OF, Period, as_date, date_lit, in_trailing_year, midnight_lit, window_bounds
from reachwise.functions.rules import PROMOTIONAL
from reachwise.operators import audience as aud
from reachwise.operators import engagement as eng
from reachwise.operators import features as feat
from reachwise.operators.ranking import with_places
from reachwise.plans.features import promotional_table, trigger_table
from reachwise.sources import Sources
from reachwise.workspace import checkpointed

#: Messages a customer got within this time before another one add to its pressure.
PRESSURE_DAYS = 7


class KnownSources:
    """Raw tables without the clicks and sales that came after midnight of a day."""

    def __init__(self, src: Sources, day: dt.date):
        self._src = src
        in_time = F.col("clicked_at") <= midnight_lit(day)
        self.email_clicks = src.email_clicks.where(in_time)
        self.conversation_log = src.conversation_log.withColumn("clicked_at", F.when(in_time, F.col("clicked_at")))
        self.campaign_sends = src.campaign_sends.withColumn("click_date", F.when(F.col("click_date") <= date_lit(day), F.col("click_date")))
        self.sales_lines = src.sales_lines.where(F.col("txn_date") <= date_lit(day))

    def __getattr__(self, name):
        return getattr(self._src, name)


def preference_backtest(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, cutoff="2024-12-31",
                        end=DEFAULT_AS_OF) -> DataFrame:
    """Messages and responses after ``cutoff``, by the channel that customers preferred up to then.

    Rows with ``withheld`` show what contacting customers only on their preferred
    channel would have saved in messages and lost in responses.
    """
    return backtest(Sources(spark, data_dir), brand, as_date(cutoff), as_date(end))


def backtest(src: Sources, brand: str, cutoff: dt.date, end: dt.date) -> DataFrame:
    """:func:`preference_backtest` over any tables."""
    preferred = checkpointed(promotional_table(KnownSources(src, cutoff), brand, cutoff).select("customer_id", "preferred_channel"), "preferences")
    later = eng.engagement(src, brand, Period(cutoff, end), preferred.select("customer_id"), count_once=True)
    counts = preferred.join(feat.channel_counts(later, PROMOTIONAL, "any"), "customer_id", "left")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    sums = counts.groupBy("preferred_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array(
            F.struct(F.lit("email").alias("channel"), total("email_received_count").alias("received"), total("email_clicked_count").alias("clicked")),
            F.struct(F.lit("sms").alias("channel"), total("sms_received").alias("received"), total("sms_clicked").alias("clicked")),
        ).alias("channels"),
    )
    rows = sums.select("preferred_channel", "customers", F.inline("channels"))
    withheld = ~F.col("preferred_channel").isin("both") & (F.col("preferred_channel") != F.col("channel"))
    return rows.select("preferred_channel", "channel", withheld.alias("withheld"), "customers", "received", "clicked")


def sent_messages(src: Sources, as_of) -> DataFrame:
    """``email, at, channel, responded``: each message of the trailing year once, whatever the brand.

    Rows that are equal in every column are one message; long texts are compared
    by their digest, so that only it is shuffled.  SMS and deliveries are partitioned
    once, by what they share with their responses, for both steps.
    """
    digest = lambda text: F.unhex(F.md5(text)).alias(text)
    sms = src.sms_messages.where(in_trailing_year("sent_at", as_of) & F.col("email").isNotNull())
    sms = sms.select("email", "message_id", digest("message_name"), "brand", "sent_at").repartition("email", "message_id").distinct()
    converted = src.sms_conversions.select("email", "message_id", F.lit(True).alias("responded")).distinct()
    delivered = src.email_deliveries.where(in_trailing_year("delivered_at", as_of) & F.col("email").isNotNull())
    delivered = delivered.select("delivery_id", "email", digest("subject"), "delivered_at").repartition("delivery_id").distinct()
    clicked = src.email_clicks.where("clicked_at IS NOT NULL").select("delivery_id", F.lit(True).alias("responded")).distinct()
    log = eng.outbound_rows(src.conversation_log, as_of).where(F.col("email").isNotNull()).withColumn("subject", digest("subject")).distinct()
    sends = eng.windowed_campaign_sends(src.campaign_sends, as_of).where(F.col("email").isNotNull()).distinct()
    feeds = [
        (sms.join(converted, ["email", "message_id"], "left"), "sent_at", "sms", F.col("responded")),
        (delivered.join(clicked, "delivery_id", "left"), "delivered_at", "email", F.col("responded")),
        (log, "created_at", "email", F.col("clicked_at").isNotNull()),
        (sends, "send_date", "email", F.col("click_date").isNotNull()),
    ]
    out = None
    for rows, at, channel, responded in feeds:
        one = rows.select("email", F.col(at).cast("timestamp_ntz").alias("at"), F.lit(channel).alias("channel"), F.coalesce(responded, F.lit(False)).alias("responded"))
        out = one if out is None else out.unionByName(one)
    return out


def contact_pressure_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, most: int = 10) -> DataFrame:
    """Response rates by how many messages the customer got in the week before, ``most`` standing for more too.

    An inbox can hold a tenth of all messages, so no window holds a customer's
    year.  Every time at which a customer got messages is placed among all of them,
    and so is the moment a week before it; the difference of both places is the
    pressure.  The places come from sums over ranges of customers and times.
    """
    src = Sources(spark, data_dir)
    start, _ = window_bounds(as_of)
    sent = sent_messages(src, as_of).withColumn("address", address_key("email"))
    book = eng.address_book(src.customer_emails).where("address != '' AND customer_id IS NOT NULL").distinct()
    got = sent.join(book, "address").groupBy("customer_id", "at", "channel").agg(F.count(F.lit(1)).alias("messages"), F.count_if("responded").alias("responses"))
    got = checkpointed(got, "messages")

    times = got.groupBy("customer_id", "at").agg(F.sum("messages").alias("n"))
    week = F.expr(f"INTERVAL {PRESSURE_DAYS} DAYS")
    # What was sent exactly a week before still counts, so that moment stands ahead of its messages.
    moments = F.array(F.struct((F.col("at") - week).alias("moment"), F.lit(0).alias("own"), F.lit(0).cast("bigint").alias("n")),
                      F.struct(F.col("at").alias("moment"), F.lit(1).alias("own"), F.col("n")))
    placed = with_places(times.select("customer_id", "at", F.inline(moments)), ["customer_id"], ["moment", "own"], weight=F.col("n"))
    pressure = F.sum(F.when(F.col("own") == 1, F.col("before")).otherwise(-F.col("before")))
    pressures = placed.groupBy("customer_id", "at").agg(F.least(pressure, F.lit(most)).cast("int").alias("pressure"))

    judged = got.where(F.col("at") >= midnight_lit(start + dt.timedelta(days=PRESSURE_DAYS))).join(pressures, ["customer_id", "at"])
    each = judged.groupBy("channel", "pressure", "customer_id").agg(F.sum("messages").alias("messages"), F.sum("responses").alias("responses"))
    return each.groupBy("channel", "pressure").agg(
        F.sum("messages").alias("messages"), F.sum("responses").alias("responses"),
        (F.sum("responses") / F.sum("messages")).alias("response_rate"), F.count(F.lit(1)).alias("customers"))


def win_back_audience(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                      factor: float = 2) -> DataFrame:
    """Customers whose last visit is longer ago than ``factor`` times their usual gap, with their channel.

    A visit is a day with purchases; the usual gap is the median between
    successive visits, the smaller of two middle ones.  It takes three visits to have
    one.  Suppressed customers are left out.  The channel is the one preferred for
    triggered messages, NULL where that is unknown.
    """
    src = Sources(spark, data_dir)
    bought = src.purchases.where((F.col("brand") == brand) & (F.col("purchased_at") <= midnight_lit(as_date(as_of))) & F.col("customer_id").isNotNull())
    # A customer has one entry for each day at most, so a row holds them all.
    visits = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set(F.to_date("purchased_at"))).alias("days")).where(F.size("days") >= 3)
    gaps = F.array_sort(F.zip_with(F.slice("days", 2, F.size("days") - 1), F.slice("days", 1, F.size("days") - 1), lambda day, before: F.date_diff(day, before)))
    last = F.element_at("days", -1)
    rhythm = visits.select("customer_id", last.alias("last_visit"), gaps.alias("gaps"), F.date_diff(date_lit(as_date(as_of)), last).alias("days_since"))
    rhythm = rhythm.withColumn("usual_gap", F.get("gaps", F.floor((F.size("gaps") - 1) / 2).cast("int")))
    overdue = rhythm.where(F.col("days_since") > factor * F.col("usual_gap"))
    overdue = aud.apply_suppression(overdue, aud.suppressed_customers(src.customer_flags))
    channel = trigger_table(src, brand, as_of).select("customer_id", "preferred_channel")
    return overdue.join(channel, "customer_id", "left").select("customer_id", "last_visit", "usual_gap", "days_since", "preferred_channel")
