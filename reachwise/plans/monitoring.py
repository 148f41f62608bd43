"""Monitoring jobs: engagement over time and the skew of campaign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.address import address_key
from reachwise.functions.periods import DEFAULT_AS_OF, in_trailing_year
from reachwise.functions.rules import PROMOTIONAL
from reachwise.operators import engagement as eng
from reachwise.operators.sales import active_customers
from reachwise.sources import Sources


def month(column: str):
    """The calendar month of a date or time, as yyyy-MM."""
    return F.date_format(F.col(column), "yyyy-MM")


def channel_engagement_trend(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly received and clicked units and click ratio per feed and message type.

    Units follow the engagement feeds (same window, typing and clicked rules,
    before identity resolution); the month is that of the send, delivery or
    log row.  A falling ratio in one channel shows label drift before the
    models see it.  Rows are typed and summed in one pass, as in the feeds
    themselves.
    """
    src = Sources(spark, data_dir)
    sms_sends = src.sms_messages.where(
        (F.col("brand") == brand) & in_trailing_year("sent_at", as_of) & F.col("email").isNotNull()
    )
    conv = eng.converted_keys(src.sms_conversions, brand, as_of).drop("brand")
    sms = eng.typed_sums(
        sms_sends.join(conv, ["email", "message_id"], "left"), [month("sent_at").alias("month")], "message_name", "sms",
        received=F.count(F.lit(1)), clicked=F.count("converted"),
    ).withColumn("feed", F.lit("sms"))
    deliveries = src.email_deliveries.where(in_trailing_year("delivered_at", as_of) & F.col("email").isNotNull())
    dj = deliveries.join(eng.click_weights(src.email_clicks), "delivery_id", "left")
    delivery = eng.typed_sums(
        dj, [month("delivered_at").alias("month")], "subject", "email",
        received=F.sum(F.coalesce(F.col("click_rows"), F.lit(1))), clicked=F.sum(F.coalesce(F.col("clicked_rows"), F.lit(0))),
    ).withColumn("feed", F.lit("delivery"))
    log_rows = eng.outbound_rows(src.conversation_log, as_of).where(F.col("email").isNotNull())
    log = eng.typed_sums(
        log_rows, [month("created_at").alias("month")], "subject", "email",
        received=F.count("delivered_at"), clicked=F.count("clicked_at"),
    ).withColumn("feed", F.lit("conversation"))
    sends = eng.windowed_campaign_sends(src.campaign_sends, as_of).where(F.col("email").isNotNull())
    cj = sends.join(eng.promo_activity(src.campaign_activity, brand, as_of).drop("brand"), "message_id")
    campaign = cj.groupBy(month("send_date").alias("month")).agg(
        F.sum("activity_rows").alias("received"),
        F.sum(F.when(F.col("click_date").isNotNull(), F.col("activity_rows")).otherwise(0)).alias("clicked"),
    ).select("month", F.lit("campaign").alias("feed"), F.lit(PROMOTIONAL).alias("message_type"), "received", "clicked")
    units = sms.unionByName(delivery).unionByName(log).unionByName(campaign)
    out = units.groupBy("month", "feed", "message_type").agg(
        F.sum("received").cast("bigint").alias("received"), F.sum("clicked").cast("bigint").alias("clicked")
    )
    return out.withColumn(
        "click_ratio", F.when(F.col("received") == 0, F.lit(0.0)).otherwise(F.col("clicked") / F.col("received"))
    )


def campaign_message_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign message id: sends, distinct addresses, activity rows and share of all sends.

    Sizes hot campaign keys before a run: a message holding a large share of
    all sends is the key that skews the send-activity join.
    """
    src = Sources(spark, data_dir)
    sends = src.campaign_sends.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_distinct(address_key("email")).alias("addresses"),
    )
    activity = src.campaign_activity.groupBy("message_id").agg(F.count(F.lit(1)).alias("activity_rows"))
    joined = sends.join(activity, "message_id", "left").select(
        "message_id", "sends", "addresses",
        F.coalesce(F.col("activity_rows"), F.lit(0)).cast("bigint").alias("activity_rows"),
    )
    total = src.campaign_sends.count()
    share = F.when(F.lit(total) == 0, F.lit(0.0)).otherwise(F.col("sends") / F.lit(total))
    return joined.select("message_id", "sends", "addresses", "activity_rows", share.alias("share_of_sends"))


def campaign_fanout_report(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign message id, the units that activity weighting credits against plain sends.

    Each send counts once per qualifying activity row of its message, so a message
    with three rows weighs three times its sends.  Both tables are counted per
    message before they meet.
    """
    src = Sources(spark, data_dir)
    sends = eng.windowed_campaign_sends(src.campaign_sends, as_of).groupBy("message_id").agg(F.count(F.lit(1)).alias("sends"))
    joined = sends.join(eng.promo_activity(src.campaign_activity, brand, as_of), "message_id")
    credited = F.col("sends") * F.col("activity_rows")
    return joined.select(
        "message_id", "sends", "activity_rows", credited.alias("credited_units"), (credited - F.col("sends")).alias("extra_units")
    )


def _steps(rows: DataFrame, feed: str, typed) -> DataFrame:
    """Rows per address that are there at all, in scope and typed."""
    return rows.groupBy("address").agg(
        F.sum("n").alias("raw_rows"), F.sum("scoped").alias("in_scope"),
        F.sum(F.when(typed, F.col("scoped")).otherwise(0)).alias("typed"),
    ).select(F.lit(feed).alias("feed"), "*")


def engagement_funnel(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per feed, how many source rows survive each step from the raw table to an active customer.

    The steps are the feed's own filters, a message type (for campaigns qualifying
    activity), an address that some customer has, and such a customer being active.
    Rows are summed per address and text before any join, and per address before
    the addresses are looked up, so a hot address is one row there.
    """
    src = Sources(spark, data_dir)

    def counted(table: DataFrame, text: str, in_scope) -> DataFrame:
        return table.groupBy(address_key("email").alias("address"), text).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(in_scope).alias("scoped"))

    def texts(table: DataFrame, feed: str, text: str, rule_set: str, in_scope) -> DataFrame:
        types = eng.text_types(table.where(in_scope), text, rule_set)
        return _steps(counted(table, text, in_scope).join(types, text, "left"), feed, F.col("message_type").isNotNull())

    activity = eng.promo_activity(src.campaign_activity, brand, as_of)
    campaign = counted(src.campaign_sends, "message_id", in_trailing_year("send_date", as_of, kind="date"))
    steps = [
        texts(src.sms_messages, "sms", "message_name", "sms", (F.col("brand") == brand) & in_trailing_year("sent_at", as_of)),
        texts(src.email_deliveries, "delivery", "subject", "email", in_trailing_year("delivered_at", as_of)),
        texts(src.conversation_log, "conversation", "subject", "email", eng.is_outbound(as_of)),
        _steps(campaign.join(activity, "message_id", "left"), "campaign", F.col("activity_rows").isNotNull()),
        spark.createDataFrame([(feed, None, 0, 0, 0) for feed in eng.FEEDS], "feed string, address string, raw_rows bigint, in_scope bigint, typed bigint"),
    ]
    rows = steps[0]
    for more in steps[1:]:
        rows = rows.unionByName(more)
    active = active_customers(src.sales_lines, brand, as_of).select("customer_id", F.lit(1).alias("is_active"))
    owners = eng.address_book(src.customer_emails).join(active, "customer_id", "left").groupBy("address").agg(
        F.lit(1).alias("known"), F.max("is_active").alias("is_active"))
    return rows.join(owners, "address", "left").groupBy("feed").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("in_scope").alias("in_scope"), F.sum("typed").alias("typed"),
        F.sum(F.when(F.col("known") == 1, F.col("typed")).otherwise(0)).alias("resolved"),
        F.sum(F.when(F.col("is_active") == 1, F.col("typed")).otherwise(0)).alias("active"),
    )
