"""Engagement feeds: received and clicked counts per customer and message type.

Four feeds are read, each with its own notion of a counted unit:

* ``sms``          - an SMS send of the brand; clicked when the brand has a
  conversion for the same raw address and message id in the window.
* ``delivery``     - a delivery paired with each of its clicks (a delivery
  with k clicks counts k times, one without clicks once).
* ``conversation`` - an outbound email row of the conversation log; received
  when delivered, clicked when clicked.
* ``campaign``     - a campaign send paired with each qualifying promotional
  activity row of its message.

Every feed is reduced to counts per address key and message type *before*
identity resolution, so fan-out joins and hot addresses (an inbox-monitoring
address can hold a tenth of a feed) shrink to one row per key early.  The
four feeds are then unioned into one canonical table, resolved against the
customer address table once and limited to active customers once.

Every table carries a ``brand`` column, so one pass serves any number of
brands: SMS sends and campaign activity belong to a brand, deliveries and the
conversation log do not (their rows have a NULL brand) and count for every
brand for which the customer is active.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.address import address_key
from reachwise.functions.periods import in_trailing_year
from reachwise.functions.rules import PROMOTIONAL, message_type
from reachwise.workspace import checkpointed

FEEDS = ("sms", "delivery", "conversation", "campaign")
EMAIL_FEEDS = ("delivery", "conversation", "campaign")

# Up to this many distinct texts are typed apart from their rows and broadcast.
FEW_TEXTS = 50_000


def no_brand():
    """The brand of rows from brandless feeds."""
    return F.lit(None).cast("string")


def brand_list(brand: str | Sequence[str]) -> list[str]:
    return [brand] if isinstance(brand, str) else list(brand)


def text_types(texts: DataFrame, text: str, rule_set: str) -> DataFrame:
    """Distinct texts of ``texts`` with their message type; untyped texts left out.

    Texts repeat heavily (hundreds of templates across millions of rows), so
    the keyword rules run once per distinct text: the distinct step combines
    on the map side and ships only a few rows per task.
    """
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct()
    return distinct.select(text, message_type(text, rule_set).alias("message_type")).where(
        F.col("message_type").isNotNull()
    )


def with_message_type(df: DataFrame, text: str, rule_set: str, typed: bool = True) -> DataFrame:
    """Add ``message_type`` by joining the typed distinct texts back on the text.

    The join is broadcast when the typed texts are few, which adaptive
    execution measures at run time.  Rows whose text no rule types are
    dropped; with ``typed=False`` every row is kept with a NULL type.
    """
    if not typed:
        return df.withColumn("message_type", F.lit(None).cast("string"))
    return df.join(text_types(df, text, rule_set), text)


def few_types(rows: DataFrame, text: str, rule_set: str) -> DataFrame | None:
    """The typed distinct texts of ``rows``, or None if there are more than ``FEW_TEXTS`` distinct ones.

    The types are stored: Spark would infer a filter from rules that are still
    to be run, and apply it to all rows that the types are joined to.
    """
    distinct = rows.select(text).where(F.col(text).isNotNull()).distinct().limit(FEW_TEXTS + 1)
    types = checkpointed(distinct.select(text, message_type(text, rule_set).alias("message_type")), "types")
    return types.where(F.col("message_type").isNotNull()) if types.count() <= FEW_TEXTS else None


def with_kind(rows: DataFrame, text: str, rule_set: str, typed: bool = True) -> DataFrame:
    """``rows`` with their ``message_type`` in place of ``text``; rows without a type may be left out.

    Messages mostly come from a few templates.  The keyword rules then run
    once for each template, and the types meet the rows in a broadcast join.
    Where texts are many (names in the subject, say), the rules run on each row.
    With ``typed=False`` all rows are kept, under a NULL type.
    """
    if not typed:
        return rows.withColumn("message_type", F.lit(None).cast("string")).drop(text)
    types = few_types(rows, text, rule_set)
    if types is None:
        return rows.withColumn("message_type", message_type(text, rule_set)).drop(text)
    return rows.join(F.broadcast(types), text).drop(text)


def kind_sums(rows: DataFrame, keys: list, typed: bool = True, **sums) -> DataFrame:
    """``sums`` of the rows of each combination of ``keys`` and ``message_type``.

    Texts never enter the shuffle: an address leaves one row for each type, not
    one for each subject it ever got.  Untyped rows are dropped after the sum,
    not by a filter that Spark would push below it, as that could apply the
    keyword rules to every row twice.
    """
    sums = {"typed_rows": F.count("message_type"), **sums}
    out = rows.groupBy(*keys, "message_type").agg(*(column.alias(name) for name, column in sums.items()))
    return (out.where("typed_rows > 0") if typed else out).drop("typed_rows")


def typed_sums(rows: DataFrame, keys: list, text: str, rule_set: str, typed: bool = True, **sums) -> DataFrame:
    """``sums`` of the rows of each combination of ``keys`` and message type; with ``typed=False`` all rows count, under a NULL type."""
    return kind_sums(with_kind(rows, text, rule_set, typed), keys, typed, **sums)


def first_conversion(sms_conversions: DataFrame, brand: str, as_of) -> DataFrame:
    """Earliest in-window conversion of the brand per raw address and message.

    A plain ``min`` per key: partial aggregation on the map side keeps the
    shuffle to one row per key and task.
    """
    return (
        sms_conversions.where(
            (F.col("brand") == brand) & in_trailing_year("converted_at", as_of)
        )
        .groupBy("email", "message_id")
        .agg(F.min("converted_at").alias("converted_at"))
    )


def typed_sms_sends(sms_messages: DataFrame, brand, as_of, typed: bool = True) -> DataFrame:
    """In-window SMS sends of the brand(s) with their message type (untyped dropped).

    With ``typed=False`` no keyword typing is applied: every send is kept
    with a NULL message type.
    """
    sends = sms_messages.where(F.col("brand").isin(*brand_list(brand)) & in_trailing_year("sent_at", as_of))
    sends = sends.select("brand", "email", "message_id", "message_name")
    return with_message_type(sends, "message_name", "sms", typed).drop("message_name")


def converted_keys(sms_conversions: DataFrame, brand, as_of) -> DataFrame:
    """(brand, raw address, message id) with an in-window conversion of that brand."""
    return (
        sms_conversions.where(
            F.col("brand").isin(*brand_list(brand))
            & in_trailing_year("converted_at", as_of)
            & F.col("email").isNotNull()
        )
        .groupBy("brand", "email", "message_id")
        .agg(F.lit(1).alias("converted"))
    )


def sms_counts(sms_messages: DataFrame, sms_conversions: DataFrame, brand, as_of,
               typed: bool = True) -> DataFrame:
    """SMS units per brand, address key and message type.

    Sends are first counted per (brand, raw address, message id, type), then
    marked converted by a join to the conversion keys (both sides
    pre-aggregated), so the join never sees individual sends.
    """
    sends = sms_messages.where(
        F.col("brand").isin(*brand_list(brand)) & in_trailing_year("sent_at", as_of) & F.col("email").isNotNull()
    )
    keys = ["brand", "email", "message_id"]
    per_key = typed_sums(sends, keys, "message_name", "sms", typed, n=F.count(F.lit(1)))
    units = per_key.join(converted_keys(sms_conversions, brand, as_of), keys, "left")
    return units.select(
        "brand",
        address_key("email").alias("address"),
        F.lit("sms").alias("feed"),
        "message_type",
        F.col("n").alias("received"),
        F.when(F.col("converted").isNotNull(), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("clicked"),
    )


def click_weights(email_clicks: DataFrame) -> DataFrame:
    """Per delivery id: click rows and clicks with a time (the fan-out weights)."""
    return email_clicks.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.count("clicked_at").alias("clicked_rows"),
    )


def typed_deliveries(email_deliveries: DataFrame, as_of, typed: bool = True) -> DataFrame:
    rows = email_deliveries.where(in_trailing_year("delivered_at", as_of)).select("delivery_id", "email", "subject")
    return with_message_type(rows, "subject", "email", typed).drop("subject")


def delivery_counts(email_deliveries: DataFrame, email_clicks: DataFrame, as_of, typed: bool = True,
                    count_once: bool = False) -> DataFrame:
    """Delivery-click pairs per address key and message type, counted by weight.

    Deliveries are typed, take their click weights by delivery id and are
    summed per address and message type.  With ``count_once`` a
    delivery is one email however often it was clicked.
    """
    deliveries = email_deliveries.where(
        in_trailing_year("delivered_at", as_of) & F.col("email").isNotNull()
    ).select("delivery_id", "email", "subject")
    deliveries = with_kind(deliveries, "subject", "email", typed)
    weights = click_weights(email_clicks)
    if count_once:
        weights = weights.select("delivery_id", F.lit(1).alias("click_rows"), F.least("clicked_rows", F.lit(1)).alias("clicked_rows"))
    joined = deliveries.join(weights, "delivery_id", "left")
    typed_rows = kind_sums(
        joined, [address_key("email").alias("address")], typed,
        received=F.sum(F.coalesce(F.col("click_rows"), F.lit(1))).cast("bigint"),
        clicked=F.sum(F.coalesce(F.col("clicked_rows"), F.lit(0))).cast("bigint"),
    )
    return typed_rows.select(
        no_brand().alias("brand"), "address", F.lit("delivery").alias("feed"), "message_type", "received", "clicked"
    )


def is_outbound_email():
    """Whether a log row is an outbound email.

    Comparisons are exact; a NULL source, direction or medium rules the row out.
    """
    return (F.col("source_id") != "CCC") & (F.col("direction") != "Inbound") & (F.col("medium") == "EMAIL")


def is_outbound(as_of):
    """Whether a log row is an outbound email in the window."""
    return in_trailing_year("created_at", as_of) & is_outbound_email()


def outbound_rows(conversation_log: DataFrame, as_of) -> DataFrame:
    """Outbound email rows of the conversation log in the window."""
    return conversation_log.where(is_outbound(as_of))


def outbound_email(conversation_log: DataFrame, as_of, typed: bool = True) -> DataFrame:
    return with_message_type(outbound_rows(conversation_log, as_of), "subject", "email", typed)


def conversation_counts(conversation_log: DataFrame, as_of, typed: bool = True) -> DataFrame:
    """Outbound log rows summed per address and message type."""
    rows = outbound_rows(conversation_log, as_of).where(F.col("email").isNotNull())
    typed_rows = typed_sums(
        rows, [address_key("email").alias("address")], "subject", "email", typed,
        received=F.count("delivered_at"), clicked=F.count("clicked_at"),
    )
    return typed_rows.select(
        no_brand().alias("brand"), "address", F.lit("conversation").alias("feed"), "message_type", "received", "clicked"
    )


def promo_activity(campaign_activity: DataFrame, brand, as_of) -> DataFrame:
    """Qualifying promotional activity rows per brand and campaign message id."""
    return (
        campaign_activity.where(
            F.col("brand").isin(*brand_list(brand))
            & (F.col("email_type") == "Promo")
            & in_trailing_year("event_at", as_of)
        )
        .groupBy("brand", "message_id")
        .agg(F.count(F.lit(1)).alias("activity_rows"))
    )


def windowed_campaign_sends(campaign_sends: DataFrame, as_of) -> DataFrame:
    return campaign_sends.where(in_trailing_year("send_date", as_of, kind="date"))


def campaign_counts(campaign_sends: DataFrame, campaign_activity: DataFrame, brand, as_of,
                    count_once: bool = False) -> DataFrame:
    """Send-activity pairs per brand and address key, counted by weight.

    Sends are first counted per (address, message id), so a hot campaign
    message meets its activity count once per address rather than per send.
    With ``count_once`` a send is one email however much activity it has.
    """
    sends = (
        windowed_campaign_sends(campaign_sends, as_of)
        .where(F.col("email").isNotNull())
        .groupBy("email", "message_id")
        .agg(
            F.count(F.lit(1)).alias("sends"),
            F.count("click_date").alias("clicked_sends"),
        )
    )
    activity = promo_activity(campaign_activity, brand, as_of)
    if count_once:
        activity = activity.withColumn("activity_rows", F.lit(1).cast("bigint"))
    joined = sends.join(activity, "message_id")
    return joined.select(
        "brand",
        address_key("email").alias("address"),
        F.lit("campaign").alias("feed"),
        F.lit(PROMOTIONAL).alias("message_type"),
        (F.col("sends") * F.col("activity_rows")).alias("received"),
        (F.col("clicked_sends") * F.col("activity_rows")).alias("clicked"),
    )


def feed_counts(src, brand, as_of, feeds: Iterable[str] = FEEDS, typed: bool = True,
                count_once: bool = False) -> DataFrame:
    """Canonical per-address counts of the chosen feeds for one or more brands.

    ``src`` is a :class:`reachwise.sources.Sources` (or any object with the
    raw tables as attributes).  One row per (brand, address, feed,
    message_type), brand NULL for the brandless email feeds; with
    ``typed=False`` rows are not typed and message_type is NULL (campaign
    sends stay promotional).  ``count_once`` keeps clicks and campaign
    activity from multiplying an email.
    """
    parts = []
    feeds = tuple(feeds)
    if "sms" in feeds:
        parts.append(sms_counts(src.sms_messages, src.sms_conversions, brand, as_of, typed))
    if "delivery" in feeds:
        parts.append(delivery_counts(src.email_deliveries, src.email_clicks, as_of, typed, count_once))
    if "conversation" in feeds:
        parts.append(conversation_counts(src.conversation_log, as_of, typed))
    if "campaign" in feeds:
        parts.append(campaign_counts(src.campaign_sends, src.campaign_activity, brand, as_of, count_once))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("brand", "address", "feed", "message_type").agg(
        F.sum("received").alias("received"), F.sum("clicked").alias("clicked")
    )


def address_book(customer_emails: DataFrame) -> DataFrame:
    """Customer rows by address key; repeated rows stay (each credits again)."""
    return customer_emails.select(
        "customer_id", address_key("email").alias("address")
    ).where(F.col("address").isNotNull())


def resolve_counts(counts: DataFrame, customer_emails: DataFrame, active: DataFrame | None) -> DataFrame:
    """Credit per-address counts to every owner of the address.

    Returns one row per (brand, feed, customer_id, message_type).  When
    ``active`` (brand, customer_id) is given, a brand's row is kept for
    customers active for that brand, and a brandless row counts once for
    each brand the customer is active for.
    """
    if "brand" not in counts.columns:
        counts = counts.withColumn("brand", no_brand())
    resolved = counts.join(address_book(customer_emails), "address")
    if active is not None:
        a = active.select(F.col("brand").alias("active_brand"), F.col("customer_id").alias("active_id"))
        resolved = resolved.join(
            a,
            (resolved["customer_id"] == a["active_id"])
            & (resolved["brand"].isNull() | (resolved["brand"] == a["active_brand"])),
        ).select(F.col("active_brand").alias("brand"), "customer_id", "feed", "message_type", "received", "clicked")
    return resolved.groupBy("brand", "feed", "customer_id", "message_type").agg(
        F.sum("received").alias("received"), F.sum("clicked").alias("clicked")
    )


def with_brand(active: DataFrame, brand) -> DataFrame:
    """Active customers keyed by (brand, customer_id); adds the brand if missing."""
    if "brand" in active.columns:
        return active.select("brand", "customer_id")
    return active.select(F.lit(brand).alias("brand"), "customer_id")


def engagement(src, brand, as_of, active: DataFrame, feeds: Iterable[str] = FEEDS,
               count_once: bool = False) -> DataFrame:
    """Resolved engagement counts per brand, feed, active customer and message type."""
    return resolve_counts(feed_counts(src, brand, as_of, feeds, count_once=count_once), src.customer_emails, with_brand(active, brand))


def feed_table(canonical: DataFrame, feed: str) -> DataFrame:
    """One feed's stage-table shape out of the canonical counts."""
    rows = canonical.where(F.col("feed") == feed)
    if feed == "campaign":
        return rows.select("customer_id", "received", "clicked")
    return rows.select("customer_id", "message_type", "received", "clicked")
