"""Labelled feature tables: engagement by channel joined to the profile.

For one message type, the email feeds and the SMS feed of the canonical
engagement counts are pivoted per customer in a single grouped aggregate
(in place of full outer joins), the customer must have a row on both
channels (or on either, for the ``any`` population), and the purchase
profile is joined on customer id.  The label says which channels have a
positive click ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.functions.rules import PROMOTIONAL, TRIGGER
from reachwise.operators.sales import PROFILE_COLUMNS

LABELS = ("neither", "email", "sms", "both")
LABEL_CODES = {label: code for code, label in enumerate(LABELS)}

FEATURE_COLUMNS = (
    ["customer_id", "email_received_count", "email_clicked_count", "sms_received",
     "sms_clicked", "email_engagement_ratio", "sms_engagement_ratio"]
    + PROFILE_COLUMNS
    + ["preferred_channel", "preferred_channel_encoded"]
)

MESSAGE_TYPES = {"promotional": PROMOTIONAL, "trigger": TRIGGER}
EMAIL_FEEDS_BY_TYPE = {
    PROMOTIONAL: ("delivery", "conversation", "campaign"),
    TRIGGER: ("delivery", "conversation"),
}


def engagement_ratio(clicked: Column, received: Column) -> Column:
    """clicked / received, 0 when nothing was received; never clamped."""
    return F.when(received == 0, F.lit(0.0)).otherwise(clicked / received)


def preference_label(email_ratio: Column, sms_ratio: Column) -> Column:
    """Which channels have a positive ratio; 'Unknown' for NULL or negative."""
    return (
        F.when((email_ratio == 0) & (sms_ratio == 0), F.lit("neither"))
        .when((email_ratio > 0) & (sms_ratio == 0), F.lit("email"))
        .when((email_ratio == 0) & (sms_ratio > 0), F.lit("sms"))
        .when((email_ratio > 0) & (sms_ratio > 0), F.lit("both"))
        .otherwise(F.lit("Unknown"))
    )


def encode_label(label: Column) -> Column:
    """neither 0, email 1, sms 2, both 3; anything else NULL."""
    out = F.lit(None).cast("int")
    for name, code in reversed(list(LABEL_CODES.items())):
        out = F.when(label == name, F.lit(code)).otherwise(out)
    return out


def channel_counts(engagement: DataFrame, message_type: str, population: str = "both") -> DataFrame:
    """Email and SMS counts per customer for one message type."""
    email_feeds = EMAIL_FEEDS_BY_TYPE[message_type]
    rows = engagement.where(
        (F.col("message_type") == message_type)
        & F.col("feed").isin("sms", *email_feeds)
    )
    is_sms = F.col("feed") == "sms"
    keys = ["brand", "customer_id"] if "brand" in engagement.columns else ["customer_id"]
    per = rows.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(~is_sms, F.col("received"))), F.lit(0)).cast("bigint").alias("email_received_count"),
        F.coalesce(F.sum(F.when(~is_sms, F.col("clicked"))), F.lit(0)).cast("bigint").alias("email_clicked_count"),
        F.coalesce(F.sum(F.when(is_sms, F.col("received"))), F.lit(0)).cast("bigint").alias("sms_received"),
        F.coalesce(F.sum(F.when(is_sms, F.col("clicked"))), F.lit(0)).cast("bigint").alias("sms_clicked"),
        F.max((~is_sms).cast("int")).alias("has_email"),
        F.max(is_sms.cast("int")).alias("has_sms"),
    )
    if population == "both":
        per = per.where((F.col("has_email") == 1) & (F.col("has_sms") == 1))
    elif population != "any":
        raise ValueError(f"population must be 'both' or 'any', not {population!r}")
    return per.drop("has_email", "has_sms")


def label_rows(df: DataFrame) -> DataFrame:
    """Add both ratios, the label and its code to per-customer counts."""
    email_ratio = engagement_ratio(F.col("email_clicked_count"), F.col("email_received_count"))
    sms_ratio = engagement_ratio(F.col("sms_clicked"), F.col("sms_received"))
    return (
        df.withColumn("email_engagement_ratio", email_ratio)
        .withColumn("sms_engagement_ratio", sms_ratio)
        .withColumn("preferred_channel", preference_label(F.col("email_engagement_ratio"), F.col("sms_engagement_ratio")))
        .withColumn("preferred_channel_encoded", encode_label(F.col("preferred_channel")))
    )


def feature_table(engagement: DataFrame, profile: DataFrame, message_type: str, population: str = "both",
                  keys: list[str] | None = None) -> DataFrame:
    """The 21-column labelled feature table of one message type.

    ``keys`` are the join keys to the profile: ``customer_id`` for one brand,
    ``brand`` and ``customer_id`` for an all-brand run (then ``brand`` is
    kept as the first column).
    """
    keys = keys or ["customer_id"]
    counts = channel_counts(engagement, message_type, population)
    if "brand" not in keys and "brand" in counts.columns:
        counts = counts.drop("brand")
    joined = counts.join(profile, keys)
    extra = [k for k in keys if k != "customer_id"]
    return label_rows(joined).select(*extra, *FEATURE_COLUMNS)
