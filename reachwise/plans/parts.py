"""Jobs that expose the building blocks of the feature pipeline one by one.

Each returns the intermediate result a single operator produces over the raw
tables (with the default brand and run date), so the pieces can be checked
and reused on their own: windows and filters, the joins that attribute
conversions and combine channels, the partial aggregates of the profile,
the label steps, the targets of the two model stages, and the scalar
building blocks (text, NULL, arithmetic and calendar functions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import DEFAULT_BRAND
from reachwise.functions.address import address_key
from reachwise.functions.periods import DEFAULT_AS_OF, as_date, date_lit, in_trailing_year
from reachwise.functions.rules import PROMOTIONAL
from reachwise.operators import cascade as cas
from reachwise.operators import engagement as eng
from reachwise.operators import features as feat
from reachwise.operators import sales
from reachwise.operators import timeline as tl
from reachwise.operators.metrics import classification_report as report_of
from reachwise.operators.metrics import summary_metrics as summary_of
from reachwise.plans.features import build_inputs, feature_tables, promotional_table
from reachwise.sources import Sources


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw table read against its declared schema (sales lines)."""
    return Sources(spark, data_dir).sales_lines


def trailing_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """SMS sends from this date last year through midnight of the run date."""
    return Sources(spark, data_dir).sms_messages.where(in_trailing_year("sent_at", as_of))


def scope_filter(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Sales lines of one brand with a sold or returned status (exact values)."""
    lines = Sources(spark, data_dir).sales_lines
    return lines.where((F.col("brand") == brand) & F.col("item_status").isin("S", "R"))


def outbound_email(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outbound email rows of the conversation log in the window."""
    return eng.outbound_rows(Sources(spark, data_dir).conversation_log, as_of)


def presence_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered and clicked times of outbound log emails as 0/1 flags."""
    rows = eng.outbound_rows(Sources(spark, data_dir).conversation_log, as_of)
    return rows.select(
        "email", "subject", "created_at",
        F.col("delivered_at").isNotNull().cast("int").alias("received"),
        F.col("clicked_at").isNotNull().cast("int").alias("clicked"),
    )


def attribute_conversions(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each in-window SMS send of the brand with its first conversion time, if any."""
    src = Sources(spark, data_dir)
    sends = src.sms_messages.where((F.col("brand") == brand) & in_trailing_year("sent_at", as_of))
    first = eng.first_conversion(src.sms_conversions, brand, as_of)
    return sends.join(first, ["email", "message_id"], "left").select(
        "email", "message_id", "message_name", "sent_at", "converted_at"
    )


def keep_active_customers(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Address rows of customers active for the brand (a semi join)."""
    src = Sources(spark, data_dir)
    active = sales.active_customers(src.sales_lines, brand, as_of)
    return src.customer_emails.join(active.select("customer_id"), "customer_id", "left_semi")


def engagement_counts(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Received and clicked per feed, active customer and message type."""
    canon, _ = build_inputs(Sources(spark, data_dir), brand, as_of)
    return canon.select("feed", "customer_id", "message_type", "received", "clicked")


def combine_channels(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotional email and SMS counts of customers reached on both channels."""
    canon, _ = build_inputs(Sources(spark, data_dir), brand, as_of)
    return feat.channel_counts(canon, PROMOTIONAL, "both").drop("brand")


def engagement_ratios(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Email and SMS totals of the promotional table with both click ratios."""
    return promotional_table(Sources(spark, data_dir), brand, as_of).select(
        "customer_id", "email_received_count", "email_clicked_count", "sms_received", "sms_clicked",
        "email_engagement_ratio", "sms_engagement_ratio",
    )


def attach_profile(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channel counts of both-channel customers joined to their purchase profile."""
    canon, profile = build_inputs(Sources(spark, data_dir), brand, as_of)
    return feat.channel_counts(canon, PROMOTIONAL, "both").drop("brand").join(profile, "customer_id")


def preference_label(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """The channel-preference label of each promotional-table customer."""
    return promotional_table(Sources(spark, data_dir), brand, as_of).select("customer_id", "preferred_channel")


def encode_label(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """The label and its fixed code (neither 0, email 1, sms 2, both 3)."""
    table = promotional_table(Sources(spark, data_dir), brand, as_of)
    return table.select("customer_id", "preferred_channel",
                        feat.encode_label(F.col("preferred_channel")).alias("preferred_channel_encoded"))


def purchase_mix(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Item count and the count and share of returned, online and discounted items."""
    return sales.customer_profile(Sources(spark, data_dir).sales_lines, brand, as_of).select(
        "customer_id", "total_items", "returned_items", "return_percentage", "online_items",
        "online_percentage", "discounted_items", "discounted_percentage",
    )


def avg_item_price(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean amount of sold items per customer, rounded to a whole number."""
    return sales.customer_profile(Sources(spark, data_dir).sales_lines, brand, as_of).select(
        "customer_id", "avg_item_price")


def rfm(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency (days / 30), frequency (distinct dates) and net sales per customer."""
    return sales.customer_profile(Sources(spark, data_dir).sales_lines, brand, as_of).select(
        "customer_id", "recency", "frequency", "l12m_net_sales")


def interarrival_days(spark: SparkSession, data_dir: str, now="2025-06-30 00:00:00") -> DataFrame:
    """Whole days since each customer's previous distinct purchase time."""
    return tl.purchase_timeline(Sources(spark, data_dir).purchases, now).select(
        "customer_id", "purchased_at", "interarrival_days")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase times ordered by customer and time (sorting at output only)."""
    return tl.purchase_times(Sources(spark, data_dir).purchases).orderBy("customer_id", "purchased_at")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, purchase time) pairs of the purchases."""
    return Sources(spark, data_dir).purchases.select("customer_id", "purchased_at").distinct()


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case folding, space trimming, a pattern test and a one-character slice of addresses."""
    emails = Sources(spark, data_dir).customer_emails
    return emails.select(
        "customer_id", "email",
        F.lower("email").alias("lowered"),
        F.trim("email").alias("trimmed"),
        address_key("email").alias("address"),
        F.col("email").ilike("%example%").alias("mentions_example"),
        F.substring("email", 1, 1).alias("first_character"),
    )


def null_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditionals, NULL tests and defaults over sales lines."""
    lines = Sources(spark, data_dir).sales_lines
    return lines.select(
        "txn_id", "line_no",
        F.col("customer_id").isNull().alias("guest"),
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(18,2)")).alias("discount_amount"),
        F.when(F.col("item_status") == "R", F.lit("return")).when(F.col("item_status") == "S", F.lit("sale"))
        .otherwise(F.lit("other")).alias("kind"),
    )


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addition, rounding to 0 and 1 places (half away from zero) and a guarded ratio."""
    lines = Sources(spark, data_dir).sales_lines
    return lines.select(
        "txn_id", "line_no",
        (F.col("amount") + F.col("discount_amount")).alias("gross"),
        F.round("amount", 0).alias("whole"),
        F.round("amount", 1).alias("one_place"),
        F.when(F.col("amount") == 0, F.lit(0.0))
        .otherwise(F.col("discount_amount").cast("double") / F.col("amount").cast("double")).alias("discount_share"),
    )


def date_arithmetic(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each distinct transaction date a year back, and its distance in days to the run date."""
    end = date_lit(as_date(as_of))
    dates = Sources(spark, data_dir).sales_lines.select("txn_date").where(F.col("txn_date").isNotNull()).distinct()
    return dates.select(
        "txn_date",
        F.add_months("txn_date", -12).alias("year_earlier"),
        F.datediff(end, F.col("txn_date")).alias("days_to_run_date"),
        in_trailing_year("txn_date", as_of, kind="date").alias("in_window"),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, ISO week and weekday (Monday 0) of each purchase time."""
    p = Sources(spark, data_dir).purchases.where(F.col("purchased_at").isNotNull())
    return p.select(
        "order_id", "purchased_at",
        F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"),
        F.weekofyear("purchased_at").alias("week"), F.weekday("purchased_at").alias("weekday"),
    )


def gate_target(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gate-stage target per customer: 0 for neither, 1 for any engagement."""
    table = promotional_table(Sources(spark, data_dir), brand, as_of)
    return table.select("customer_id", cas.gate_target(F.col("preferred_channel_encoded")).alias("target"))


def channel_target(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channel-stage target of engaged customers: both 0, email 1, sms 2."""
    table = promotional_table(Sources(spark, data_dir), brand, as_of)
    return table.where(F.col("preferred_channel_encoded").isin(1, 2, 3)).select(
        "customer_id", cas.channel_target(F.col("preferred_channel_encoded")).alias("target"))


def _agreement_pairs(spark: SparkSession, data_dir: str, brand: str, as_of) -> DataFrame:
    tables = feature_tables(Sources(spark, data_dir), brand, as_of)
    return tables[PROMOTIONAL].select("customer_id", F.col("preferred_channel_encoded").alias("label")).join(
        tables["Trigger"].select("customer_id", F.col("preferred_channel_encoded").alias("prediction")), "customer_id")


def summary_metrics(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accuracy and weighted F1 of trigger label codes against promotional ones."""
    return summary_of(_agreement_pairs(spark, data_dir, brand, as_of))


def classification_report(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-code precision, recall, F1 and support of trigger against promotional codes."""
    return report_of(_agreement_pairs(spark, data_dir, brand, as_of))


def cascade_score(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                  models: str | None = None) -> DataFrame:
    """Gate and channel predictions and the decoded label for every promotional customer.

    The models are those that training stored for the brand; without them, an error.
    """
    from reachwise.plans.models import stored_table, model_root

    root = model_root(spark, models)
    table = stored_table(spark, data_dir, brand, as_of)
    return cas.score(table, cas.load_gate(root, brand, "promotional"), cas.load_channel(root, brand, "promotional"))


def prediction_table(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                     run_ts=None, models: str | None = None) -> DataFrame:
    """Brand, customer, predicted label and one run time for every promotional customer."""
    from reachwise.plans.models import prediction_table as table_of

    scored = cascade_score(spark, data_dir, brand, as_of, models)
    return table_of(scored, brand, run_ts or dt.datetime.now())


