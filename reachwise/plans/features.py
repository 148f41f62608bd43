"""Labelled feature-table jobs and reports over the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import BRANDS, DEFAULT_BRAND
from reachwise.functions.periods import DEFAULT_AS_OF
from reachwise.functions.rules import PROMOTIONAL, TRIGGER
from reachwise.operators import engagement as eng
from reachwise.operators import features as feat
from reachwise.operators import sales
from reachwise.operators.metrics import classification_report
from reachwise.sinks.stage import store_and_reload
from reachwise.sources import Sources
from reachwise.workspace import checkpointed, new_folder

FEATURE_TABLES = {PROMOTIONAL: "promotional_features", TRIGGER: "trigger_features"}


def build_inputs(src: Sources, brand: str, as_of, count_once: bool = False):
    """Engagement counts and profile of one brand from a single sales summary.

    The per-customer summary feeds both the profile and the active-customer
    filter, so it is checkpointed into the shared folder: the sales lines are
    scanned and aggregated once, and the lineage is cut there.
    """
    summary = checkpointed(sales.sales_summary(src.sales_lines, brand, as_of))
    profile = sales.profile_from_summary(summary, as_of)
    active = summary.where(F.col("l12m_net_sales") > 0).select("customer_id")
    canon = eng.engagement(src, brand, as_of, active, count_once=count_once)
    return canon, profile


def feature_tables(src: Sources, brand: str, as_of, population: str = "both") -> dict[str, DataFrame]:
    """Both feature tables from one checkpointed copy of the engagement counts."""
    canon, profile = build_inputs(src, brand, as_of)
    canon = checkpointed(canon)
    return {mt: feat.feature_table(canon, profile, mt, population) for mt in (PROMOTIONAL, TRIGGER)}


def promotional_table(src: Sources, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF,
                      population: str = "both") -> DataFrame:
    canon, profile = build_inputs(src, brand, as_of)
    return feat.feature_table(canon, profile, PROMOTIONAL, population)


def trigger_table(src: Sources, brand: str = DEFAULT_BRAND, as_of=DEFAULT_AS_OF) -> DataFrame:
    canon, profile = build_inputs(src, brand, as_of)
    return feat.feature_table(canon.where(F.col("feed") != "campaign"), profile, TRIGGER)


def promotional_features(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                         as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """The promotional labelled feature table, stored as a stage table."""
    df = promotional_table(Sources(spark, data_dir), brand, as_of)
    return store_and_reload(spark, df, "promotional_features", brand, stage_root) if store else df


def count_once_features(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """The promotional feature table with every email counted once.

    In ``promotional_features`` an email counts once for each click and each
    campaign activity row; here those only decide whether it was clicked or is
    credited at all.  Customers, SMS counts, profile and label are the same.
    """
    canon, profile = build_inputs(Sources(spark, data_dir), brand, as_of, count_once=True)
    return feat.feature_table(canon, profile, PROMOTIONAL)


def trigger_features(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                     as_of=DEFAULT_AS_OF, stage_root: str | None = None, store: bool = True) -> DataFrame:
    """The triggered-message labelled feature table, stored as a stage table."""
    df = trigger_table(Sources(spark, data_dir), brand, as_of)
    return store_and_reload(spark, df, "trigger_features", brand, stage_root) if store else df


def any_channel_features(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Promotional features for customers reached on either channel."""
    df = promotional_table(Sources(spark, data_dir), brand, as_of, population="any")
    return df.select(
        "customer_id", "email_received_count", "email_clicked_count", "sms_received", "sms_clicked",
        "email_engagement_ratio", "sms_engagement_ratio", "preferred_channel", "preferred_channel_encoded",
    )


def all_brand_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       out_dir: str | None = None, brands=BRANDS) -> DataFrame:
    """Both feature tables of every brand in one pass, written by brand and type.

    Each feed is scanned once for all brands: brand-owned rows (SMS, campaign
    activity) carry their brand, brandless email rows count for each brand the
    customer is active for, and the profile comes from one aggregate keyed by
    (brand, customer).
    """
    src = Sources(spark, data_dir)
    lines = src.sales_lines.where(F.col("brand").isin(*brands))
    summary = checkpointed(sales.sales_summary(lines, None, as_of, group=["brand"]))
    profile = sales.profile_from_summary(summary, as_of, keys=["brand", "customer_id"])
    active = summary.where(F.col("l12m_net_sales") > 0).select("brand", "customer_id")
    canon = checkpointed(eng.engagement(src, list(brands), as_of, active))
    parts = [
        feat.feature_table(canon, profile, mt, keys=["brand", "customer_id"]).select(
            "brand", F.lit(name).alias("message_type"), *feat.FEATURE_COLUMNS)
        for mt, name in ((PROMOTIONAL, "promotional"), (TRIGGER, "trigger"))
    ]
    out = parts[0].unionByName(parts[1])
    path = out_dir or new_folder(spark, "all_brand_features")
    out.write.partitionBy("brand", "message_type").parquet(path)
    back = spark.read.schema(out.schema).parquet(path)  # else a brand like 007 becomes a number
    return back.select(
        "brand", "message_type", "customer_id", "email_received_count", "email_clicked_count",
        "sms_received", "sms_clicked", "preferred_channel_encoded",
    )


def label_distribution(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and share per channel-preference label and message type."""
    tables = feature_tables(Sources(spark, data_dir), brand, as_of)
    parts = [
        tables[PROMOTIONAL].select(F.lit("promotional").alias("message_type"), "preferred_channel"),
        tables[TRIGGER].select(F.lit("trigger").alias("message_type"), "preferred_channel"),
    ]
    rows = parts[0].unionByName(parts[1])
    counts = rows.groupBy("message_type", "preferred_channel").agg(F.count(F.lit(1)).alias("customers"))
    totals = counts.groupBy("message_type").agg(F.sum("customers").alias("total"))
    return counts.join(totals, "message_type").select(
        "message_type", "preferred_channel", "customers",
        (F.col("customers") / F.col("total")).alias("share"),
    )


def rfm_segment_labels(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                       as_of=DEFAULT_AS_OF, k: int = 4, seed: int = 42) -> DataFrame:
    """Customers per RFM segment and promotional channel label, with the label's share of the segment.

    Every profiled customer is counted; one without a promotional label (not
    reached on both channels) counts under a NULL label.  The segments come
    from the checkpointed profile, the labels are joined on customer id, and
    the per-segment totals are a second tiny aggregate of the counts.
    """
    from reachwise.operators.segments import rfm_clusters
    from reachwise.workspace import checkpointed

    src = Sources(spark, data_dir)
    segments = rfm_clusters(checkpointed(sales.customer_profile(src.sales_lines, brand, as_of)), k=k, seed=seed)
    labels = promotional_table(src, brand, as_of).select("customer_id", "preferred_channel")
    joined = segments.select("customer_id", "segment").join(labels, "customer_id", "left")
    counts = joined.groupBy("segment", "preferred_channel").agg(F.count(F.lit(1)).alias("customers"))
    totals = counts.groupBy(F.col("segment").alias("_segment")).agg(F.sum("customers").alias("segment_customers"))
    return counts.join(totals, F.col("segment").eqNullSafe(F.col("_segment"))).select(
        "segment", "preferred_channel", "customers",
        (F.col("customers") / F.col("segment_customers")).alias("share"),
    )


LABEL_ORDER = ["neither", "email", "sms", "both"]


def label_agreement_report(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trigger labels scored against promotional labels of the same customers."""
    tables = feature_tables(Sources(spark, data_dir), brand, as_of)
    pairs = tables[PROMOTIONAL].select("customer_id", F.col("preferred_channel").alias("truth")).join(
        tables[TRIGGER].select("customer_id", F.col("preferred_channel").alias("prediction")), "customer_id"
    )
    return classification_report(pairs, "truth", "prediction", with_accuracy=True)


def label_stability_report(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                           early_as_of="2024-12-31", late_as_of=DEFAULT_AS_OF) -> DataFrame:
    """Earlier labels scored as a naive forecast of later labels.

    The report takes the pairs of labels apart in several ways, so they are
    stored first: both tables are then built and joined once.
    """
    src = Sources(spark, data_dir)
    early = promotional_table(src, brand, early_as_of)
    late = promotional_table(src, brand, late_as_of)
    pairs = late.select("customer_id", F.col("preferred_channel").alias("truth")).join(
        early.select("customer_id", F.col("preferred_channel").alias("prediction")), "customer_id"
    )
    pairs = checkpointed(pairs.select("truth", "prediction"), "labels")
    return classification_report(pairs, "truth", "prediction", with_accuracy=True)


SWITCH_COUNTS = ["email_received_count", "email_clicked_count", "sms_received", "sms_clicked"]


def channel_switch_report(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                          early_as_of="2024-12-31", late_as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose promotional label differs between two run dates, with the counts that moved.

    A customer missing from one date's table has a NULL label there (they
    entered or left the audience) and counts of 0.  The two tables are
    stacked with a run tag and pivoted per customer in one grouped aggregate,
    so the comparison is one shuffle on customer id, not a full outer join.
    """
    src = Sources(spark, data_dir)
    runs = (("early", early_as_of), ("late", late_as_of))
    rows = None
    for tag, as_of in runs:
        part = promotional_table(src, brand, as_of).select(
            "customer_id", F.lit(tag).alias("_run"), "preferred_channel", *SWITCH_COUNTS)
        rows = part if rows is None else rows.unionByName(part)

    def at(tag: str, column: str):
        return F.max(F.when(F.col("_run") == tag, F.col(column)))

    pivot = rows.groupBy("customer_id").agg(
        at("early", "preferred_channel").alias("early_label"),
        at("late", "preferred_channel").alias("late_label"),
        *(at(tag, c).alias(f"{tag}_{c}") for tag, _ in runs for c in SWITCH_COUNTS),
    )
    changes = [
        (F.coalesce(F.col(f"late_{c}"), F.lit(0)) - F.coalesce(F.col(f"early_{c}"), F.lit(0)))
        .cast("bigint").alias(f"{c.removesuffix('_count')}_change")
        for c in SWITCH_COUNTS
    ]
    return pivot.where(~F.col("early_label").eqNullSafe(F.col("late_label"))).select(
        "customer_id", "early_label", "late_label", *changes)


STAGE_TABLES = ["sms_engagement", "delivery_engagement", "conversation_engagement",
                "campaign_engagement", "customer_profile", "trigger_features", "promotional_features"]


def write_stage_tables(spark: SparkSession, src: Sources, brand: str, as_of, root: str) -> dict[str, DataFrame]:
    """Write all seven stage tables of one brand and return them as stored.

    The canonical engagement counts and the profile feed all seven tables,
    so they are checkpointed once into the shared folder first; each table is
    then a cheap projection, and a rerun after a stop rewrites every slice.
    """
    from reachwise.sinks.stage import read_brand_slice, replace_brand_slice

    canon, profile = build_inputs(src, brand, as_of)
    canon = checkpointed(canon)
    frames = {f"{feed}_engagement": eng.feed_table(canon, feed) for feed in eng.FEEDS}
    frames["customer_profile"] = profile
    frames["trigger_features"] = feat.feature_table(canon, profile, TRIGGER)
    frames["promotional_features"] = feat.feature_table(canon, profile, PROMOTIONAL)
    stored = {}
    for name in STAGE_TABLES:
        replace_brand_slice(frames[name], root, name, brand)
        stored[name] = read_brand_slice(spark, root, name, brand)
    return stored


def brand_stage_tables(spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND,
                       as_of=DEFAULT_AS_OF, stage_root: str | None = None) -> DataFrame:
    """Build and store the seven stage tables of one brand; report their row counts."""
    from reachwise.sinks.stage import stage_root as default_root

    root = default_root(spark, stage_root)
    stored = write_stage_tables(spark, Sources(spark, data_dir), brand, as_of, root)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage_table"), F.lit(brand).alias("brand"), "row_count"
        )
        for name, df in stored.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
