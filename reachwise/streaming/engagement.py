"""Engagement feeds maintained from streams of feed files.

Each stream is read with the file source (``maxFilesPerTrigger`` files per
micro-batch) and every micro-batch is reduced to a partial aggregate keyed
the way the batch operators key their pre-aggregation.  ``foreachBatch``
writes the partial to ``<state>/<name>/batch_id=<n>`` with overwrite, so a
batch replayed after a stop (same id, same files) replaces its own output
and is never counted twice; the checkpoint records which files each batch
took.  Late rows need no watermark: every row adds to the partials whenever
it arrives, and a conversion or click that arrives before the send or
delivery it refers to still matches, because the match happens when the
current result is read from the partials.  Counts of sends and deliveries are
never summed per message: nearly every message has a key of its own, so such a
sum would hold them all for nothing.  Deliveries are stored row by row, and once
they have met their clicks they are summed per address, so that an address with
a large share of the feed is a few rows when its customers are looked up.

``current_*`` functions read the partials at any time and finish the job
with the static tables (addresses, sales) exactly as the batch job does.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.functions.address import address_key
from reachwise.functions.periods import as_date
from reachwise.functions.rules import PROMOTIONAL, TRIGGER
from reachwise.operators import engagement as eng
from reachwise.operators.sales import active_customers
from reachwise.sources import SCHEMAS


def read_feed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A raw feed folder as a stream of its Parquet files, in arrival order."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _partial_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_partials(stream: DataFrame, state_dir: str, name: str, available_now: bool = True):
    """Start a stream that appends one partial aggregate per micro-batch.

    ``stream`` is the already-aggregated-per-batch frame's source; the
    aggregate itself is applied inside ``foreachBatch`` so that each batch is
    reduced on its own (no streaming state store is needed).
    """
    writer = stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer


def _claim(spark: SparkSession, state_dir: str, name: str, parameters: dict) -> None:
    """Ties a feed's state to the parameters its partials are filtered by; others are refused."""
    path = f"{state_dir}/parameters/{name}"
    wanted = json.dumps(parameters, sort_keys=True)
    try:
        stored = spark.read.text(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None:
        spark.createDataFrame([(wanted,)], "value string").coalesce(1).write.mode("append").text(path)
    elif stored["value"] != wanted:
        raise ValueError(f"{state_dir} holds {name} for {stored['value']}, not {wanted}: use another folder")


def _start(stream: DataFrame, reduce_batch, state_dir: str, name: str, available_now: bool = True, **parameters):
    """Starts the stream; ``parameters`` are what ``reduce_batch`` filters by."""
    if "as_of" in parameters:
        parameters["as_of"] = as_date(parameters["as_of"]).isoformat()
    _claim(stream.sparkSession, state_dir, name, parameters)
    path = f"{state_dir}/partials/{name}"
    target = _partial_writer(path)

    def each(batch: DataFrame, batch_id: int) -> None:
        target(reduce_batch(batch), batch_id)

    query = run_partials(stream, state_dir, name, available_now).foreachBatch(each).start()
    return query


def read_partials(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    path = f"{state_dir}/partials/{name}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:  # before the first batch there is no folder; any other fault is raised
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# SMS -------------------------------------------------------------------------------------

SMS_SENDS = "email string, message_id bigint, n_promo bigint, n_trigger bigint"
SMS_CONVERSIONS = "email string, message_id bigint, converted_at timestamp_ntz"


def sms_send_partials(brand: str, as_of):
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return eng.typed_sms_sends(batch, brand, as_of).where(F.col("email").isNotNull()).groupBy(
            "email", "message_id"
        ).agg(
            F.count_if(F.col("message_type") == PROMOTIONAL).alias("n_promo"),
            F.count_if(F.col("message_type") == TRIGGER).alias("n_trigger"),
        )

    return reduce_batch


def conversion_partials(brand: str, as_of):
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return eng.first_conversion(batch, brand, as_of)

    return reduce_batch


def current_first_conversion(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = read_partials(spark, state_dir, "sms_conversions", SMS_CONVERSIONS)
    return parts.groupBy("email", "message_id").agg(F.min("converted_at").alias("converted_at"))


def current_sms_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    sends = read_partials(spark, state_dir, "sms_sends", SMS_SENDS)
    conv = current_first_conversion(spark, state_dir).where(F.col("email").isNotNull()).select(
        "email", "message_id", F.lit(1).alias("converted")
    )
    j = sends.join(conv, ["email", "message_id"], "left")
    units = j.select(
        "email",
        F.inline(F.array(
            F.struct(F.lit(PROMOTIONAL).alias("message_type"), F.col("n_promo").alias("n")),
            F.struct(F.lit(TRIGGER).alias("message_type"), F.col("n_trigger").alias("n")),
        )),
        "converted",
    ).where(F.col("n") > 0)
    return units.select(
        address_key("email").alias("address"), F.lit("sms").alias("feed"), "message_type",
        F.col("n").alias("received"),
        F.when(F.col("converted").isNotNull(), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("clicked"),
    )


# Deliveries ------------------------------------------------------------------------------

DELIVERIES = "delivery_id bigint, email string, message_type string, n bigint"
CLICKS = "delivery_id bigint, click_rows bigint, clicked_rows bigint"


def delivery_partials(as_of):
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return eng.typed_deliveries(batch, as_of).where(F.col("email").isNotNull()).select(
            "delivery_id", "email", "message_type", F.lit(1).cast("bigint").alias("n")
        )

    return reduce_batch


def click_partials():
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return eng.click_weights(batch)

    return reduce_batch


def current_delivery_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    deliveries = read_partials(spark, state_dir, "deliveries", DELIVERIES)
    clicks = read_partials(spark, state_dir, "clicks", CLICKS).groupBy("delivery_id").agg(
        F.sum("click_rows").alias("click_rows"), F.sum("clicked_rows").alias("clicked_rows")
    )
    j = deliveries.join(clicks, "delivery_id", "left")
    return j.select(
        address_key("email").alias("address"), F.lit("delivery").alias("feed"), "message_type",
        (F.col("n") * F.coalesce(F.col("click_rows"), F.lit(1))).cast("bigint").alias("received"),
        (F.col("n") * F.coalesce(F.col("clicked_rows"), F.lit(0))).cast("bigint").alias("clicked"),
    )


# Conversation log ------------------------------------------------------------------------

CONVERSATION = "address string, message_type string, received bigint, clicked bigint"


def conversation_partials(as_of):
    def reduce_batch(batch: DataFrame) -> DataFrame:
        rows = eng.conversation_counts(batch, as_of)
        return rows.groupBy("address", "message_type").agg(
            F.sum("received").alias("received"), F.sum("clicked").alias("clicked")
        )

    return reduce_batch


def current_conversation_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = read_partials(spark, state_dir, "conversation", CONVERSATION)
    return parts.groupBy("address", "message_type").agg(
        F.sum("received").alias("received"), F.sum("clicked").alias("clicked")
    ).select("address", F.lit("conversation").alias("feed"), "message_type", "received", "clicked")


# Campaign sends --------------------------------------------------------------------------

CAMPAIGN = "email string, message_id bigint, sends bigint, clicked_sends bigint"


def campaign_partials(as_of):
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return eng.windowed_campaign_sends(batch, as_of).where(F.col("email").isNotNull()).groupBy(
            "email", "message_id"
        ).agg(F.count(F.lit(1)).alias("sends"), F.count("click_date").alias("clicked_sends"))

    return reduce_batch


def current_campaign_counts(spark: SparkSession, state_dir: str, campaign_activity: DataFrame, brand: str, as_of) -> DataFrame:
    sends = read_partials(spark, state_dir, "campaign", CAMPAIGN)
    j = sends.join(eng.promo_activity(campaign_activity, brand, as_of), "message_id")
    return j.select(
        address_key("email").alias("address"), F.lit("campaign").alias("feed"), F.lit(PROMOTIONAL).alias("message_type"),
        (F.col("sends") * F.col("activity_rows")).alias("received"),
        (F.col("clicked_sends") * F.col("activity_rows")).alias("clicked"),
    )


# Jobs ------------------------------------------------------------------------------------

def _finish(counts: DataFrame, src, brand: str, as_of, feed: str) -> DataFrame:
    active = active_customers(src.sales_lines, brand, as_of)
    canon = eng.resolve_counts(counts, src.customer_emails, eng.with_brand(active, brand))
    return eng.feed_table(canon, feed)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_sms_engagement(spark: SparkSession, sends_dir: str, conversions_dir: str, src, brand: str, as_of,
                          state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume both SMS streams, then return the current SMS engagement table."""
    _await([
        _start(read_feed_stream(spark, sends_dir, "sms_messages", files_per_batch), sms_send_partials(brand, as_of),
               state_dir, "sms_sends", brand=brand, as_of=as_of),
        _start(read_feed_stream(spark, conversions_dir, "sms_conversions", files_per_batch),
               conversion_partials(brand, as_of), state_dir, "sms_conversions", brand=brand, as_of=as_of),
    ])
    return _finish(current_sms_counts(spark, state_dir), src, brand, as_of, "sms")


def stream_first_conversion(spark: SparkSession, conversions_dir: str, brand: str, as_of, state_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Consume the conversion stream and return the earliest conversion per key."""
    _await([_start(read_feed_stream(spark, conversions_dir, "sms_conversions", files_per_batch),
                   conversion_partials(brand, as_of), state_dir, "sms_conversions", brand=brand, as_of=as_of)])
    return current_first_conversion(spark, state_dir)


def stream_delivery_engagement(spark: SparkSession, deliveries_dir: str, clicks_dir: str, src, brand: str, as_of,
                               state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume the delivery and click streams; return the delivery engagement table."""
    _await([
        _start(read_feed_stream(spark, deliveries_dir, "email_deliveries", files_per_batch), delivery_partials(as_of),
               state_dir, "deliveries", as_of=as_of),
        _start(read_feed_stream(spark, clicks_dir, "email_clicks", files_per_batch), click_partials(),
               state_dir, "clicks"),
    ])
    counts = current_delivery_counts(spark, state_dir).groupBy("address", "feed", "message_type").agg(
        F.sum("received").alias("received"), F.sum("clicked").alias("clicked")
    )
    return _finish(counts, src, brand, as_of, "delivery")


def stream_conversation_engagement(spark: SparkSession, log_dir: str, src, brand: str, as_of, state_dir: str,
                                   files_per_batch: int = 1) -> DataFrame:
    """Consume the conversation-log stream; return the conversation engagement table."""
    _await([_start(read_feed_stream(spark, log_dir, "conversation_log", files_per_batch),
                   conversation_partials(as_of), state_dir, "conversation", as_of=as_of)])
    return _finish(current_conversation_counts(spark, state_dir), src, brand, as_of, "conversation")


def stream_campaign_engagement(spark: SparkSession, sends_dir: str, src, brand: str, as_of, state_dir: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Consume the campaign-send stream; return the campaign engagement table."""
    _await([_start(read_feed_stream(spark, sends_dir, "campaign_sends", files_per_batch),
                   campaign_partials(as_of), state_dir, "campaign", as_of=as_of)])
    counts = current_campaign_counts(spark, state_dir, src.campaign_activity, brand, as_of)
    return _finish(counts, src, brand, as_of, "campaign")

