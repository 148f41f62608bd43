"""Hand-computed cases for the feeds, profile, labels, audience and timeline."""

from reachwise.operators import audience as aud
from reachwise.operators import engagement as eng
from reachwise.operators import features as feat
from reachwise.operators import sales
from reachwise.operators import timeline as tl
from tests.helpers import day, money, tables, ts

AS_OF = "2024-06-30"


def profile_rows():
    c = 1
    return [
        (c, 1, 1, "A", day("2022-06-30"), "S", money("50.00"), "Store", money("0")),
        (c, 2, 1, "A", day("2024-01-10"), "S", money("100.00"), "Online", money("10.00")),
        (c, 2, 2, "A", day("2024-01-10"), "S", money("51.00"), "Store", money("0")),
        (c, 3, 1, "A", day("2024-05-16"), "R", money("-100.00"), "Online", money("10.00")),
        (c, 4, 1, "A", day("2024-06-01"), "O", money("999.00"), "Online", money("0")),
    ]


def test_profile_of_one_customer(spark):
    t = tables(spark, sales_lines=profile_rows())
    row = sales.customer_profile(t.sales_lines, "A", AS_OF).first().asDict()
    assert row["total_items"] == 3
    assert row["returned_items"] == 1 and abs(row["return_percentage"] - 1 / 3) < 1e-12
    assert row["online_items"] == 2 and abs(row["online_percentage"] - 2 / 3) < 1e-12
    assert row["discounted_items"] == 1
    assert row["avg_item_price"] == 76.0
    assert row["l12m_net_sales"] == money("51.00")
    assert row["recency"] == 1.5
    assert row["frequency"] == 2
    assert row["vintage_days"] == 731


def test_zero_net_sales_is_not_active_but_has_a_profile(spark):
    rows = [
        (2, 1, 1, "A", day("2024-03-01"), "S", money("100.00"), "Store", money("0")),
        (2, 2, 1, "A", day("2024-03-02"), "R", money("-100.00"), "Store", money("0")),
        (3, 3, 1, "A", day("2024-03-02"), "R", money("-10.00"), "Store", money("0")),
    ]
    t = tables(spark, sales_lines=rows)
    assert sales.active_customers(t.sales_lines, "A", AS_OF).count() == 0
    ids = [r[0] for r in sales.customer_profile(t.sales_lines, "A", AS_OF).select("customer_id").collect()]
    assert ids == [2]


def _resolved(t, feeds, active_ids=(10, 11)):
    active = t.sales_lines.sparkSession.createDataFrame([(i,) for i in active_ids], "customer_id bigint")
    return eng.engagement(t, "A", AS_OF, active, feeds=feeds)


def _counts(df):
    return {(r["feed"], r["customer_id"], r["message_type"]): (r["received"], r["clicked"]) for r in df.collect()}


def test_sms_conversions_count_once_and_match_the_raw_address(spark):
    t = tables(
        spark,
        customer_emails=[(10, "a@x.test"), (11, "b@x.test")],
        sms_messages=[
            ("a@x.test", 1, "Flash sale", "A", ts("2024-03-01 10:00:00")),
            ("B@x.test", 2, "Flash sale", "A", ts("2024-03-01 10:00:00")),
        ],
        sms_conversions=[
            ("a@x.test", 1, "A", ts("2024-03-02 10:00:00")),
            ("a@x.test", 1, "A", ts("2024-03-03 10:00:00")),
            ("a@x.test", 1, "A", ts("2024-02-01 10:00:00")),
            ("b@x.test", 2, "A", ts("2024-03-02 10:00:00")),
        ],
    )
    got = _counts(_resolved(t, ["sms"]))
    assert got[("sms", 10, "Promotional")] == (1, 1)
    assert got[("sms", 11, "Promotional")] == (1, 0)


def test_delivery_fan_out_counts_each_click(spark):
    t = tables(
        spark,
        customer_emails=[(10, " A@x.test ")],
        email_deliveries=[(1, "a@x.test", "New in", ts("2024-03-01 00:00:00")),
                          (2, "a@x.test", "New in", ts("2024-03-01 00:00:00"))],
        email_clicks=[(1, ts("2024-03-01 01:00:00")), (1, ts("2024-03-01 02:00:00")), (1, ts("2025-03-01 02:00:00"))],
    )
    assert _counts(_resolved(t, ["delivery"]))[("delivery", 10, "Promotional")] == (4, 3)


def test_undelivered_but_clicked_log_row(spark):
    t = tables(
        spark,
        customer_emails=[(10, "a@x.test")],
        conversation_log=[("a@x.test", "Welcome", "WEB", "Outbound", "EMAIL", ts("2024-03-01 00:00:00"), None,
                           ts("2024-03-02 00:00:00")),
                          ("a@x.test", "Welcome", "ccc", "outbound", "EMAIL", ts("2024-03-01 00:00:00"),
                           ts("2024-03-01 00:00:00"), None),
                          ("a@x.test", "Welcome", "CCC", "Outbound", "EMAIL", ts("2024-03-01 00:00:00"),
                           ts("2024-03-01 00:00:00"), None),
                          ("a@x.test", "Welcome", "WEB", "Outbound", "Email", ts("2024-03-01 00:00:00"),
                           ts("2024-03-01 00:00:00"), None)],
    )
    assert _counts(_resolved(t, ["conversation"]))[("conversation", 10, "Trigger")] == (1, 1)


def test_campaign_send_counts_once_per_activity_row(spark):
    t = tables(
        spark,
        customer_emails=[(10, "a@x.test"), (11, "a@x.test")],
        campaign_sends=[("a@x.test", 7, day("2024-03-01"), None)],
        campaign_activity=[(7, "A", "Promo", ts("2024-03-01 00:00:00")), (7, "A", "Promo", ts("2024-03-02 00:00:00")),
                           (7, "A", "promo", ts("2024-03-02 00:00:00"))],
    )
    got = _counts(_resolved(t, ["campaign"]))
    assert got[("campaign", 10, "Promotional")] == (2, 0)
    assert got[("campaign", 11, "Promotional")] == (2, 0)


def test_population_both_and_any(spark):
    rows = [("delivery", 1, "Promotional", 2, 1), ("sms", 2, "Promotional", 3, 1),
            ("delivery", 3, "Promotional", 10, 9), ("sms", 3, "Promotional", 100, 1)]
    canon = spark.createDataFrame(rows, "feed string, customer_id bigint, message_type string, received bigint, clicked bigint")
    both = feat.label_rows(feat.channel_counts(canon, "Promotional", "both")).collect()
    assert [(r["customer_id"], r["preferred_channel"], r["preferred_channel_encoded"]) for r in both] == [(3, "both", 3)]
    anyone = {r["customer_id"]: r["preferred_channel"] for r in
              feat.label_rows(feat.channel_counts(canon, "Promotional", "any")).collect()}
    assert anyone == {1: "email", 2: "sms", 3: "both"}


def test_suppression_flags(spark):
    flags = ["0" * 41 + "1" + "0" * 8, "01" + "0" * 48, None, "00Y", "0000 ", "t", "000"]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(flags)], "customer_id bigint, flags string")
    assert sorted(r[0] for r in aud.suppressed_customers(df).collect()) == [0, 3, 5]


def test_null_safe_exclusion(spark):
    rows = spark.createDataFrame([(1, "KW"), (None, "KW"), (None, "LX"), (2, "kw")], "customer_id bigint, brand string")
    keys = spark.createDataFrame([(None, "KW"), (2, "KW")], "customer_id bigint, brand string")
    kept = aud.exclude_by_keys(rows, keys, ["customer_id", "brand"]).collect()
    assert sorted((r[0] or 0, r[1]) for r in kept) == [(0, "LX"), (1, "KW"), (2, "kw")]


def test_timeline_floors_days_and_uses_iso_weeks(spark):
    df = spark.createDataFrame(
        [(1, 1, "A", ts("2021-01-01 23:00:00")), (2, 1, "A", ts("2021-01-02 01:00:00")),
         (3, 1, "A", ts("2021-01-02 01:00:00")), (4, 1, "A", None)],
        "order_id bigint, customer_id bigint, brand string, purchased_at timestamp_ntz",
    )
    rows = sorted(tl.purchase_timeline(df, "2021-01-03 00:30:00").collect(), key=lambda r: r["purchased_at"])
    assert [r["interarrival_days"] for r in rows] == [0, 0]
    assert [(r["year"], r["week"], r["weekday"]) for r in rows] == [(2021, 53, 4), (2021, 53, 5)]
    assert rows[0]["frequency"] == 2 and rows[0]["recency_days"] == 0 and rows[0]["active_days"] == 0


def test_timeline_gap_crosses_days(spark):
    df = spark.createDataFrame(
        [(1, 1, "A", ts("2021-01-01 10:00:00")), (2, 1, "A", ts("2021-01-05 09:00:00")),
         (3, 1, "A", ts("2021-01-05 11:00:00"))],
        "order_id bigint, customer_id bigint, brand string, purchased_at timestamp_ntz",
    )
    rows = sorted(tl.purchase_timeline(df, "2021-01-01 00:00:00").collect(), key=lambda r: r["purchased_at"])
    assert [r["interarrival_days"] for r in rows] == [0, 3, 0]
    assert rows[0]["recency_days"] == -5


def test_latest_purchase_breaks_ties_on_order_id(spark):
    df = spark.createDataFrame(
        [(5, 1, "A", ts("2024-06-01 10:00:00")), (9, 1, "A", ts("2024-06-01 10:00:00")), (7, 1, "A", None)],
        "order_id bigint, customer_id bigint, brand string, purchased_at timestamp_ntz",
    )
    row = tl.days_since_purchase(df, "2024-06-02 09:00:00").first()
    assert (row["order_id"], row["days_since_purchase"]) == (9, 0)


def test_order_clusters_by_mean(spark):
    df = spark.createDataFrame([(1, 7, 10.0), (2, 3, 30.0), (3, 5, 20.0), (4, None, 1.0), (5, 9, None)],
                               "customer_id bigint, cluster_id int, measure double")
    got = {r["customer_id"]: r["cluster_id"] for r in tl.order_clusters(df, ascending=True).collect()}
    assert got == {1: 0, 3: 1, 2: 2, 5: 3}
    down = {r["customer_id"]: r["cluster_id"] for r in tl.order_clusters(df, ascending=False).collect()}
    assert down == {2: 0, 3: 1, 1: 2, 5: 3}


def test_reporting_period(spark):
    df = spark.createDataFrame([(day("2024-03-15"),), (day("2024-02-29"),), (None,)], "txn_date date")
    got = {r[0].isoformat(): tuple(r[1:]) for r in tl.reporting_period(df).collect()}
    assert got == {"2024-03-15": ("Feb", "2024", "Feb", "2023"), "2024-02-29": ("Jan", "2024", "Jan", "2023")}


def test_suppression_audit_counts(spark):
    audience = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint")
    listed = spark.createDataFrame([(2,), (9,)], "customer_id bigint")
    row = aud.suppression_audit(audience, listed).first()
    assert tuple(row) == (3, 2, 2)
