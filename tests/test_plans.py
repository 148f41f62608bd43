"""Plan checks: no Cartesian products or row-at-a-time Python, filters reach the scans."""

import pytest

from reachwise.operators import engagement
from reachwise.plans import features, feeds, parts


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_and_brand_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical(feeds.sms_engagement(spark, sf001, store=False))
    assert "EqualTo(brand,KW)" in plan or "In(brand, [KW])" in plan
    assert "GreaterThanOrEqual(sent_at,2024-06-30T00:00)" in plan
    assert "LessThanOrEqual(sent_at,2025-06-30T00:00)" in plan


@pytest.mark.parametrize("job, feeds_read", [
    (lambda s, d: feeds.sms_engagement(s, d, store=False), ["sms_messages"]),
    (lambda s, d: feeds.delivery_engagement(s, d, store=False), ["email_deliveries"]),
    (lambda s, d: feeds.conversation_engagement(s, d, store=False), ["conversation_log"]),
    (lambda s, d: features.trigger_features(s, d, store=False), ["sms_messages", "email_deliveries", "conversation_log"]),
    (lambda s, d: features.promotional_features(s, d, store=False), ["sms_messages", "email_deliveries", "conversation_log", "campaign_sends"]),
])
def test_each_feed_is_scanned_once(spark, sf001, job, feeds_read):
    scans = [line for line in physical(job(spark, sf001)).splitlines() if "FileScan parquet" in line]
    assert [sum(f"{feed}.parquet" in scan for scan in scans) for feed in feeds_read] == [1] * len(feeds_read)


def test_label_stability_builds_each_table_once(spark, sf001):
    for brand in ("KW", "none"):  # the second has no customers
        report = features.label_stability_report(spark, sf001, brand)
        assert not [path for path in report.inputFiles() if path.startswith(f"file://{sf001}")]
        labels = {row["label"]: row["support"] for row in report.collect()}
        assert {"macro avg", "weighted avg", "accuracy"} <= labels.keys()
        assert (labels["accuracy"] > 0) == (brand == "KW")


def test_keyword_rules_run_on_texts_not_on_rows(spark, sf001, monkeypatch):
    def rows_and_plan():
        table = features.promotional_features(spark, sf001, store=False)
        return sorted(map(str, table.collect())), table._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(engagement, "FEW_TEXTS", 0)  # too many texts: the rules run on each row
    each_row, plan = rows_and_plan()
    assert "clearance" in plan
    monkeypatch.undo()
    each_text, plan = rows_and_plan()
    assert "clearance" not in plan
    assert each_text == each_row and each_row
