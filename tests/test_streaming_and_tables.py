"""Streams resumed after a stop, the profile upsert, stage-table replacement, file round trips."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reachwise.functions.periods import DEFAULT_AS_OF
from reachwise.operators import engagement as eng
from reachwise.operators.sales import active_customers, customer_profile
from reachwise.plans import incremental, models
from reachwise.plans.features import promotional_table
from reachwise.plans.incremental import upsert_customer_profile
from reachwise.sinks import files
from reachwise.sinks.stage import new_version, read_brand_slice, read_stage_table, replace_brand_slice
from reachwise.sinks.tables import reload_table
from reachwise.sources import SCHEMAS, Sources
from reachwise.sources.files import read_delimited
from reachwise.streaming import engagement as st
from reachwise.workspace import mark_finished, new_folder
from tests.conftest import rows_of
from tests.helpers import tables


def odd(spark):
    return Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def parts(df, n):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def same(a, b):
    cols = a.columns
    return rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_sms_stream_resumes_without_loss_or_double_count(spark, tmp_path):
    src = odd(spark)
    sends, convs = str(tmp_path / "sends"), str(tmp_path / "convs")
    state = str(tmp_path / "state")
    s_parts, c_parts = parts(src.sms_messages, 4), parts(src.sms_conversions, 4)
    for p in s_parts[:2]:
        p.write.mode("append").parquet(sends)
    for p in c_parts[3:]:
        p.write.mode("append").parquet(convs)
    st.stream_sms_engagement(spark, sends, convs, src, "KW", DEFAULT_AS_OF, state).count()
    for p in s_parts[2:]:
        p.write.mode("append").parquet(sends)
    for p in c_parts[:3]:
        p.write.mode("append").parquet(convs)
    got = st.stream_sms_engagement(spark, sends, convs, src, "KW", DEFAULT_AS_OF, state)
    st.stream_sms_engagement(spark, sends, convs, src, "KW", DEFAULT_AS_OF, state)
    again = st.stream_sms_engagement(spark, sends, convs, src, "KW", DEFAULT_AS_OF, state)
    active = active_customers(src.sales_lines, "KW", DEFAULT_AS_OF)
    want = eng.feed_table(eng.engagement(src, "KW", DEFAULT_AS_OF, active, feeds=["sms"]), "sms")
    assert same(want, got) and same(want, again)


def test_delivery_stream_sums_per_customer_only(spark, tmp_path):
    src = odd(spark)
    sent, clicks, state = (str(tmp_path / name) for name in ("sent", "clicks", "state"))
    for folder, table in ((sent, src.email_deliveries), (clicks, src.email_clicks)):
        for part in parts(table.unionByName(table), 3):  # repeated rows meet in different batches, too
            part.repartition(2).write.mode("append").parquet(folder)
    got = st.stream_delivery_engagement(spark, sent, clicks, src, "KW", DEFAULT_AS_OF, state, files_per_batch=2)
    twice = Sources(spark, src.folder)
    twice.email_deliveries, twice.email_clicks = (t.unionByName(t) for t in (src.email_deliveries, src.email_clicks))
    active = active_customers(src.sales_lines, "KW", DEFAULT_AS_OF)
    assert same(eng.feed_table(eng.engagement(twice, "KW", DEFAULT_AS_OF, active, feeds=["delivery"]), "delivery"), got)
    plan = st.current_delivery_counts(spark, state)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1  # the clicks of a delivery; deliveries themselves are not held


def test_deliveries_are_summed_by_address_not_by_message(spark, tmp_path):
    # Made-up addresses and messages: one address gets most of them; ids and addresses are missing or come twice.
    sent = dt.datetime(2025, 6, 1, 9)
    deliveries = [(i, "Busy@x.test ", "Flash sale", sent) for i in range(50)] + [
        (50, "a@x.test", "Flash sale", sent), (50, "a@x.test", "Flash sale", sent), (None, "a@x.test", "Flash sale", sent),
        (51, None, "Flash sale", sent), (52, "", "Flash sale", sent), (53, "a@x.test", None, sent), (54, "a@x.test", "Flash sale", None)]
    clicks = [(0, sent), (0, None), (50, sent), (50, sent), (None, sent), (99, sent)]
    src = tables(
        spark, email_deliveries=deliveries, email_clicks=clicks,
        customer_emails=[(1, "busy@x.test"), (2, "busy@x.test"), (3, "a@x.test"), (3, "a@x.test"), (4, None), (5, "")],
        sales_lines=[(i, i, 1, "KW", sent.date(), "S", Decimal("9.00"), "Online", Decimal("0.00")) for i in range(1, 6)],
    )
    folders = [str(tmp_path / name) for name in ("sent", "clicks")]
    for folder, table in zip(folders, (src.email_deliveries, src.email_clicks), strict=True):
        table.repartition(3).write.parquet(folder)
    got = st.stream_delivery_engagement(spark, *folders, src, "KW", DEFAULT_AS_OF, str(tmp_path / "state"))
    active = active_customers(src.sales_lines, "KW", DEFAULT_AS_OF)
    want = eng.feed_table(eng.engagement(src, "KW", DEFAULT_AS_OF, active, feeds=["delivery"]), "delivery")
    assert same(want, got) and {1, 2, 3} <= {row["customer_id"] for row in got.collect()}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [address" in plan
    plan = st.delivery_partials(DEFAULT_AS_OF)(src.email_deliveries)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [delivery_id" not in plan


def test_replayed_batch_overwrites_its_partial(spark, tmp_path):
    src = odd(spark)
    reduce_batch = st.conversion_partials("KW", DEFAULT_AS_OF)
    write = st._partial_writer(str(tmp_path / "partials" / "sms_conversions"))
    write(reduce_batch(src.sms_conversions), 0)
    write(reduce_batch(src.sms_conversions), 0)
    got = st.current_first_conversion(spark, str(tmp_path))
    want = eng.first_conversion(src.sms_conversions, "KW", DEFAULT_AS_OF)
    assert same(want, got)


def test_profile_upsert_reapplied_batch_counts_once(spark, tmp_path):
    src = odd(spark)
    batches = parts(src.sales_lines, 5)
    state = str(tmp_path / "upsert")
    upsert_customer_profile(spark, batches[:3], state, "KW", DEFAULT_AS_OF)
    got = upsert_customer_profile(spark, batches, state, "KW", DEFAULT_AS_OF, start=2)
    want = customer_profile(src.sales_lines, "KW", DEFAULT_AS_OF).select(
        "customer_id", "total_items", "l12m_net_sales", "frequency", "vintage_days")
    assert same(want, got)


def test_snapshot_of_a_repeated_date_is_replaced_without_building_it_again(spark, tmp_path, monkeypatch):
    folder, built = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), []

    def build(src, brand, day):
        built.append(day.isoformat())
        return promotional_table(src, brand, day)

    monkeypatch.setattr(incremental, "promotional_table", build)
    for brand in ("KW", "none"):  # the second has no customers: its snapshots are empty
        root = str(tmp_path / brand)
        built.clear()
        got = incremental.feature_snapshot_history(spark, folder, brand, ("2025-06-30", "2025-03-31", "2025-06-30"), root)
        assert built == ["2025-06-30", "2025-03-31"]
        assert [len(os.listdir(f"{root}/as_of={day}")) for day in built] == [2, 1]
        for day in built:
            want = promotional_table(odd(spark), brand, day)
            assert same(got.where(F.col("as_of") == day).drop("as_of"), want)
        assert (got.count() > 0) == (brand == "KW")


def test_empty_result_empties_only_its_brand(spark, tmp_path):
    root = str(tmp_path / "stage")
    df = spark.createDataFrame([(1, 5)], "customer_id bigint, n int")
    replace_brand_slice(df, root, "t", "KW")
    replace_brand_slice(df, root, "t", "LX")
    replace_brand_slice(df.limit(0), root, "t", "KW")
    counts = {r[0]: r[1] for r in read_stage_table(spark, root, "t").groupBy("brand").count().collect()}
    assert counts == {"LX": 1}


def test_replacing_a_slice_deletes_nothing(spark, tmp_path):
    import os

    from reachwise.sinks.stage import read_brand_slice

    root = str(tmp_path / "stage")
    first = replace_brand_slice(spark.createDataFrame([(1, 5), (2, 6)], "customer_id bigint, n int"), root, "t", "KW")
    replace_brand_slice(spark.createDataFrame([(3, 7)], "customer_id bigint, n int"), root, "t", "KW")
    assert [tuple(r) for r in read_brand_slice(spark, root, "t", "KW").collect()] == [(3, 7)]
    assert any(name.startswith("part-") for name in os.listdir(first))


def test_text_round_trip_keeps_blank_null_and_spaces(spark, tmp_path):
    # made-up addresses with edge-case whitespace and quoting
    rows = [(1, " a@x.test "), (2, ""), (3, None), (4, "\tb|c "), (5, 'q"z'), (6, "line\nbreak")]
    df = spark.createDataFrame(rows, SCHEMAS["customer_emails"])
    for sep, gz in ((",", False), ("|", True)):
        path = str(tmp_path / f"out{sep == '|'}")
        if gz:
            files.write_gzip_delimited(df, path)
        else:
            files.write_csv(df, path, header=False)
        back = read_delimited(spark, path, SCHEMAS["customer_emails"], sep=sep)
        assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
        assert read_delimited(spark, path, SCHEMAS["customer_emails"], sep=sep).where("customer_id = 2").first()[1] == ""


def test_reload_rejects_unparsable_lines(spark, tmp_path):
    lines = str(tmp_path / "lines.csv")
    with open(lines, "w") as fh:
        fh.write("1|a|2024-01-01\n2|b|not a date\n3||\n4|x\n5|y|2024-02-30\n")
    spark.createDataFrame([(9, "old", None)], "id bigint, name string, d date").write.format("parquet").option(
        "path", str(tmp_path / "t")).saveAsTable("reload_target_test")
    rejected = reload_table(spark, "reload_target_test", lines, sep="|")
    assert sorted(r[0] for r in rejected.collect()) == ["2|b|not a date", "4|x", "5|y|2024-02-30"]
    assert sorted(r[0] for r in spark.table("reload_target_test").collect()) == [1, 3]


def test_delimited_text_keeps_line_breaks_quotes_and_blanks(spark):
    # Made-up values that a delimited file has to quote or escape.
    rows = [(1, "a\nb"), (2, ""), (3, None), (4, 'say "x"|y'), (5, " pad \r\n end "), (6, "back\\slash")]
    df = spark.createDataFrame(rows, SCHEMAS["customer_emails"])
    for compression in ("none", "gzip"):
        path = new_folder(spark, "breaks")
        write_delimited = files.write_gzip_delimited if compression == "gzip" else files.write_csv
        write_delimited(df, path, header=False)
        back = read_delimited(spark, path, SCHEMAS["customer_emails"], sep="|" if compression == "gzip" else ",")
        assert sorted(map(tuple, back.collect())) == rows


def test_a_version_that_never_finished_is_passed_over(spark):
    root = new_folder(spark, "versions")
    full = spark.range(100).withColumnRenamed("id", "customer_id")
    replace_brand_slice(full, root, "t", "007")
    half = f"{root}/t/brand=007/version={new_version()}"
    full.limit(25).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert read_brand_slice(spark, root, "t", "007").count() == 100
    assert {row["brand"] for row in read_stage_table(spark, root, "t").collect()} == {"007"}
    mark_finished(spark, half)
    assert read_brand_slice(spark, root, "t", "007").count() == 25


def test_scoring_without_stored_models_fails(spark, sf001):
    with pytest.raises(FileNotFoundError, match="train the brand first"):
        models.score_customers(spark, sf001, models=new_folder(spark, "no-models"))


def test_stream_state_refuses_other_parameters(spark, tmp_path):
    src = odd(spark)
    convs, state = str(tmp_path / "convs"), str(tmp_path / "state")
    src.sms_conversions.write.parquet(convs)
    first = st.stream_first_conversion(spark, convs, "KW", DEFAULT_AS_OF, state).count()
    assert st.stream_first_conversion(spark, convs, "KW", "2025-06-30", state).count() == first
    with pytest.raises(ValueError, match="another folder"):
        st.stream_first_conversion(spark, convs, "LX", DEFAULT_AS_OF, state)


def test_one_delimited_part_is_read_by_several_tasks_unless_values_hold_line_breaks(spark, tmp_path):
    schema = "id bigint, name string"
    texts = {"plain": ["a", "", None, "b,c"], "broken": ["a", 'x\n"y', "", None]}
    for name, values in texts.items():
        rows = spark.createDataFrame([(i, values[i % 4]) for i in range(4000)], schema)
        files.write_single_csv(rows, str(tmp_path / name))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        try:
            back = read_delimited(spark, str(tmp_path / name), schema, sep=",")
            assert (back.rdd.getNumPartitions() > 1) == (name == "plain")
            assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
