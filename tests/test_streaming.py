"""Streaming jobs over a small feed built here (names and figures are made up for the test).

The feed lands as one Parquet file per delivery day; the streams must end with the same table
as the batch operators, whatever the micro-batch size, and a restart from saved progress must
neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from casemetrics.operators import feed as feed_ops
from casemetrics.streaming import feed_stream
from tests.conftest import assert_same_rows, spark_rows

UTC = dt.timezone.utc


def make_feed() -> pd.DataFrame:
    rows = []
    start = dt.date(2021, 1, 1)
    counties = [(1, "Alpha", "North"), (2, "Beta", "North"), (3, "Gamma", "South"), (4, "Unassigned", "South")]
    for day in range(12):
        report_date = start + dt.timedelta(days=day)
        for uid, name, state in counties:
            loaded = dt.datetime.combine(report_date + dt.timedelta(days=1), dt.time(6, uid), UTC)
            confirmed = None if (uid == 4 and day == 3) else 10 * day + uid
            rows.append((uid, 1000 + uid, name, state, "Made-up Union", 1.0, 2.0, f"{name}, {state}", report_date, confirmed, day, loaded))
    extra = [
        # an exact repeat
        rows[5],
        # a revision two days later with other figures, one of them NULL
        (2, 1002, "Beta", "North", "Made-up Union", 1.0, 2.0, "Beta, North", start + dt.timedelta(days=4), 999, None,
         dt.datetime(2021, 1, 7, 9, 0, tzinfo=UTC)),
        # a row 20 days late (past a 14-day lateness limit) revising an early day
        (3, 1003, "Gamma", "South", "Made-up Union", 1.0, 2.0, "Gamma, South", start + dt.timedelta(days=1), 5, 1,
         dt.datetime(2021, 1, 22, 8, 0, tzinfo=UTC)),
        # a late row for an older date that must not replace a county's newest date
        (1, 1001, "Alpha", "North", "Made-up Union", 1.0, 2.0, "Alpha, North", start + dt.timedelta(days=2), 77, 7,
         dt.datetime(2021, 1, 25, 8, 0, tzinfo=UTC)),
    ]
    columns = ["uid", "fips", "admin2", "province_state", "country_region", "lat", "long_", "combined_key",
               "report_date", "confirmed", "deaths", "loaded_at"]
    pdf = pd.DataFrame(rows + extra, columns=columns)
    pdf["confirmed"] = pdf["confirmed"].astype("Int64")
    pdf["deaths"] = pdf["deaths"].astype("Int64")
    pdf["loaded_at"] = pd.to_datetime(pdf["loaded_at"], utc=True).astype("datetime64[us, UTC]")
    return pdf


def land(pdf: pd.DataFrame, folder: str, part: slice = slice(None)) -> None:
    """Write one Parquet file per delivery day into ``folder``."""
    days = sorted(pdf.loaded_at.dt.date.unique())[part]
    for day in days:
        chunk = pdf[pdf.loaded_at.dt.date == day]
        chunk.to_parquet(os.path.join(folder, f"delivery-{day}.parquet"), index=False)


@pytest.fixture(scope="module")
def feed_pdf():
    return make_feed()


def new_dirs():
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return landing, os.path.join(root, "table"), os.path.join(root, "checkpoint")


def batch_feed(spark, landing):
    return spark.read.parquet(landing)


@pytest.mark.parametrize("files_per_batch", [1, 3, 100])
def test_upsert_matches_batch_view_for_any_batch_size(spark, feed_pdf, files_per_batch):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    feed = batch_feed(spark, landing)
    got = feed_stream.upsert_county_days(spark, landing, feed.schema, table, checkpoint, files_per_batch)
    expected = feed_ops.current_view(feed).select(*feed.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
    assert got.count() == feed.select("uid", "report_date").distinct().count()


def test_upsert_resumes_after_a_stop_without_loss_or_repeats(spark, feed_pdf):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing, slice(0, 6))
    schema = batch_feed(spark, landing).schema
    feed_stream.upsert_county_days(spark, landing, schema, table, checkpoint, 2)
    land(feed_pdf, landing, slice(6, None))
    got = feed_stream.upsert_county_days(spark, landing, schema, table, checkpoint, 2)
    again = feed_stream.upsert_county_days(spark, landing, schema, table, checkpoint, 2)
    expected = feed_ops.current_view(batch_feed(spark, landing)).select(*schema.fieldNames())
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
    assert_same_rows(spark_rows(again), spark_rows(expected), got.columns)


def test_reapplying_a_delivery_changes_nothing(spark, feed_pdf, scratch):
    table = os.path.join(scratch, "table")
    feed = spark.createDataFrame(feed_pdf)
    first = spark_rows(feed_stream.merge_delivery(feed, table, 1))
    assert_same_rows(spark_rows(feed_stream.merge_delivery(feed, table, 1)), first)
    assert_same_rows(spark_rows(feed_stream.merge_delivery(feed.limit(10), table, 2)), first)


def test_deliveries_in_any_order_give_the_same_table(spark, feed_pdf, scratch):
    feed = spark.createDataFrame(feed_pdf)
    early, late = feed.where("loaded_at < '2021-01-08'"), feed.where("loaded_at >= '2021-01-08'")
    tables = []
    for name, parts in (("x", [early, late]), ("y", [late, early])):
        for number, part in enumerate(parts):
            table = feed_stream.merge_delivery(part, f"{scratch}/{name}", number)
        tables.append(spark_rows(table))
    assert_same_rows(*tables)
    assert_same_rows(tables[0], spark_rows(feed_ops.current_view(feed).select(*feed.columns)))


def test_deliveries_without_a_number_are_all_kept(spark, feed_pdf, scratch):
    feed = spark.createDataFrame(feed_pdf)
    whole = spark_rows(feed_ops.current_view(feed).select(*feed.columns))
    for part in (feed.where("uid <= 2"), feed.where("uid > 2"), feed.where("uid <= 2")):
        table = feed_stream.merge_delivery(part, f"{scratch}/table")
    assert_same_rows(spark_rows(table), whole)


@pytest.mark.parametrize("job", ["upsert_county_days", "stream_state_totals", "stream_county_latest"])
@pytest.mark.parametrize("step", ["none", "base", "switch"])
def test_folding_keeps_every_table(spark, feed_pdf, monkeypatch, job, step):
    """Tables are folded after every second micro-batch; a fold may break off before either of its steps."""
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    schema = batch_feed(spark, landing).schema
    run = getattr(feed_stream, job)
    whole = run(spark, landing, schema, f"{table}-whole", f"{checkpoint}-whole", max_files_per_trigger=100)
    fold, broken = feed_stream.fold, []

    def failing(session, path, row_schema, until, reduce):
        if step != "none" and until not in broken:
            broken.append(until)
            if step == "switch":  # the base is written, but not switched to
                part = reduce(feed_stream.stored_deliveries(session, path, row_schema))
                part.select(*row_schema.fieldNames()).limit(3).write.parquet(f"{path}/_base/until={until}")
            raise OSError("made-up failure")
        fold(session, path, row_schema, until, reduce)

    monkeypatch.setattr(feed_stream, "fold", failing)
    monkeypatch.setattr(feed_stream, "FOLD_EVERY", 2)
    for _ in range(20):
        try:
            got = run(spark, landing, schema, table, checkpoint, max_files_per_trigger=3)
            break
        except StreamingQueryException:
            continue
    assert os.path.isdir(f"{table}/_bases") and (step == "none" or broken)
    assert_same_rows(spark_rows(got), spark_rows(whole))


@pytest.mark.parametrize("job", ["upsert_county_days", "stream_state_totals", "stream_county_latest"])
def test_failed_writes_lose_nothing_after_a_restart(spark, feed_pdf, monkeypatch, job):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    schema = batch_feed(spark, landing).schema
    run = getattr(feed_stream, job)
    whole = run(spark, landing, schema, f"{table}-whole", f"{checkpoint}-whole", max_files_per_trigger=5)
    store, calls = feed_stream.store_delivery, []

    def failing(rows, path, delivery):
        calls.append(delivery)
        if calls.count(delivery) == 1:  # the first try stores a part of the rows, then breaks off
            store(rows.limit(1), path, delivery)
            raise OSError("made-up failure")
        store(rows, path, delivery)

    monkeypatch.setattr(feed_stream, "store_delivery", failing)
    for _ in range(20):
        try:
            got = run(spark, landing, schema, table, checkpoint, max_files_per_trigger=5)
            break
        except StreamingQueryException:
            continue
    assert len(set(calls)) >= 3 and len(calls) == 2 * len(set(calls))
    assert_same_rows(spark_rows(got), spark_rows(whole))


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_state_totals_stream_drops_late_rows(spark, feed_pdf, files_per_batch):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    feed = batch_feed(spark, landing)
    got = feed_stream.stream_state_totals(spark, landing, feed.schema, table, checkpoint, 14, files_per_batch)
    counted = feed_ops.with_lateness_limit(feed, 14)
    expected = feed_ops.state_daily_totals(feed_ops.current_view(counted)).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
    gamma_day = [r for r in got.collect() if r.province_state == "South" and r.report_date == dt.date(2021, 1, 2)]
    assert gamma_day[0].confirmed == (10 * 1 + 3) + (10 * 1 + 4)


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_county_latest_stream_keeps_the_newest_date(spark, feed_pdf, files_per_batch):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    feed = batch_feed(spark, landing)
    got = feed_stream.stream_county_latest(spark, landing, feed.schema, table, checkpoint, files_per_batch)
    expected = feed_ops.county_latest(feed).select(*feed.columns)
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
    alpha = [r for r in got.collect() if r.uid == 1][0]
    assert alpha.report_date == dt.date(2021, 1, 12)


def test_continuous_trigger_keeps_the_table_current(spark, feed_pdf):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing, slice(0, 5))
    schema = batch_feed(spark, landing).schema
    query = feed_stream.upsert_county_days(spark, landing, schema, table, checkpoint, 2, every="1 second")
    try:
        query.processAllAvailable()
        land(feed_pdf, landing, slice(5, None))
        query.processAllAvailable()
    finally:
        query.stop()
    got = feed_stream.county_days(spark, table, schema)
    expected = feed_ops.current_view(batch_feed(spark, landing)).select(*schema.fieldNames())
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)


def test_a_backlog_of_small_files_is_one_micro_batch(spark, feed_pdf):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    feed_stream.stream_county_latest(spark, landing, batch_feed(spark, landing).schema, table, checkpoint)
    assert [d for d in os.listdir(table) if d.startswith("delivery=")] == ["delivery=0"]


def test_folds_get_rarer_as_the_table_grows(spark, feed_pdf, monkeypatch):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing, slice(0, 9))
    monkeypatch.setattr(feed_stream, "FOLD_EVERY", 1)
    feed_stream.upsert_county_days(spark, landing, batch_feed(spark, landing).schema, table, checkpoint, 1)
    assert sorted(r.until for r in spark.read.parquet(f"{table}/_bases").collect()) == [0, 1, 3, 7]


def test_state_totals_are_written_once_after_a_backlog(spark, feed_pdf):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    schema = batch_feed(spark, landing).schema
    feed_stream.stream_state_totals(spark, landing, schema, table, checkpoint, max_files_per_trigger=3)
    assert spark.read.parquet(f"{table}/_totals").select("batch").distinct().count() == 1


def test_state_totals_stay_current_while_the_stream_runs(spark, feed_pdf):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing, slice(0, 5))
    schema = batch_feed(spark, landing).schema
    feed_stream.stream_state_totals(spark, landing, schema, table, checkpoint)
    query = feed_stream.stream_state_totals(spark, landing, schema, table, checkpoint, max_files_per_trigger=3, every="1 second")
    try:
        land(feed_pdf, landing, slice(5, None))
        query.processAllAvailable()
    finally:
        query.stop()
    got = feed_stream.state_totals(spark, table)
    counted = feed_ops.current_view(feed_ops.with_lateness_limit(batch_feed(spark, landing), 14))
    assert_same_rows(spark_rows(got), spark_rows(feed_ops.state_daily_totals(counted).select(*got.columns)))


@pytest.mark.parametrize("files_per_batch", [1, 4, None])
def test_sessions_are_stored_once_and_joined_across_batches(spark, feed_pdf, monkeypatch, files_per_batch):
    landing, table, checkpoint = new_dirs()
    land(feed_pdf, landing)
    monkeypatch.setattr(feed_stream, "FOLD_EVERY", 2)
    feed = batch_feed(spark, landing)
    got = feed_stream.stream_delivery_sessions(spark, landing, feed.schema, table, checkpoint, max_files_per_trigger=files_per_batch)
    expected = []
    for uid, rows in feed_pdf.groupby("uid"):
        rows = rows.sort_values("loaded_at")
        session = (rows.loaded_at.diff() > pd.Timedelta(hours=36)).cumsum()
        expected += [(uid, s.loaded_at.min().to_pydatetime(), s.loaded_at.max().to_pydatetime(), s.report_date.nunique())
                     for _, s in rows.groupby(session)]
    instants = got.selectExpr("uid", "unix_micros(first_loaded_at)", "unix_micros(last_loaded_at)", "report_days")
    micros = [(u, round(a.timestamp() * 1e6), round(b.timestamp() * 1e6), n) for u, a, b, n in expected]
    assert_same_rows(spark_rows(instants), micros)
    deliveries = [d for d in os.listdir(table) if d.startswith("delivery=")]
    stored = sum(spark.read.parquet(f"{table}/{d}").count() for d in deliveries)
    assert stored <= feed.select("uid", "loaded_at").distinct().count()
