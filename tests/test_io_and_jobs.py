"""Sinks, CSV readers, report jobs and physical plan shapes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from casemetrics import cli
from casemetrics.plans import feed, jobs, linked, panel, population, storage
from casemetrics.sources import csv_files, parquet
from tests.conftest import assert_same_rows, data_root, duck, plan_text, spark_rows


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def test_parquet_sink_round_trip_and_replace(spark, scratch):
    target = os.path.join(scratch, "feed")
    source = spark.read.parquet(os.path.join(odd_dir(), "county_reports.parquet"))
    storage.parquet_sink(spark, odd_dir(), target)
    again = storage.parquet_sink(spark, odd_dir(), target)
    assert again.schema == source.schema
    assert_same_rows(spark_rows(again), spark_rows(source))


def test_partitioned_sink_one_folder_per_day_and_pruned_reads(spark, scratch):
    target = os.path.join(scratch, "panel")
    written = storage.parquet_sink_partitioned(spark, odd_dir(), target)
    source = spark.read.parquet(os.path.join(odd_dir(), "country_days.parquet"))
    assert written.columns == source.columns
    assert_same_rows(spark_rows(written), spark_rows(source))
    folders = [f for f in os.listdir(target) if f.startswith("report_date=")]
    assert len(folders) == source.select("report_date").distinct().count()
    day = dt.date(2020, 6, 1)
    one_day = parquet.read_partition(spark, target, "report_date", day, source)
    assert "PartitionFilters: [isnotnull(report_date" in plan_text(one_day)
    assert_same_rows(spark_rows(one_day), spark_rows(source.filter(F.col("report_date") == day)))


def test_refresh_replaces_only_the_days_it_holds(spark, scratch):
    target = os.path.join(scratch, "refresh")
    rows = [(dt.date(2021, 1, d), "x", v) for d, v in [(1, 1), (2, 2), (3, 3)]]
    base = spark.createDataFrame(rows, "report_date date, country string, confirmed long")
    stale = spark.createDataFrame([(dt.date(2021, 1, 3), "x", 0)], base.schema)
    parquet.write_partitioned(base.unionByName(stale), target, "report_date")
    untouched = sorted(os.listdir(os.path.join(target, "report_date=2021-01-01")))
    new = spark.createDataFrame([(dt.date(2021, 1, 3), "x", 3), (dt.date(2021, 1, 4), "x", 4)], base.schema)
    parquet.refresh_partitions(new, target, "report_date")
    out = parquet.read_dataset(spark, target, base)
    assert sorted(r.confirmed for r in out.collect()) == [1, 2, 3, 4]
    assert sorted(os.listdir(os.path.join(target, "report_date=2021-01-01"))) == untouched


def test_csv_file_readers(spark, scratch):
    path = os.path.join(scratch, "latest.csv")
    # A made-up export with a quoted name holding a comma, an empty cell and an infinity.
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('Country/Region,Confirmed,Deaths / 100 Recovered,1 week % increase\n')
        handle.write('"Korea, South",10,inf,1.5\n')
        handle.write("Chad,,2.5,0\n")
    untyped = csv_files.read_csv_untyped(spark, path)
    assert untyped.columns == ["country_region", "confirmed", "deaths_100_recovered", "1_week_pct_increase"]
    assert untyped.first().country_region == "Korea, South"
    schema = StructType(
        [
            StructField("country", StringType()),
            StructField("confirmed", LongType()),
            StructField("deaths_per_100_recovered", DoubleType()),
            StructField("week_pct", DoubleType()),
        ]
    )
    typed = csv_files.read_csv_typed(spark, path, schema)
    assert [r.confirmed for r in typed.collect()] == [10, None]
    assert typed.collect()[0].deaths_per_100_recovered is None
    with_inf = csv_files.read_csv_typed(spark, path, schema, positiveInf="inf")
    assert with_inf.collect()[0].deaths_per_100_recovered == float("inf")
    inferred = csv_files.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["confirmed"] == "int"


def test_snapshot_staging_job_matches_its_sql(spark, scratch):
    got = jobs.snapshot_staging_job(spark, odd_dir(), scratch)
    assert os.path.isdir(os.path.join(scratch, "country_wise_parquet"))
    rel = duck(odd_dir()).sql(jobs.STAGED_SNAPSHOT_SQL)
    assert got.columns == list(rel.columns)
    assert_same_rows(spark_rows(got), rel.fetchall(), got.columns)


def test_full_rankings_in_jobs_keep_every_row(spark, scratch):
    jobs.recovery_report_job(spark, odd_dir(), scratch)
    ranked = spark.read.parquet(os.path.join(scratch, "fastest_recovery_growth"))
    assert ranked.count() == spark.read.parquet(os.path.join(odd_dir(), "country_days.parquet")).count()


def test_layout_enrichment_job(spark, scratch):
    got = jobs.layout_enrichment_job(spark, odd_dir(), scratch)
    rel = duck(odd_dir()).sql(jobs.ENRICHED_PANEL_SQL)
    assert got.columns == list(rel.columns)
    assert_same_rows(spark_rows(got), rel.fetchall(), got.columns)
    layout = spark.read.parquet(os.path.join(scratch, "optimized_partitioned_data"))
    assert layout.count() == spark.read.parquet(os.path.join(odd_dir(), "country_days.parquet")).count()
    hot = spark.read.parquet(os.path.join(scratch, "threshold_rows"))
    assert hot.count() == panel.threshold_filter(spark, odd_dir()).count()
    counts = spark.read.parquet(os.path.join(scratch, "country_record_counts")).orderBy("position").collect()
    assert [r.record_count for r in counts] == sorted((r.record_count for r in counts), reverse=True)


def sf(folder: str = "sf0.01") -> str:
    return os.path.join(data_root(), folder)


def test_plan_shapes(spark):
    assert "BroadcastHashJoin" in plan_text(linked.broadcast_population_join(spark, sf()))
    assert "SortMergeJoin" in plan_text(linked.sort_merge_dimension_join(spark, sf()))
    assert "TakeOrderedAndProject" in plan_text(feed.top_states(spark, sf()))
    assert "WindowGroupLimit" in plan_text(panel.peak_recovery_day(spark, sf()))
    hot = plan_text(panel.threshold_filter(spark, sf()))
    assert "GreaterThan(confirmed,1000)" in hot and "GreaterThan(deaths,100)" in hot
    narrow = plan_text(panel.daily_death_pct(spark, sf()))
    assert "ReadSchema: struct<report_date:date,country:string,confirmed:bigint,deaths:bigint>" in narrow


def test_case_folding_runs_only_on_distinct_names(spark):
    text = plan_text(linked.normalized_population_join(spark, sf()))
    tree = text[: text.index("(1)", text.index("(1)") + 3)]
    python, scan = tree.index("ArrowEvalPython"), tree.rindex("Scan parquet")
    assert "HashAggregate" in tree[python:scan] and "BatchEvalPython" not in text


def test_a_loaded_csv_file_feeds_the_analyses(spark, scratch):
    """The file is made up for the test: odd cells, an unknown column, a name with a comma."""
    path = f"{scratch}/panel.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("Date,Country/Region,Confirmed,Deaths,Recovered,Active,New cases,New deaths,New recovered,WHO Region\n")
        out.write('2021-01-01,"Land, New ",200,3,,n/a,5,1,9,\n2021-01-02,É,9000000000,1,1,1,-4,0,,"R ""1"""\n')
    for _ in range(2):
        cli.main(["load", "country_days", path, f"{scratch}/tables"])
    rows = [tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/tables/country_days.parquet").orderBy("report_date").collect()]
    assert rows == [("Land, New ", 200, 3, None, None, 5, 1, None), ("É", 9_000_000_000, 1, 1, 1, -4, 0, 'R "1"')]
    assert panel.daily_death_pct(spark, f"{scratch}/tables").count() == 2
    with pytest.raises(ValueError, match="No. of countries"):
        cli.main(["load", "world_days", path, f"{scratch}/tables"])


def test_days_are_dealt_over_tasks_and_a_large_day_is_split(spark, scratch, monkeypatch):
    large, small = F.lit("2021-01-01"), F.concat(F.lit("2021-02-"), F.lpad((F.col("id") % 28).cast("string"), 2, "0"))
    rows = spark.range(5_600).select(F.when(F.col("id") < 2_800, large).otherwise(small).alias("day"), "id")
    days = parquet.spread_by(rows, "day", task_rows=1_000)
    tasks = days.withColumn("task", F.spark_partition_id()).groupBy("day").agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in tasks) == 5_600 and len(tasks) == 29
    assert {r.day: r.tasks for r in tasks if r.tasks > 1}.keys() == {"2021-01-01"}
    parquet.write_partitioned(rows, f"{scratch}/days", "day")
    assert len(os.listdir(f"{scratch}/days")) >= 29 and spark.read.parquet(f"{scratch}/days").count() == 5_600


def test_a_county_file_without_delivery_times_gives_the_drilldown(spark, scratch):
    """The file is made up for the test and has only the three columns that are needed."""
    with open(f"{scratch}/counties.csv", "w", encoding="utf-8") as out:
        out.write('Confirmed,Province_State,Deaths\n10,"North, Old",1\n5,"North, Old",\n7,South,0\n')
    loaded = jobs.county_file_drilldown_job(spark, f"{scratch}/counties.csv", f"{scratch}/out")
    assert "loaded_at" not in loaded.columns and loaded.where("uid is null and report_date is null").count() == 3
    totals = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/state_level_aggregation").collect()}
    assert totals == {("North, Old", 15, 1), ("South", 7, 0)}
    assert spark.read.parquet(f"{scratch}/out/state_skew_ratio").count() == 1


def test_validation_writes_clean_and_quarantined_rows_once(spark, scratch):
    statuses = feed.county_feed_validation(spark, odd_dir(), f"{scratch}/checked")
    written = spark.read.parquet(f"{scratch}/checked")
    assert written.count() == statuses.count() == spark.read.parquet(f"{odd_dir()}/county_reports.parquet").count()
    assert {(r.table, r.ok) for r in written.select("table", (F.col("status") == "valid").alias("ok")).distinct().collect()} == {
        ("clean", True), ("quarantine", False),
    }
