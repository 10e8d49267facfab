"""Report jobs: each writes a family of Parquet datasets under one output folder and returns
its main dataset as written.

Every job takes ``output_dir``; when it is omitted a new run folder is taken inside the shared
directory named by ``spark.checkpoint.dir``. Each dataset is replaced on every run. Jobs that
derive several outputs from one input scan or one intermediate result keep it with
``persist(MEMORY_AND_DISK)`` for the duration of the job and release it afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.operators import aggregates, joins, rates, ranking
from casemetrics.plans import countries, lines, linked, outbreaks, panel, population, snapshot, world
from casemetrics.sources import case_files, export_lines, parquet, tables
from casemetrics.workspace import run_dir


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return (output_dir or run_dir(spark, job)).rstrip("/")


def snapshot_staging_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage the weekly CSV exports as typed, null-filled Parquet partitioned by export date,
    and return the staged copy as read back."""
    out = _out(spark, output_dir, "snapshot_staging_job")
    typed = export_lines.typed_csv_lines(tables.report_lines(spark, data_dir))
    filled = rates.fill_null_counts(typed)
    staged = filled.select(export_lines.export_date().alias("export_date"), *export_lines.EXPORT_COLUMNS)
    parquet.write_partitioned(staged, f"{out}/country_wise_parquet", "export_date")
    return parquet.read_dataset(spark, f"{out}/country_wise_parquet", staged)


def death_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-day and global death percentages, continent percentages and the per-capita ranking."""
    out = _out(spark, output_dir, "death_report_job")
    parquet.write_dataset(panel.daily_death_pct(spark, data_dir), f"{out}/daily_death_percentage")
    parquet.write_dataset(panel.global_death_pct(spark, data_dir), f"{out}/global_death_percentage")
    parquet.write_dataset(population.top_deaths_per_capita(spark, data_dir, k=None), f"{out}/top10_deaths_per_capita")
    return parquet.write_and_read(linked.continent_death_pct(spark, data_dir), f"{out}/continent_death_percentage")


def infection_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cases and active cases per 1,000 people, the country ranking and the region ranking."""
    out = _out(spark, output_dir, "infection_report_job")
    parquet.write_dataset(population.confirmed_per_1000(spark, data_dir), f"{out}/confirmed_per_1000")
    parquet.write_dataset(population.active_per_1000(spark, data_dir), f"{out}/active_per_1000")
    parquet.write_dataset(population.top_infection_rate(spark, data_dir, k=None), f"{out}/top10_infection_rate")
    return parquet.write_and_read(population.region_infection_ranking(spark, data_dir), f"{out}/who_region_ranking")


def recovery_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recovery percentages, trailing means, the growth ranking and each country's peak day.

    The windowed frame (one shuffle by country, one sort) is computed once and shared.
    """
    out = _out(spark, output_dir, "recovery_report_job")
    frame = panel.recovery_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parquet.write_dataset(
            frame.select("report_date", "country", "confirmed", "recovered", "recovery_pct"), f"{out}/recovery_percentage"
        )
        parquet.write_dataset(
            frame.select("report_date", "country", "recovery_pct", "rolling_recovery_avg"), f"{out}/rolling_recovery_average"
        )
        order = [F.col("recovery_growth").desc_nulls_last(), F.col("country").asc(), F.col("report_date").asc()]
        ranked = ranking.number_rows_distributed(frame.select("report_date", "country", "recovery_growth"), order)
        parquet.write_dataset(ranked, f"{out}/fastest_recovery_growth")
        peak = ranking.peak_per_group(
            frame.select("country", "report_date", "confirmed", "recovered", "recovery_pct"),
            ["country"],
            [F.col("recovered").desc_nulls_last(), F.col("report_date").asc()],
        )
        return parquet.write_and_read(peak, f"{out}/peak_recovery_day")
    finally:
        frame.unpersist()


def global_trend_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean daily new cases, spike days, the peak death date and month-over-month death growth."""
    out = _out(spark, output_dir, "global_trend_job")
    parquet.write_dataset(world.avg_new_cases(spark, data_dir), f"{out}/global_avg_new_cases")
    parquet.write_dataset(world.spike_days(spark, data_dir), f"{out}/spike_days")
    parquet.write_dataset(world.peak_death_date(spark, data_dir), f"{out}/peak_global_death")
    return parquet.write_and_read(world.monthly_death_growth(spark, data_dir), f"{out}/monthly_death_growth")


def state_drilldown_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """State totals, the state ranking, rows per state and the skew ratio.

    The feed is scanned once: sums and row counts per state come from one aggregation, and
    the small per-state result feeds every output.
    """
    out = _out(spark, output_dir, "state_drilldown_job")
    rows = tables.county_reports(spark, data_dir, ["province_state", "confirmed", "deaths"])
    per_state = rows.groupBy("province_state").agg(
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_deaths"),
        F.count(F.lit(1)).alias("record_count"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = per_state.select("province_state", "total_confirmed", "total_deaths")
        written = parquet.write_and_read(totals, f"{out}/state_level_aggregation")
        ranked = ranking.number_rows(
            totals, [F.col("total_confirmed").desc_nulls_last(), F.col("province_state").asc_nulls_last()]
        )
        parquet.write_dataset(ranked, f"{out}/top10_affected_states")
        counts = per_state.select("province_state", "record_count")
        frequency = ranking.number_rows(counts, [F.col("record_count").desc(), F.col("province_state").asc_nulls_last()])
        parquet.write_dataset(frequency, f"{out}/state_data_skew")
        parquet.write_dataset(aggregates.skew_ratio(counts), f"{out}/state_skew_ratio")
        return written
    finally:
        per_state.unpersist()


def county_file_drilldown_job(spark: SparkSession, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """Load a published county file and write the state drill-down made from it; returns the loaded rows.

    Such files have no delivery times. Only the state, confirmed and deaths columns are required.
    """
    out = _out(spark, output_dir, "county_file_drilldown_job")
    loaded = case_files.load_case_file(spark, csv_path, "county_reports", f"{out}/tables")
    state_drilldown_job(spark, f"{out}/tables", out)
    return loaded.drop("loaded_at")


def text_death_pct_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Death percentage per country from the raw export lines parsed as plain text."""
    out = _out(spark, output_dir, "text_death_pct_job")
    return parquet.write_and_read(lines.text_death_pct(spark, data_dir), f"{out}/rdd_death_percentage")


def sql_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """SQL reports over views of the snapshot and the world series."""
    out = _out(spark, output_dir, "sql_report_job")
    snapshot.register_views(spark, data_dir, ("country_snapshot", "world_days"))
    parquet.write_dataset(spark.sql(snapshot.TOP_CONFIRMED_SPARK_SQL), f"{out}/sql_top10_infection")
    parquet.write_dataset(spark.sql(snapshot.ROLLING_NEW_CASES_SPARK_SQL), f"{out}/sql_rolling_avg")
    return parquet.write_and_read(snapshot.sql_death_pct_ranking(spark, data_dir), f"{out}/sql_death_percentage")


def layout_enrichment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_confirmed: int = 1000, min_deaths: int = 100
) -> DataFrame:
    """Read the panel once; write it partitioned by day; report rows per country and threshold
    rows; write the panel enriched with population (broadcast after a size check)."""
    out = _out(spark, output_dir, "layout_enrichment_job")
    panel_rows = tables.country_days(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parquet.write_partitioned(panel_rows, f"{out}/optimized_partitioned_data", "report_date")
        counts = aggregates.key_frequency(panel_rows, "country")
        ranked = ranking.number_rows(counts, [F.col("record_count").desc(), F.col("country").asc()])
        parquet.write_dataset(ranked, f"{out}/country_record_counts")
        hot = rates.filter_above(panel_rows, {"confirmed": min_confirmed, "deaths": min_deaths})
        parquet.write_dataset(hot, f"{out}/threshold_rows")
        lookup = joins.population_lookup(tables.territory_stats(spark, data_dir, ["country", "population"]))
        enriched = joins.join_dimension(panel_rows, lookup, ["country"])
        return parquet.write_and_read(enriched.select(*panel_rows.columns, "population"), f"{out}/broadcast_join_output")
    finally:
        panel_rows.unpersist()


def country_dimension_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the country dimension, one row per panel country."""
    out = _out(spark, output_dir, "country_dimension_job")
    return parquet.write_and_read(countries.country_dimension(spark, data_dir), f"{out}/country_dimension")


def country_indicators_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the daily indicators per country, without missing days."""
    out = _out(spark, output_dir, "country_indicators_job")
    return parquet.write_and_read(countries.country_indicators(spark, data_dir), f"{out}/country_indicators")


def country_history_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one clean history per country: no missing days, and running totals that never fall."""
    out = _out(spark, output_dir, "country_history_job")
    return parquet.write_and_read(outbreaks.country_history(spark, data_dir), f"{out}/country_history")


def forecast_backtest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write how far past weekly forecasts were off, next to repeating the last week."""
    out = _out(spark, output_dir, "forecast_backtest_job")
    return parquet.write_and_read(outbreaks.forecast_backtest(spark, data_dir), f"{out}/forecast_backtest")


STAGED_SNAPSHOT_SQL = f"""
SELECT CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS export_date, country,
       COALESCE(confirmed, 0) AS confirmed, COALESCE(deaths, 0) AS deaths, COALESCE(recovered, 0) AS recovered,
       COALESCE(active, 0) AS active, new_cases, new_deaths, new_recovered, confirmed_last_week, who_region
FROM ({lines.CSV_SCAN_TYPED_SQL})
"""

ENRICHED_PANEL_SQL = """
SELECT p.*, s.population FROM country_days p JOIN territory_stats s ON p.country = s.country
"""
