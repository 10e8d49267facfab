"""Data-quality checks across the panel, the world series, the snapshot and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.functions import name_keys


def panel_quality(panel: DataFrame) -> DataFrame:
    """Per country: rows, repeated rows, date range, missing days, falling totals, NULL recovered.

    The panel is hash-partitioned by country once; counting identical rows into one row with a
    multiplicity, the ordered window and the per-country summary all run on that partitioning.
    """
    copies = panel.repartition("country").groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("country").orderBy("report_date", "confirmed")
    flagged = (
        copies.withColumn("_prev_confirmed", F.lag("confirmed").over(w))
        .withColumn("_prev_date", F.lag("report_date").over(w))
    )
    return flagged.groupBy("country").agg(
        F.sum("_copies").alias("row_count"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        (
            F.datediff(F.max("report_date"), F.min("report_date")) + 1
            - F.count(F.when(~F.col("_prev_date").eqNullSafe(F.col("report_date")), 1))
        ).cast("bigint").alias("missing_days"),
        F.count(F.when(F.col("confirmed") < F.col("_prev_confirmed"), 1)).alias("falling_days"),
        F.count(F.when(F.col("recovered").isNull(), 1)).alias("null_recovered_days"),
    )


def new_cases_mismatches(panel: DataFrame) -> DataFrame:
    """Rows whose reported new cases differ from the change in the running confirmed total.

    The implied value spans a missing day; a country's first row has none and is never reported.
    """
    rows = panel.select("report_date", "country", "confirmed", "new_cases").repartition("country").distinct()
    w = Window.partitionBy("country").orderBy("report_date")
    implied = rows.withColumn("implied_new_cases", F.col("confirmed") - F.lag("confirmed").over(w))
    return implied.filter(
        F.col("implied_new_cases").isNotNull() & ~F.col("new_cases").eqNullSafe(F.col("implied_new_cases"))
    ).select(
        "report_date",
        "country",
        "new_cases",
        "implied_new_cases",
        (F.col("new_cases") - F.col("implied_new_cases")).alias("difference"),
    )


def name_mismatches(panel_names: DataFrame, dim_names: DataFrame) -> DataFrame:
    """Names present on one side only (exact text), with the smallest near match on the other
    side: equal after trimming blanks and full Unicode case folding. Folding runs once per
    distinct name."""
    panel_keys = name_keys(panel_names)
    dim_keys = name_keys(dim_names)

    def one_side(mine: DataFrame, other: DataFrame, side: str) -> DataFrame:
        only = mine.join(other.select("country"), "country", "left_anti")
        candidates = other.select(F.col("country").alias("_near"), "_key")
        return (
            only.join(candidates, "_key", "left")
            .groupBy("country")
            .agg(F.min("_near").alias("near_match"))
            .select("country", F.lit(side).alias("side"), "near_match")
        )

    return one_side(panel_keys, dim_keys, "panel_only").unionByName(one_side(dim_keys, panel_keys, "dimension_only"))


def last_rows(panel: DataFrame, keys: list[str], values: list[str], date_col: str = "report_date") -> DataFrame:
    """Per key, its greatest date and the values of that date's row."""
    return panel.groupBy(*keys).agg(
        F.max(date_col).alias(date_col),
        F.max_by(F.struct(*values), date_col).alias("_last"),
    ).select(*keys, date_col, *[F.col(f"_last.{v}").alias(v) for v in values])
