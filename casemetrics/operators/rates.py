"""Per-row rates and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemetrics.functions import ratio


def with_ratio(
    df: DataFrame,
    name: str,
    numerator: str | Column,
    denominator: str | Column,
    scale: float = 100,
    dp: int = 2,
    half_even: bool = False,
) -> DataFrame:
    """Append ``name = round((numerator / denominator) * scale, dp)``, NULL on a zero denominator."""
    return df.withColumn(name, ratio(numerator, denominator, scale, dp, half_even))


def death_pct(df: DataFrame, deaths: str = "deaths", confirmed: str = "confirmed", name: str = "death_pct") -> DataFrame:
    """Deaths as a percentage of confirmed cases, two decimals."""
    return with_ratio(df, name, deaths, confirmed, 100, 2)


def recovery_pct(df: DataFrame, recovered: str = "recovered", confirmed: str = "confirmed", name: str = "recovery_pct") -> DataFrame:
    """Recovered as a percentage of confirmed cases, two decimals."""
    return with_ratio(df, name, recovered, confirmed, 100, 2)


def per_population(df: DataFrame, measure: str, name: str, per: int = 1000, dp: int = 2, population: str = "population") -> DataFrame:
    """``measure`` per ``per`` people (cases per 1,000, or deaths per 100 to four decimals)."""
    return with_ratio(df, name, measure, population, per, dp)


def fill_null_counts(df: DataFrame, columns: tuple[str, ...] = ("confirmed", "deaths", "recovered", "active")) -> DataFrame:
    """NULL becomes 0 in the given count columns only; every other column is left alone."""
    return df.fillna(0, subset=list(columns))


def filter_above(df: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """Rows whose every listed column is strictly above its threshold (a conjunction)."""
    cond = None
    for column, limit in thresholds.items():
        term = F.col(column) > F.lit(limit)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)
