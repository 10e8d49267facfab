"""Statistical operators: iterative spike detection, wave peaks, growth fits and forecasts.

All of them are declarative Spark plans. Least-squares fits use Spark's regression
aggregates (``regr_slope``, ``regr_intercept``), which combine partial sums before the
shuffle; neighbourhood tests use range frames over day numbers; the only loop, in
``iterative_spikes``, stores its state in the shared checkpoint folder after every round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.operators.windows import rolling_mean
from casemetrics.workspace import cut_lineage

#: In back-tests over held-out weeks of the panel this beat both a flat last-week forecast and a
#: log-linear trend.
DAMPING = 0.6


def iterative_spikes(series: DataFrame, value: str, threshold: float = 2.0, dp: int = 2) -> DataFrame:
    """Spikes found round by round: score the unmarked rows against their own mean and sample
    deviation, mark those above ``threshold``, and repeat until a round marks nothing (or the
    deviation is NULL or 0). Returns the marked rows with ``spike_round`` and their ``z_score``."""
    state = series.withColumn("spike_round", F.lit(None).cast("int")).withColumn("z_score", F.lit(None).cast("double"))
    state = cut_lineage(state)
    round_no = 0
    while True:
        round_no += 1
        unmarked = state.filter(F.col("spike_round").isNull())
        mean = unmarked.select(F.avg(value)).scalar()
        sd = unmarked.select(F.stddev_samp(value)).scalar()
        z = F.round(F.try_divide(F.col(value) - mean, sd), dp)
        hit = F.col("spike_round").isNull() & (z > F.lit(threshold))
        state = cut_lineage(
            state.withColumn("z_score", F.when(hit, z).otherwise(F.col("z_score"))).withColumn(
                "spike_round", F.when(hit, F.lit(round_no)).otherwise(F.col("spike_round"))
            )
        )
        if state.filter(F.col("spike_round") == round_no).isEmpty():
            break
    return state.filter(F.col("spike_round").isNotNull())


def wave_peaks(rows: DataFrame, entity: str, date_col: str, value: str, radius_days: int = 14, smooth_rows: int = 7) -> DataFrame:
    """Rows whose trailing ``smooth_rows``-row mean (two decimals) is above 0 and strictly above
    the smoothed value of every other row of the entity within ``radius_days`` days either side.
    Expects one row per entity and date."""
    smoothed = rolling_mean(rows, value, "smoothed", [entity], [F.col(date_col)], smooth_rows, 2)
    day = F.unix_date(F.col(date_col))
    near = Window.partitionBy(entity).orderBy(day)
    before = F.max("smoothed").over(near.rangeBetween(-radius_days, -1))
    after = F.max("smoothed").over(near.rangeBetween(1, radius_days))
    marked = smoothed.withColumn("_before", before).withColumn("_after", after)
    return marked.filter(
        (F.col("smoothed") > 0)
        & (F.col("_before").isNull() | (F.col("smoothed") > F.col("_before")))
        & (F.col("_after").isNull() | (F.col("smoothed") > F.col("_after")))
    ).select(entity, date_col, "smoothed")


def log_linear_fit(rows: DataFrame, entity: str, date_col: str, value: str, span_days: int = 14) -> DataFrame:
    """Per entity: ``ln(value) = a + b * t`` fitted by least squares over its last ``span_days``
    days with a positive value, ``t`` = days from the entity's latest date (``as_of``).

    Returns entity, as_of, points, intercept and slope (NULL with fewer than two points).
    Expects one row per entity and date.
    """
    with_as_of = rows.withColumn("_as_of", F.max(date_col).over(Window.partitionBy(entity)))
    inside = (F.col(date_col) >= F.date_sub(F.col("_as_of"), span_days - 1)) & (F.col(value) > 0)
    t = F.when(inside, F.datediff(F.col(date_col), F.col("_as_of")).cast("double"))
    y = F.when(inside, F.log(F.col(value).cast("double")))
    fitted = with_as_of.groupBy(entity).agg(
        F.max(date_col).alias("as_of"),
        F.count(t).alias("points"),
        F.regr_intercept(y, t).alias("intercept"),
        F.regr_slope(y, t).alias("slope"),
    )
    enough = F.col("points") >= 2
    return fitted.withColumn("intercept", F.when(enough, F.col("intercept"))).withColumn(
        "slope", F.when(enough, F.col("slope"))
    )


def growth_fit(rows: DataFrame, entity: str = "country", date_col: str = "report_date", value: str = "confirmed", span_days: int = 14) -> DataFrame:
    """Exponential growth rate per day and doubling time from a log-linear fit."""
    fitted = log_linear_fit(rows, entity, date_col, value, span_days)
    return fitted.select(
        entity,
        "as_of",
        "points",
        F.col("slope").alias("growth_rate"),
        F.when(F.col("slope") > 0, F.lit(math.log(2.0)) / F.col("slope")).alias("doubling_days"),
    )


def _weekly_levels(rows: DataFrame, entity: str, date_col: str, value: str) -> DataFrame:
    """Add the mean of the last seven rows (``_level``) and of the seven before them (``_prev_level``)."""
    ordered = Window.partitionBy(entity).orderBy(date_col)
    level = F.avg(value).over(ordered.rowsBetween(-6, Window.currentRow))
    return rows.withColumn("_level", level).withColumn("_prev_level", F.lag("_level", 7).over(ordered))


def _damped_forecast(level: Column, previous: Column, day: Column, damping: float) -> Column:
    """The forecast ``day`` days after a week with mean ``level`` that followed one with ``previous``.

    The daily growth factor is the seventh root of the change in level. The trend is damped: each further
    day takes only ``damping`` times the exponent of the day before, so a short burst is not
    compounded into an explosion. Without an earlier positive level the forecast is flat, and it is never below 0.
    """
    trending = (previous > 0) & (level > 0)
    growth = F.when(trending, F.pow(level / previous, F.lit(1.0 / 7))).otherwise(F.lit(1.0))
    days_of_growth = damping * (1 - F.pow(F.lit(damping), day)) / (1 - damping)
    return F.greatest(level, F.lit(0.0)) * F.pow(growth, days_of_growth)


def forecast_new_cases(
    rows: DataFrame,
    entity: str = "country",
    date_col: str = "report_date",
    value: str = "new_cases",
    horizon: int = 7,
    damping: float = DAMPING,
) -> DataFrame:
    """Forecast daily ``value`` for the ``horizon`` days after each entity's latest date, from the levels
    of its last two weeks (``method`` is ``'flat'`` where they show no trend). Expects one row per entity
    and date."""
    last = _weekly_levels(rows, entity, date_col, value).groupBy(entity).agg(
        F.max(date_col).alias("as_of"),
        F.max_by(F.struct("_level", "_prev_level"), date_col).alias("_last"),
    )
    level, previous = F.col("_last._level"), F.col("_last._prev_level")
    steps = last.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        entity,
        "as_of",
        F.date_add(F.col("as_of"), F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        _damped_forecast(level, previous, F.col("horizon"), damping).alias("forecast_new_cases"),
        F.when((previous > 0) & (level > 0), F.lit("trend")).otherwise(F.lit("flat")).alias("method"),
    )


def backtest_forecasts(
    rows: DataFrame, entity: str = "country", date_col: str = "report_date", value: str = "new_cases", damping: float = DAMPING
) -> DataFrame:
    """What the weekly forecast would have been in past weeks, beside what came and the week before.

    Origins are 7, 14, 21 ... days before an entity's latest date, where none of the 28 days up to the origin
    and of the seven after it is missing. A forecast uses nothing after its origin. Expects one row
    per entity and date.
    """
    by_day = Window.partitionBy(entity).orderBy(F.unix_date(date_col))
    after, before = by_day.rangeBetween(1, 7), by_day.rangeBetween(-6, 0)
    whole = (F.count("*").over(by_day.rangeBetween(-27, 0)) == 28) & (F.count("*").over(after) == 7)
    to_last = F.datediff(F.max(date_col).over(Window.partitionBy(entity)), date_col)
    forecast = sum((_damped_forecast(F.col("_level"), F.col("_prev_level"), F.lit(day), damping) for day in range(1, 8)), F.lit(0.0))
    return _weekly_levels(rows, entity, date_col, value).select(
        entity,
        F.col(date_col).alias("origin"),
        F.sum(value).over(after).alias("actual_7d"),
        F.sum(value).over(before).alias("naive_7d"),
        forecast.alias("forecast_7d"),
        (whole & (to_last % 7 == 0) & (to_last > 0)).alias("_origin"),
    ).where("_origin").drop("_origin")
