"""Safe division, scaled and rounded ratios, and exact rounded means."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """True division that gives NULL, never an error, for a NULL or zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: float = 100,
    dp: int = 2,
    half_even: bool = False,
) -> Column:
    """``round((numerator / denominator) * scale, dp)``: divide first, then scale, then round.

    Rounding is half up (away from zero on a tie) unless ``half_even`` asks for banker's
    rounding. A NULL or zero denominator, or a NULL numerator, gives NULL.
    """
    scaled = safe_divide(numerator, denominator) * F.lit(float(scale))
    return F.bround(scaled, dp) if half_even else F.round(scaled, dp)


def exact_mean(values: Column | str, window: WindowSpec, dp: int = 2, input_dp: int = 2) -> Column:
    """Mean of decimal values over ``window``, rounded half up to ``dp`` places.

    The values (already rounded to ``input_dp`` places) are averaged as decimals, so a mean
    that lies exactly on a rounding tie is rounded up instead of wherever binary floating
    point happens to land. NULLs are skipped; a frame of NULLs gives NULL.
    """
    as_decimal = _col(values).cast(f"decimal(30,{input_dp})")
    return F.round(F.avg(as_decimal).over(window), dp).cast("double")
