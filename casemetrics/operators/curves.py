"""Grouping of curves by their course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.workspace import cut_lineage

#: A curve may be nearer to another group's centre than to its own by this factor at most.
TOLERANCE = 0.99


def _distances(curve: str, centres: list[list[float]]) -> Column:
    """The Euclidean distances from ``curve`` to ``centres``, as an array."""

    def distance(centre: list[float]) -> Column:
        squares = F.zip_with(curve, F.array(*map(F.lit, centre)), lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))

    return F.array(*map(distance, centres))


def _nearest(distances: Column) -> Column:
    """The number of the smallest distance, from 1."""
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _farthest(curves: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The curve farthest from all ``centres``, or None where every curve is one of them."""
    away = F.array_min(_distances("curve", centres))
    return curves.select(away.alias("away"), "curve").where("away > 0").agg(F.max_by("curve", F.struct("away", "curve"))).first()[0]


def filled_up(curves: DataFrame, centres: list[list[float]], groups: int) -> list[list[float]]:
    """``centres`` and, up to ``groups``, the curves farthest from all others so far."""
    while len(centres) < groups and (curve := _farthest(curves, centres)):
        centres = [*centres, curve]
    return centres


def group_curves(curves: DataFrame, groups: int) -> DataFrame:
    """Add ``curve_group`` (from 1, largest first) and ``distance`` to ``curves``.

    ``curve`` is an array of numbers, equally long and without nulls in every row. There are as
    many groups as asked for, or as there are different curves, and none is empty. Each group's
    centre is the mean of its members; no other centre is nearer to a member than TOLERANCE times
    its distance. Only the centres pass through the driver.
    """
    curves = cut_lineage(curves)
    start = curves.agg(F.min("curve")).first()[0]
    centres = filled_up(curves, [start], groups) if start else []

    members = curves.withColumn("_group", F.lit(None).cast("int")).withColumn("distance", F.lit(None).cast("double"))
    misplaced = bool(centres)
    while misplaced:
        placed = curves.withColumn("_group", _nearest(_distances("curve", centres)))
        mean = F.array(*[F.avg(F.get("curve", F.lit(i))) for i in range(len(start))])
        means = [row["mean"] for row in placed.groupBy("_group").agg(mean.alias("mean")).orderBy("_group").collect()]
        if len(means) < len(centres):  # groups that lost all their members start anew, far from the others
            centres = filled_up(curves, means, len(centres))
            continue
        # Groups are numbered without gaps here, so the means stand in their order.
        centres = means
        away = placed.withColumn("_away", _distances("curve", centres)).withColumn("distance", F.get("_away", F.col("_group") - 1))
        misplaced = bool(away.where(F.array_min("_away") < TOLERANCE * F.col("distance")).limit(1).count())
        members = away.drop("_away")

    sizes = members.groupBy("_group").count().select("_group", F.row_number().over(Window.orderBy(F.desc("count"), "_group")).alias("curve_group"))
    return members.join(sizes, "_group", "left").select(*curves.columns, "curve_group", "distance")
