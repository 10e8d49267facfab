"""Places that lie near each other, and counties whose cases surge together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.operators.components import components

EARTH_KM = 6371.0


def _cells(lat: str, long: str, km: float) -> list[Column]:
    """The cube with edges of ``km`` that a place on the sphere lies in."""
    north, east = F.radians(lat), F.radians(long)
    place = [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]
    return [F.floor(x * (EARTH_KM / km)) for x in place]


def near_pairs(places: DataFrame, key: str, km: float, within: str) -> DataFrame:
    """(a, b) for every two ``key`` values at most ``km`` apart that agree in ``within``.

    ``places`` has both columns, lat and long_ in degrees. A place is compared with those in its own and the
    neighbouring cubes of space only, which also holds at the poles and the date line.
    """
    x, y, z = _cells("lat", "long_", km)
    located = places.select(key, within, "lat", "long_", x.alias("x"), y.alias("y"), z.alias("z"))
    around = F.explode(F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip(step, "xyz")]) for step in _STEPS])).alias("step")
    moved = located.select(F.col(key).alias("b"), within, F.col("lat").alias("lat_b"), F.col("long_").alias("long_b"), "x", "y", "z", around)
    moved = moved.select("b", within, "lat_b", "long_b", *[(F.col(n) + F.col(f"step.{n}")).alias(n) for n in "xyz"])
    pairs = located.withColumnRenamed(key, "a").join(moved, [within, "x", "y", "z"]).where("a < b")
    half = F.pow(F.sin((F.radians("lat_b") - F.radians("lat")) / 2), 2) + F.cos(F.radians("lat")) * F.cos(F.radians("lat_b")) * F.pow(
        F.sin((F.radians("long_b") - F.radians("long_")) / 2), 2
    )
    return pairs.where(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))) <= km).select("a", "b")


_STEPS = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


def surging_counties(current: DataFrame, least: int = 10) -> DataFrame:
    """(week_end, uid, cases, previous_cases): counties whose cases have more than doubled within a week.

    Weeks end on Sundays. ``current`` has one row per uid and report_date.
    """
    by_day = Window.partitionBy("uid").orderBy(F.unix_date("report_date"))
    week, weeks = (F.max("confirmed").over(by_day.rangeBetween(-days, -days)) for days in (7, 14))
    weekly = current.select("uid", "report_date", (F.col("confirmed") - week).alias("cases"), (week - weeks).alias("previous_cases"))
    surging = (F.col("cases") >= least) & (F.col("previous_cases") >= 0) & (2 * F.col("previous_cases") < F.col("cases"))
    return weekly.where((F.dayofweek("report_date") == 1) & surging).select(F.col("report_date").alias("week_end"), "uid", "cases", "previous_cases")


def surge_clusters(current: DataFrame, km: float = 100.0) -> DataFrame:
    """Add to the surging counties of each week their ``cluster``, its smallest uid, and its number of ``counties``.

    Counties at most ``km`` apart are in one cluster, and so are those that others link. A county lies
    where its latest row with both coordinates puts it; 0, 0 is no place, and counties without one stand alone.
    """
    surging = surging_counties(current)
    place = F.max(F.when(F.col("lat").isNotNull() & F.col("long_").isNotNull(), F.struct("report_date", "lat", "long_"))).alias("place")
    places = current.groupBy("uid").agg(place).select("uid", "place.lat", "place.long_").where("lat != 0 or long_ != 0")
    nodes = surging.join(places, "uid").select(F.struct("week_end", "uid").alias("node"), "week_end", "lat", "long_")
    linked = components(near_pairs(nodes, "node", km, "week_end"))
    linked = linked.select("node.week_end", "node.uid", F.col("component.uid").alias("_cluster"))
    found = surging.join(linked, ["week_end", "uid"], "left").withColumn("cluster", F.coalesce("_cluster", "uid"))
    sizes = found.groupBy("week_end", "cluster").agg(F.count("*").alias("counties"))
    return found.join(sizes, ["week_end", "cluster"]).select("week_end", "uid", "cases", "previous_cases", "cluster", "counties")
