"""How the service ran, from recorded arrivals: running times, connections between lines and regularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramclock.functions.time import local_hour
from tramclock.operators.arrivals import with_next_arrival
from tramclock.operators.waits import MAX_WAIT_EXCLUSIVE

EARTH_RADIUS_KM = 6371


def legs(reached: DataFrame) -> DataFrame:
    """Rides from one stop of a trip to its next: route, both stops, the departure's arrival time and the seconds in between."""
    visits = reached.where("stop_id != ''")
    start = visits.select("trip_id", "start_date", "route_id", (F.col("stop_sequence") + 1).alias("next"), F.col("stop_id").alias("from_stop"), "arrival_ts").alias("a")
    end = visits.alias("b")
    same = F.expr("a.trip_id = b.trip_id AND a.start_date <=> b.start_date AND a.route_id = b.route_id AND a.next = b.stop_sequence")
    ridden = start.join(end, same).select(
        "a.route_id", "a.from_stop", F.col("b.stop_id").alias("to_stop"), "a.arrival_ts", (F.col("b.arrival_ts") - F.col("a.arrival_ts")).alias("seconds")
    )
    return ridden.where((F.col("seconds") > 0) & (F.col("seconds") < MAX_WAIT_EXCLUSIVE))


def great_circle_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance on a sphere between two points in degrees, by the haversine formula."""
    half = F.pow(F.sin(F.radians(y2 - y1) / 2), 2) + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * F.pow(F.sin(F.radians(x2 - x1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(half))


def running_times(reached: DataFrame, points: DataFrame) -> DataFrame:
    """Mean time and speed between neighbouring stops, per route and local hour. ``points``: stops as (id, x, y).

    Rides are averaged before stops get their places, so the joins with ``points`` see one row per result.
    """
    times = legs(reached).groupBy("route_id", "from_stop", "to_stop", local_hour(F.col("arrival_ts")).alias("hour")).agg(
        F.count("*").alias("n"), F.avg("seconds").alias("seconds")
    )
    start, end = (points.select(F.col("id").alias(stop), F.struct("x", "y").alias(place)) for stop, place in (("from_stop", "a"), ("to_stop", "b")))
    km = great_circle_km(F.col("a.x"), F.col("a.y"), F.col("b.x"), F.col("b.y"))
    return times.join(start, "from_stop", "left").join(end, "to_stop", "left").select(
        "route_id", "from_stop", "to_stop", "hour", "n", "seconds", (km / F.col("seconds") * 3600).alias("kmh")
    )


def transfer_waits(reached: DataFrame) -> DataFrame:
    """Per stop and ordered pair of its routes: how many arrivals of one connect to the other, and the mean wait.

    An arrival asks only for routes that come to the stop in its own stretch of time or the next one.
    """
    came = reached.where("stop_id != ''").select("stop_id", "route_id", "arrival_ts")
    served = came.groupBy("stop_id", "route_id").agg(F.count("*").alias("arrivals"))
    stretch = F.floor(F.col("arrival_ts") / MAX_WAIT_EXCLUSIVE)
    near = came.select("stop_id", F.explode(F.array(stretch, stretch - 1)).alias("part"), F.col("route_id").alias("to_route")).distinct()
    # Vehicles of one route that come in the same second wait alike.
    arrived = came.groupBy("stop_id", F.col("route_id").alias("from_route"), F.col("arrival_ts").alias("at"), stretch.alias("part")).agg(F.count("*").alias("vehicles"))
    asked = arrived.join(near, ["stop_id", "part"]).where("from_route != to_route").drop("part")
    wait = F.col("next_ts") - F.col("at")
    met = with_next_arrival(asked.withColumnRenamed("to_route", "route_id"), came).where(wait < MAX_WAIT_EXCLUSIVE)
    connected = met.groupBy("stop_id", "from_route", F.col("route_id").alias("to_route")).agg(
        F.sum("vehicles").alias("n"), F.sum(F.col("vehicles") * wait).alias("waited")
    )
    start = served.withColumnRenamed("route_id", "from_route")
    pairs = start.join(served.select("stop_id", F.col("route_id").alias("to_route")), "stop_id").where("from_route != to_route")
    n = F.coalesce("n", F.lit(0))
    return pairs.join(connected, ["stop_id", "from_route", "to_route"], "left").select(
        "stop_id", "from_route", "to_route", n.alias("n"), (F.col("arrivals") - n).alias("missed"), (F.col("waited") / F.col("n")).alias("wait")
    )


def waits_against_timetable(reached: DataFrame) -> DataFrame:
    """Per route: the mean wait of passengers who come at random, as vehicles ran and as the timetable has it.

    ``reached`` carries each arrival's delay. A gap h between vehicles is met h times as often and costs h / 2, so the mean wait
    is sum(h * h) / (2 * sum(h)). Gaps are found in stretches of time as long as the longest one that counts.
    """
    came = reached.where("stop_id != '' AND arrival_delay IS NOT NULL")
    scheduled = F.col("arrival_ts") - F.col("arrival_delay")
    times = F.array(*(F.struct(F.lit(planned).alias("planned"), at.alias("at")) for planned, at in ((False, F.col("arrival_ts")), (True, scheduled))))
    listed = came.select("stop_id", "route_id", F.inline(times))
    own = F.floor(F.col("at") / MAX_WAIT_EXCLUSIVE)
    spread = listed.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("stretch"))
    order = Window.partitionBy("stop_id", "route_id", "planned", "stretch").orderBy("at")
    gaps = spread.withColumn("gap", F.lead("at").over(order) - F.col("at")).where("own = stretch")
    gap = F.when((F.col("gap") > 0) & (F.col("gap") < MAX_WAIT_EXCLUSIVE), F.col("gap").cast("double"))

    def mean_wait(planned: bool) -> Column:
        counted = F.when(F.col("planned") == planned, gap)
        return F.sum(counted * counted) / (2 * F.sum(counted))

    return gaps.groupBy("route_id").agg(F.count_if(~F.col("planned")).alias("n"), mean_wait(False).alias("actual"), mean_wait(True).alias("scheduled"))
