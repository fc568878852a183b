"""Time profiles, rankings and distributions of accepted waits over the landed fact history.

Facts carry the folder's date and hour. Every operator aggregates partially before its shuffle, and
windows run only over already aggregated rows (a route's days or hours, a route's stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tramclock.functions import file_stem_epoch
from tramclock.functions.time import LOCAL_SHIFT_S
from tramclock.operators.waits import accepted_wait


def accepted(facts: DataFrame) -> DataFrame:
    """Facts whose wait lies in the accepted range; repeats stay."""
    return facts.filter(accepted_wait(F.col("waiting_time")))


def with_snapshot_ts(facts: DataFrame, shift_s: int = LOCAL_SHIFT_S) -> DataFrame:
    """Recover each fact row's capture time from its file name (the name holds the shifted time)."""
    return facts.withColumn("snapshot_ts", file_stem_epoch(F.col("file_name")) - F.lit(shift_s))


def mean_and_count(facts: DataFrame, *keys: str) -> DataFrame:
    """Mean wait and row count per key."""
    return facts.groupBy(*keys).agg(F.avg("waiting_time").alias("waiting_time"), F.count(F.lit(1)).alias("n"))


def avg_wait_by_route_hour(facts: DataFrame) -> DataFrame:
    """Mean accepted wait and count per (route_id, folder hour); a null route is its own group."""
    return mean_and_count(accepted(facts), "route_id", "hour")


def avg_wait_by_route_date(facts: DataFrame) -> DataFrame:
    """Mean accepted wait and count per (route_id, folder date); a null route is its own group."""
    return mean_and_count(accepted(facts), "route_id", "date")


def rolling_week_wait_by_route(facts: DataFrame, days: int = 7) -> DataFrame:
    """Mean over the route's facts of the trailing ``days`` folder dates, for each date with facts."""
    daily = (
        accepted(facts)
        .filter(F.col("route_id").isNotNull())
        .groupBy("route_id", "date")
        .agg(F.sum("waiting_time").alias("s"), F.count(F.lit(1)).alias("c"))
        .withColumn("day", F.unix_date("date"))
    )
    trailing = Window.partitionBy("route_id").orderBy("day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "route_id",
        "date",
        (F.sum("s").over(trailing) / F.sum("c").over(trailing)).alias("waiting_time"),
        F.sum("c").over(trailing).alias("n"),
    )


def hourly_means(facts: DataFrame) -> DataFrame:
    """Mean accepted wait per (route_id, date, hour), routes known."""
    return (
        accepted(facts)
        .filter(F.col("route_id").isNotNull())
        .groupBy("route_id", "date", "hour")
        .agg(F.avg("waiting_time").alias("waiting_time"))
    )


def hourly_wait_change(facts: DataFrame) -> DataFrame:
    """Change of each route's hourly mean against its previous hour with facts."""
    order = Window.partitionBy("route_id").orderBy("date", "hour")
    prev = F.lag("waiting_time").over(order)
    return hourly_means(facts).select(
        "route_id", "date", "hour", "waiting_time", prev.alias("prev_waiting_time")
    ).withColumn("change", F.col("waiting_time") - F.col("prev_waiting_time"))


def peak_hour_by_route(facts: DataFrame) -> DataFrame:
    """The hour of day with the highest mean wait per route; ties go to the lowest hour."""
    per_hour = (
        accepted(facts)
        .filter(F.col("route_id").isNotNull())
        .groupBy("route_id", "hour")
        .agg(F.avg("waiting_time").alias("m"))
    )
    best = per_hour.groupBy("route_id").agg(F.max(F.struct("m", (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select("route_id", (-F.col("b.neg_hour")).alias("hour"), F.col("b.m").alias("waiting_time"))


def worst_stops_top_k(facts: DataFrame, k: int = 20, min_rows: int = 100) -> DataFrame:
    """The k stops with the highest mean accepted wait among stops with at least min_rows facts."""
    per_stop = mean_and_count(accepted(facts).filter(F.col("stop_id").isNotNull()), "stop_id").filter(
        F.col("n") >= min_rows
    )
    top = per_stop.orderBy(F.desc("waiting_time"), F.asc("stop_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("waiting_time"), F.asc("stop_id")))
    return top.select(rank.cast("int").alias("rank"), "stop_id", "waiting_time", "n")


def longest_waits_top_k(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k longest accepted waits, each distinct (snapshot, stop, route, wait) once.

    Only rows whose wait is among the k greatest distinct wait values can qualify, so the distinct
    step runs on those rows alone; finding the values shuffles at most one row per wait value.
    """
    rows = with_snapshot_ts(accepted(facts)).select("snapshot_ts", "stop_id", "route_id", "waiting_time")
    cutoff = (
        rows.select("waiting_time").distinct().orderBy(F.desc("waiting_time")).limit(k)
        .select(F.min("waiting_time")).scalar()
    )
    order = [
        F.desc("waiting_time"),
        F.asc_nulls_first("snapshot_ts"),
        F.asc_nulls_first("stop_id"),
        F.asc_nulls_first("route_id"),
    ]
    top = rows.filter(F.col("waiting_time") >= cutoff).distinct().orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "snapshot_ts", "stop_id", "route_id", "waiting_time",
    )


def stop_rank_within_route(facts: DataFrame) -> DataFrame:
    """Dense rank of each route's stops by mean accepted wait, highest first."""
    per_stop = (
        accepted(facts)
        .filter(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
        .groupBy("route_id", "stop_id")
        .agg(F.avg("waiting_time").alias("waiting_time"))
    )
    rank = F.dense_rank().over(Window.partitionBy("route_id").orderBy(F.desc("waiting_time")))
    return per_stop.select("route_id", "stop_id", "waiting_time", rank.cast("int").alias("rank"))


def wait_band_histogram(facts: DataFrame, band_s: int = 300) -> DataFrame:
    """Accepted waits per route in bands of band_s seconds."""
    band = (F.floor(F.col("waiting_time") / band_s) * band_s).cast("bigint")
    return accepted(facts).groupBy("route_id", band.alias("band_start")).agg(F.count(F.lit(1)).alias("n"))


def route_service_presence(facts: DataFrame) -> DataFrame:
    """Per route and folder date: snapshots containing the route, and their share of the day's snapshots."""
    snaps = facts.select("date", "file_name", "route_id")
    per_day = snaps.select("date", "file_name").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("day_snapshots"))
    per_route = (
        snaps.filter(F.col("route_id").isNotNull())
        .distinct()
        .groupBy("route_id", "date")
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )
    return per_route.join(per_day, "date").select(
        "route_id", "date", "snapshots", (F.col("snapshots") / F.col("day_snapshots")).alias("share")
    )


def service_gaps(facts: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Periods longer than gap_s between consecutive snapshots with a predicted vehicle."""
    seen = (
        with_snapshot_ts(accepted(facts))
        .filter(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
        .select("stop_id", "route_id", "snapshot_ts")
        .distinct()
    )
    nxt = F.lead("snapshot_ts").over(Window.partitionBy("stop_id", "route_id").orderBy("snapshot_ts"))
    return (
        seen.select("stop_id", "route_id", F.col("snapshot_ts").alias("gap_start"), nxt.alias("gap_end"))
        .withColumn("seconds", F.col("gap_end") - F.col("gap_start"))
        .filter(F.col("seconds") > gap_s)
    )


def avg_wait_by_area_hour(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean accepted wait per area and folder hour; stops listed under several areas count in each."""
    per_stop = (
        accepted(facts)
        .groupBy("stop_id", "hour")
        .agg(F.sum("waiting_time").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    located = per_stop.join(locations.select("stop_id", "location"), "stop_id", "left")
    return located.groupBy("location", "hour").agg(
        (F.sum("s") / F.sum("c")).alias("waiting_time"), F.sum("c").alias("n")
    )


def wait_anomalies(facts: DataFrame, min_dates: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Route-hours whose mean is more than ``sigmas`` standard deviations from the route's usual mean
    at that hour of day, over routes and hours seen on at least ``min_dates`` dates."""
    by_hour = Window.partitionBy("route_id", "hour")
    scored = hourly_means(facts).select(
        "route_id", "date", "hour", "waiting_time",
        F.count(F.lit(1)).over(by_hour).alias("dates"),
        F.avg("waiting_time").over(by_hour).alias("baseline"),
        F.stddev_pop("waiting_time").over(by_hour).alias("sd"),
    )
    return scored.filter(
        (F.col("dates") >= min_dates) & (F.col("sd") > 0)
        & (F.abs(F.col("waiting_time") - F.col("baseline")) > sigmas * F.col("sd"))
    ).select("route_id", "date", "hour", "waiting_time", "baseline", "sd")


def wait_quantiles_by_route(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted waits per route, in one pass.

    Each value is an actual wait of the route; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("waiting_time", [0.5, 0.9, 0.99], accuracy)
    return (
        accepted(facts)
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("route_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def distinct_stops_by_route(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct stop ids per route (HyperLogLog++, relative error rsd)."""
    return (
        facts.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.approx_count_distinct("stop_id", rsd).alias("stops"))
    )


