"""The published waiting-time reports over the fact history.

Every fact row counts with equal weight, repeats and out-of-range waits included, as in the published
reports. Names and areas are joined after aggregation, so routes that share a name stay separate rows
and a dimension key listed twice multiplies rows rather than merging them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType


# Report names, as the staged result folders are named.
BY_LINE = "average_waiting_minutes"
BY_AREA = "average_waiting_by_location"
BY_AREA_LINE = "average_waiting_by_location_by_routes"
LONGEST = "longest_waiting_time"


def truncated_mean(total: str = "total", n: str = "n") -> Column:
    """Sum of totals div sum of counts, truncated toward zero, as a bigint.

    Totals are summed as decimal(38,0), so that history-wide sums cannot overflow 64 bits.
    """
    return F.expr(f"sum(cast({total} as decimal(38,0))) div sum({n})").cast(LongType())


def stop_route_totals(facts: DataFrame) -> DataFrame:
    """Per (stop_id, route_id): total wait and row count. Shared by the area reports."""
    return facts.groupBy("stop_id", "route_id").agg(
        F.sum("waiting_time").alias("total"), F.count(F.lit(1)).alias("n")
    )


def name_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach route names after aggregation: each routes row with equal route_id gives a row."""
    return df.join(routes.select("route_id", "route_name"), "route_id", "left")


def avg_wait_by_line(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean wait per route_id (null is one group), then named."""
    means = facts.groupBy("route_id").agg(F.avg("waiting_time").alias("waiting_time"))
    return name_routes(means, routes).select("route_name", "waiting_time")


def located_totals(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Stop-and-route totals with the area of every locations row of the stop (null if none)."""
    return totals.join(locations.select("stop_id", "location"), "stop_id", "left")


def avg_wait_by_area(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Count-weighted mean wait per area, truncated to whole seconds."""
    return (
        located_totals(totals, locations)
        .groupBy("location")
        .agg(truncated_mean().alias("waiting_time"))
    )


def avg_wait_by_area_route(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Count-weighted mean wait per (area, route_id), truncated; not yet named."""
    return (
        located_totals(totals, locations)
        .groupBy("location", "route_id")
        .agg(truncated_mean().alias("waiting_time"))
    )


def avg_wait_by_area_line(totals: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """Count-weighted mean wait per area and line; groups are formed on route_id, never on names."""
    return name_routes(avg_wait_by_area_route(totals, locations), routes).select(
        "location", "route_name", "waiting_time"
    )


def longest_wait(facts: DataFrame) -> DataFrame:
    """One row with the greatest wait; null on an empty history."""
    return facts.agg(F.max("waiting_time").alias("waiting_time"))


def week_ending(facts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Facts of the seven folder dates ending on as_of (default: the latest date), both ends included."""
    end = F.lit(as_of).cast("date") if as_of else facts.select(F.max("date")).scalar()
    return facts.filter(F.col("date").between(F.date_sub(end, 6), end))


def avg_wait_last_week(facts: DataFrame, routes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Average wait per line over the week ending on as_of."""
    return avg_wait_by_line(week_ending(facts, as_of), routes)


def avg_wait_by_hour(facts: DataFrame) -> DataFrame:
    """Mean wait per folder hour of the day."""
    return facts.groupBy("hour").agg(F.avg("waiting_time").alias("waiting_time"))


def four_reports(facts: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """The four published reports in one long table (report, location, route_name, waiting_time).

    One aggregate per stop and route (total, count, longest) feeds all four: the facts are scanned and
    shuffled once, and everything after it runs on the much smaller totals.
    """
    return four_reports_from_totals(totals_with_longest(facts, "stop_id", "route_id"), locations, routes)


def report_rollup(totals: DataFrame, locations: DataFrame) -> DataFrame:
    """Area-by-route, per-area and overall truncated means in one result, told apart by ``level``."""
    located = located_totals(totals, locations)
    rolled = located.rollup("location", "route_id").agg(
        truncated_mean().alias("waiting_time"),
        F.sum("n").alias("n"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "area_line").when(F.col("gid") == 1, "area").otherwise("all")
    return rolled.select(level.alias("level"), "location", "route_id", "waiting_time", "n")


def totals_with_longest(facts: DataFrame, *keys: str) -> DataFrame:
    """Per key: total wait, row count and longest wait."""
    return facts.groupBy(*keys).agg(
        F.sum("waiting_time").alias("total"), F.count(F.lit(1)).alias("n"), F.max("waiting_time").alias("longest")
    )


def four_reports_from_totals(totals: DataFrame, locations: DataFrame, routes: DataFrame) -> DataFrame:
    """The four published reports from stop-and-route totals (total, n, longest) instead of raw facts.

    The per-line mean is sum of totals over sum of counts, which equals the mean over the facts.
    """
    null_text = F.lit(None).cast(StringType())
    line = totals.groupBy("route_id").agg((F.sum("total") / F.sum("n")).alias("waiting_time"))
    by_line = name_routes(line, routes).select(
        F.lit(BY_LINE).alias("report"), null_text.alias("location"), "route_name",
        F.col("waiting_time").cast(DoubleType()).alias("waiting_time"),
    )
    by_area = avg_wait_by_area(totals, locations).select(
        F.lit(BY_AREA).alias("report"), "location", null_text.alias("route_name"),
        F.col("waiting_time").cast(DoubleType()).alias("waiting_time"),
    )
    by_area_line = avg_wait_by_area_line(totals, locations, routes).select(
        F.lit(BY_AREA_LINE).alias("report"), "location", "route_name",
        F.col("waiting_time").cast(DoubleType()).alias("waiting_time"),
    )
    longest = totals.agg(F.max("longest").cast(DoubleType()).alias("waiting_time")).select(
        F.lit(LONGEST).alias("report"), null_text.alias("location"), null_text.alias("route_name"), "waiting_time"
    )
    return by_line.unionByName(by_area).unionByName(by_area_line).unionByName(longest)
