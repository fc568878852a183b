"""Forecast of each route's mean wait per hour of day for the final week of the fact history.

The forecast blends the route-hour mean over all training weeks with its mean over the most recent
training days: ``w * recent + (1 - w) * overall``. The weight is learned on a held-out validation
week (the last training week, predicted from the weeks before it); ``w = 0`` is the plain training
mean, so the weight moves away from it only when recent behaviour predicted better. All fitting is
grouped aggregation; only the validation errors of the few candidate weights reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.operators.profiles import accepted

WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def daily_totals(facts: DataFrame) -> DataFrame:
    """Sum and number of accepted waits per route, folder hour and day: all that the forecast needs of the facts."""
    rows = accepted(facts).filter(F.col("route_id").isNotNull())
    return rows.groupBy("route_id", "hour", F.unix_date("date").alias("day")).agg(F.sum("waiting_time").alias("total"), F.count("*").alias("n"))


def mean() -> Column:
    return F.sum("total") / F.sum("n")


def _fit(rows: DataFrame, until_day: Column, recent_days: int) -> DataFrame:
    """Per (route_id, hour): overall and recent training means, with the route and global fallbacks."""
    train = rows.filter(F.col("day") < until_day)
    overall = train.groupBy("route_id", "hour").agg(mean().alias("overall"))
    recent = (
        train.filter(F.col("day") >= until_day - recent_days)
        .groupBy("route_id", "hour")
        .agg(mean().alias("recent"))
    )
    route = train.groupBy("route_id").agg(mean().alias("route_mean"))
    return overall.join(recent, ["route_id", "hour"], "full_outer"), route


def _predict(targets: DataFrame, fitted: tuple[DataFrame, DataFrame], weight: Column, global_mean: Column) -> DataFrame:
    pairs, route = fitted
    joined = targets.join(pairs, ["route_id", "hour"], "left").join(route, "route_id", "left")
    base = F.coalesce(F.col("overall"), F.col("route_mean"), global_mean)
    recent = F.coalesce(F.col("recent"), base)
    return joined.withColumn("predicted", weight * recent + (F.lit(1.0) - weight) * base)


def wait_forecast(rows: DataFrame, test_days: int = 7, recent_days: int = 14) -> DataFrame:
    """Forecast (route_id, hour) means of the last ``test_days`` days of ``daily_totals`` from earlier days only."""
    end = rows.select(F.max("day")).scalar()
    test_start = end - (test_days - 1)
    valid_start = test_start - test_days

    # Learn the blend weight on the last training week.
    valid_targets = (
        rows.filter((F.col("day") >= valid_start) & (F.col("day") < test_start))
        .groupBy("route_id", "hour")
        .agg(mean().alias("actual"))
    )
    early_mean = rows.filter(F.col("day") < valid_start).select(mean()).scalar()
    scored = _predict(valid_targets, _fit(rows, valid_start, recent_days), F.lit(0.0), early_mean)
    base = F.coalesce(F.col("overall"), F.col("route_mean"), early_mean)
    recent = F.coalesce(F.col("recent"), base)
    # Validation error of every candidate weight, in one aggregate.
    maes = scored.agg(
        *[
            F.avg(F.abs(F.lit(w) * recent + F.lit(1.0 - w) * base - F.col("actual"))).alias(f"w{i}")
            for i, w in enumerate(WEIGHTS)
        ]
    ).first()
    errors = {w: maes[f"w{i}"] for i, w in enumerate(WEIGHTS)}
    known = {w: e for w, e in errors.items() if e is not None}
    weight = min(known, key=lambda w: (known[w], w)) if known else 0.0

    # Refit on all training dates and forecast the test week's pairs.
    test_pairs = rows.filter(F.col("day") >= test_start).select("route_id", "hour").distinct()
    train_mean = rows.filter(F.col("day") < test_start).select(mean()).scalar()
    forecast = _predict(test_pairs, _fit(rows, test_start, recent_days), F.lit(weight), train_mean)
    return forecast.select("route_id", "hour", "predicted")
