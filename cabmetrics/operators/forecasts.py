"""Forecasts learned from past trips: demand per zone and hour, and fares quoted before the ride.

Both models are a handful of sums that Spark aggregates in one pass over the past trips, so they hold
at any size; what is joined back to zones or trips has a bounded number of rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.dates import ntz, parse_time
from cabmetrics.operators.common import pickups_between

WEEK = 168  # hours

# How much less a week counts than the week after it.
WEEK_DECAY = 0.85
# Trips after which a zone's own rhythm outweighs that of the whole city.
PATTERN_TRIPS = 20.0

# Longer rides are too rare to shape the price per mile; they are quoted by the same line.
LEARNED_MILES = 60.0
# Trips after which an hour's own prices outweigh those of all hours.
POOLED_TRIPS = 50.0
HIGHEST_FARE = 500.0


def _hour_index(ts: Column) -> Column:
    """Hours since the epoch of a wall-clock time, rounded down."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def _smoothed(own: Column, exposure: Column, prior_rate: Column, strength: Column) -> Column:
    """A rate from a weighted count, drawn towards ``prior_rate`` as if seen for ``strength`` weeks."""
    return F.try_divide(own + strength * prior_rate, exposure + strength)


def zone_demand_forecast(trips: DataFrame, as_of: str | datetime) -> DataFrame:
    """Expected pickups per zone and clock hour for the 168 hours from ``as_of``, a full hour.

    Trips before ``as_of`` are counted per zone and hour of the week; a week counts 15 % less than the
    one after it. The city's rate for an hour of the week comes from all zones, steadied by the same
    hour on other days. A zone's rate starts as its share of the city's and follows its own
    count as trips add up. Every zone with a past trip is forecast; without any there are no rows.
    """
    start = parse_time(as_of)
    if (start.minute, start.second, start.microsecond) != (0, 0, 0):
        raise ValueError(f"as_of must be a full hour, got {as_of}")
    past = pickups_between(trips, end=start).where(F.col("pickup_location_id").isNotNull())
    back = _hour_index(ntz(start)) - _hour_index(F.col("pickup_datetime"))  # 1 for the last hour
    slot = (WEEK - 1 - F.pmod(back - 1, F.lit(WEEK))).cast("int")  # as_of + slot hours is the same hour of the week
    weight = F.pow(F.lit(WEEK_DECAY), F.floor((back - 1) / WEEK))
    cells = past.groupBy("pickup_location_id", slot.alias("slot")).agg(F.sum(weight).alias("n"), F.max(back).alias("span"))
    zones = cells.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("own"), F.sum("n").alias("zone_n"), F.max("span").alias("span")
    )
    everywhere = Window.partitionBy(F.lit(0))  # one row per zone
    shares = zones.select(
        "pickup_location_id", "own", (F.col("zone_n") / F.sum("zone_n").over(everywhere)).alias("share"), F.max("span").over(everywhere).alias("span")
    )
    grid = shares.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot")).withColumn(
        "n", F.coalesce(F.element_at("own", F.col("slot")), F.lit(0.0))
    )
    # weeks in which an hour was seen, decayed like the counts
    weeks = F.floor((F.col("span") + F.col("slot")) / WEEK)
    grid = grid.withColumn("seen", (1 - F.pow(F.lit(WEEK_DECAY), weeks)) / (1 - WEEK_DECAY))
    zone_rows = F.count("*").over(Window.partitionBy("slot"))
    same_hour, same_slot = Window.partitionBy(F.col("slot") % 24), Window.partitionBy("slot")
    all_n, all_seen = F.sum("n").over(everywhere), F.sum("seen").over(everywhere) / zone_rows
    hour_n, hour_seen = F.sum("n").over(same_hour), F.sum("seen").over(same_hour) / zone_rows
    hour_rate = _smoothed(hour_n, hour_seen, all_n / all_seen, F.lit(0.5))
    city = grid.withColumn("city_rate", _smoothed(F.sum("n").over(same_slot), F.col("seen"), hour_rate, F.lit(0.5)))
    prior = F.col("share") * F.col("city_rate")
    rate = _smoothed(F.col("n"), F.col("seen"), prior, F.try_divide(F.lit(PATTERN_TRIPS), prior))
    return city.select(
        "pickup_location_id",
        (ntz(start) + F.make_dt_interval(F.lit(0), F.col("slot"))).alias("hour_start"),
        F.coalesce(rate, F.lit(0.0)).alias("expected_trips"),
    )


def _price_group(prefix: str = "") -> Column:
    """The hour of day, with weekends apart; -1 without a pickup time."""
    pickup = F.col(f"{prefix}pickup_datetime")
    weekend = F.dayofweek(F.to_date(pickup)).isin(1, 7).cast("int")
    return F.coalesce(F.hour(pickup) + 24 * weekend, F.lit(-1))


def upfront_fare_quotes(trips: DataFrame, as_of: str | datetime) -> DataFrame:
    """A fare for every trip from ``as_of`` on, quoted from its pickup time and planned distance.

    Past trips give a base fare and a price per mile for each hour of weekdays and weekends: a least-squares line
    per hour, from sums that are pooled with those of all hours so that quiet hours have sound prices too.
    A trip without a distance is quoted the mean fare of its hour. Quotes lie between 0 and 500, the
    highest fare that the trip table holds; without past trips they are 0.
    """
    start = parse_time(as_of)
    miles, fare = F.col("trip_distance").cast("double"), F.col("fare_amount").cast("double")
    known = pickups_between(trips, end=start).where(miles.between(0, LEARNED_MILES) & fare.isNotNull())
    sums = {"n": F.lit(1.0), "d": miles, "f": fare, "dd": miles * miles, "df": miles * fare}
    hours = known.groupBy(_price_group().alias("hour")).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    every = hours.agg(*[F.sum(name).alias(f"all_{name}") for name in sums])
    slots = every.select("*", F.explode(F.sequence(F.lit(-1), F.lit(47))).alias("hour")).join(F.broadcast(hours), "hour", "left")
    pooled = {name: F.coalesce(F.col(name), F.lit(0.0)) + POOLED_TRIPS * F.col(f"all_{name}") / F.col("all_n") for name in sums}
    lines = slots.select("hour", *[value.alias(name) for name, value in pooled.items()]).select(
        "hour",
        (F.col("f") / F.col("n")).alias("mean_fare"),
        (F.col("d") / F.col("n")).alias("mean_miles"),
        F.coalesce(F.try_divide(F.expr("df - d * f / n"), F.expr("dd - d * d / n")), F.lit(0.0)).alias("per_mile"),
    )
    new = pickups_between(trips, start).withColumn("hour", _price_group())
    quote = F.col("mean_fare") + F.coalesce(F.col("per_mile") * (miles - F.col("mean_miles")), F.lit(0.0))
    bounded = F.greatest(F.lit(0.0), F.least(F.lit(HIGHEST_FARE), F.coalesce(quote, F.lit(0.0))))
    return new.join(F.broadcast(lines), "hour", "left").select("trip_id", bounded.alias("quoted_fare"))
