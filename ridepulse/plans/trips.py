"""Trips: each ride's pickup and dropoff put together, and what follows from them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.functions.timecols import seconds_between, window_start
from ridepulse.operators.records import DROPOFF, PICKUP
from ridepulse.plans.feed import decoded, distinct_messages
from ridepulse.sinks.tables import append
from ridepulse.sources import messages as M

TRIPS_SCHEMA = ("ride_id string, pickup_time timestamp, pickup_latitude double, pickup_longitude double, dropoff_time timestamp, "
                "dropoff_latitude double, dropoff_longitude double, duration_s double, passenger_count long, fare double, messages long")
#: Grid cells to a degree.
CELLS = 100
#: Numbered points of a ride that are looked at together.
STRETCH = 10_000
MINUTE = 60


def trip_table(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """One row per ride id: its first pickup and its first dropoff, the time between, passengers, fare and number of messages.

    A ride whose pickup or dropoff is missing has nulls there.  Both events come
    from one aggregate, which combines a busy ride's messages before the shuffle.
    """
    rows = decoded(spark, folder, subscription).where(F.col("accepted") & F.col("ride_id").isNotNull()).select(
        "message_id", "publish_time", "ride_id", "ride_status", "timestamp", "latitude", "longitude", "meter_reading", "passenger_count")
    event = F.struct("publish_time", "message_id", "timestamp", "latitude", "longitude", "meter_reading", "passenger_count")

    def first(status: str) -> Column:
        return F.min(F.when(F.col("ride_status") == status, event)).alias(status)

    rides = distinct_messages(rows).groupBy("ride_id").agg(first(PICKUP), first(DROPOFF), F.count(F.lit(1)).alias("messages"))
    return rides.select(
        "ride_id", F.col("pickup.timestamp").alias("pickup_time"), F.col("pickup.latitude").alias("pickup_latitude"),
        F.col("pickup.longitude").alias("pickup_longitude"), F.col("dropoff.timestamp").alias("dropoff_time"),
        F.col("dropoff.latitude").alias("dropoff_latitude"), F.col("dropoff.longitude").alias("dropoff_longitude"),
        seconds_between(F.col("dropoff.timestamp"), F.col("pickup.timestamp")).alias("duration_s"),
        "pickup.passenger_count", F.col("dropoff.meter_reading").alias("fare"), "messages")


def write_trips(spark: SparkSession, folder: str, table: str, subscription: str = M.LIVE) -> None:
    """Append the trips to an existing table."""
    append(trip_table(spark, folder, subscription), table)


def grid_cell(degrees: str) -> Column:
    return F.floor(F.col(degrees) * F.lit(float(CELLS)))


def is_place(latitude: str, longitude: str) -> Column:
    """Whether both coordinates lie on the globe; not so for null and NaN."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def flows(trips: DataFrame) -> DataFrame:
    """Trips, passengers and mean duration from each grid cell to each other, for trips with both places."""
    placed = trips.where(is_place("pickup_latitude", "pickup_longitude") & is_place("dropoff_latitude", "dropoff_longitude"))
    return placed.groupBy(
        grid_cell("pickup_latitude").alias("pickup_lat_cell"), grid_cell("pickup_longitude").alias("pickup_lon_cell"),
        grid_cell("dropoff_latitude").alias("dropoff_lat_cell"), grid_cell("dropoff_longitude").alias("dropoff_lon_cell"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").alias("passengers"), F.mean("duration_s").alias("mean_duration_s"))


def trip_flows(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Where rides go: trips between parts of the city."""
    return flows(trip_table(spark, folder, subscription))


def peaks(trips: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Most rides under way and most passengers aboard at one instant of each window with a pickup or dropoff.

    A sweep: a pickup adds a ride and its passengers, a dropoff takes them away.
    Changes are added up per instant, then per short stretch of time.  Running
    totals over the stretches, a few numbers each, give what a stretch begins
    with; the instants are only followed within their stretch.  So a long ride is
    two changes, however many windows it spans.
    """
    whole = trips.where("pickup_time < dropoff_time")
    people = F.coalesce("passenger_count", F.lit(0))
    change = F.explode(F.array(F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("rides"), people.alias("passengers")),
                               F.struct(F.col("dropoff_time").alias("at"), F.lit(-1).alias("rides"), (-people).alias("passengers"))))
    instants = whole.select(change.alias("c")).groupBy("c.at").agg(F.sum("c.rides").alias("rides"), F.sum("c.passengers").alias("passengers"))
    instants = instants.withColumn("stretch", window_start(F.col("at"), math.gcd(window_seconds, MINUTE)))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begun = instants.groupBy("stretch").agg(F.sum("rides").alias("rides"), F.sum("passengers").alias("passengers")).select(
        "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rides", "passengers")])
    so_far = Window.partitionBy("stretch").orderBy("at")
    running = instants.select("stretch", "at", *[F.sum(c).over(so_far).alias(c) for c in ("rides", "passengers")])
    highest = running.groupBy("stretch").agg(F.max("rides").alias("rides"), F.max("passengers").alias("passengers"),
                                               F.min("at").alias("first")).join(begun, "stretch")
    start = window_start(F.col("stretch"), window_seconds)
    # What a stretch begins with was under way in the window too, unless it changed at the window's very start.
    unchanged = F.when(F.col("first") > start, F.lit(0))

    def peak(column: str) -> Column:
        return F.max(F.col(f"{column}_before") + F.greatest(F.col(column), unchanged)).cast("long").alias(f"peak_{column}")

    return highest.groupBy(start.alias("window_start")).agg(peak("rides"), peak("passengers"))


def fleet_peaks(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """The busiest moment of each hour."""
    return peaks(trip_table(spark, folder, subscription))


def gaps(points: DataFrame) -> DataFrame:
    """Jumps in the numbers of each ride's points (ride_id, point_idx, publish_time).

    Points are followed within stretches of numbers, and the stretches by their
    first and last point, so a ride with very many points takes many tasks.
    """
    received = points.groupBy("ride_id", "point_idx", F.floor(F.col("point_idx") / STRETCH).alias("stretch")).agg(
        F.min("publish_time").alias("time")).select("ride_id", "stretch", F.struct("point_idx", "time").alias("point"))
    within = received.select("ride_id", F.col("point").alias("a"),
                             F.lead("point").over(Window.partitionBy("ride_id", "stretch").orderBy("point")).alias("b"))
    ends = received.groupBy("ride_id", "stretch").agg(F.min("point").alias("first"), F.max("point").alias("last"))
    between = ends.select("ride_id", F.col("last").alias("a"), F.lead("first").over(Window.partitionBy("ride_id").orderBy("stretch")).alias("b"))
    missing = F.col("b.point_idx") - F.col("a.point_idx") - 1
    return within.union(between).where(missing > 0).select(
        "ride_id", F.col("a.point_idx").alias("from_idx"), F.col("b.point_idx").alias("to_idx"), missing.alias("missing"),
        F.col("a.time").alias("from_time"), F.col("b.time").alias("to_time"))


def track_gaps(spark: SparkSession, folder: str, subscription: str = M.LIVE) -> DataFrame:
    """Points missing from the rides' tracks: messages lost or unreadable.  Copies of a message change nothing."""
    rows = decoded(spark, folder, subscription).where("is_object and ride_id is not null and point_idx >= 0")
    return gaps(rows.select("ride_id", "point_idx", "publish_time"))
