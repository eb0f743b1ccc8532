"""Where users are and where they train, from phone positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegraph.functions.common import LOCAL_OFFSET_HOURS, REAL_USER_MIN_ID, is_real
from pulsegraph.functions.graph import connected_components


def current_positions(positions: DataFrame, accounts: DataFrame, min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Latest valid position of each real user and its time ``at``; users without one in
    ``positions`` have the position of their account, and no time.

    A position is valid if both coordinates are known, within range and not both 0.
    """
    lat, lon = F.col("lat"), F.col("lon")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    seen = (positions.where(is_real("user_id", min_id)).withColumn("lat", F.col("lat_e6") / 1e6).withColumn("lon", F.col("lon_e6") / 1e6)
            .where(valid).groupBy("user_id").agg(F.max_by(F.struct("lat", "lon", "at"), F.struct("at", -lat, -lon)).alias("p")))
    usual = accounts.where(is_real("user_id", min_id)).where(valid).select("user_id", F.struct("lat", "lon").alias("u"))
    return seen.join(usual, "user_id", "full").select(
        "user_id", F.coalesce("p.lat", "u.lat").alias("lat"), F.coalesce("p.lon", "u.lon").alias("lon"), "p.at")


def training_spots(positions: DataFrame, min_users: int = 5, cell: int = 1000, min_id: int = REAL_USER_MIN_ID) -> DataFrame:
    """Places where at least ``min_users`` users meet: busy cells of a fine map grid, joined with
    those that touch them, with their users, visits and busiest local hour."""
    rows = (positions.where(is_real("user_id", min_id) & F.col("lat_e6").isNotNull() & F.col("lon_e6").isNotNull()
                            & ~((F.col("lat_e6") == 0) & (F.col("lon_e6") == 0)))
            .select("user_id", "at", "lat_e6", "lon_e6").distinct()
            .withColumn("y", F.floor(F.col("lat_e6") / cell)).withColumn("x", F.floor(F.col("lon_e6") / cell)))

    def number(y: F.Column, x: F.Column) -> F.Column:
        """One number for a cell, in order of latitude and then longitude."""
        return y * (1 << 32) + x + (1 << 31)

    rows = rows.withColumn("cell", number(F.col("y"), F.col("x")))
    busy = rows.groupBy("cell", "y", "x").agg(F.count_distinct("user_id").alias("n")).where(F.col("n") >= min_users)
    # Half of the neighbours give each pair once; a cell is also linked with itself.
    near = F.explode(F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))]))
    links = (busy.select("cell", "y", "x", near.alias("d"))
             .select(F.col("cell").alias("a"), number(F.col("y") + F.col("d.dy"), F.col("x") + F.col("d.dx")).alias("b"))
             .join(busy.select(F.col("cell").alias("b")), "b", "left_semi"))
    spots = connected_components(links.select("a", "b"), "training_spots").select(F.col("v").alias("cell"), F.col("label").alias("spot"))
    visits = rows.join(spots, "cell").withColumn(
        "hour", F.pmod(F.floor(F.unix_micros("at") / 3_600_000_000) + LOCAL_OFFSET_HOURS, F.lit(24)).cast("int"))
    peaks = (visits.groupBy("spot", "hour").agg(F.count(F.lit(1)).alias("n")).groupBy("spot")
             .agg(F.sum("n").alias("visits"), F.max_by("hour", F.struct("n", -F.col("hour"))).alias("peak_hour")))
    users = visits.select("spot", "user_id").distinct().groupBy("spot").agg(F.count(F.lit(1)).alias("users"))
    cells = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("cells"))
    return cells.join(users, "spot").join(peaks, "spot").select(
        F.expr(f"spot div {1 << 32} - IF(spot % {1 << 32} < 0, 1, 0)").alias("cell_lat"),
        (F.pmod("spot", F.lit(1 << 32)) - (1 << 31)).alias("cell_lon"), "cells", "users", "visits", "peak_hour")
