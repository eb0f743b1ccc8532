"""Jobs over phone positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegraph.operators import places
from pulsegraph.sources.tables import Tables


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest known position of every real user."""
    t = Tables(spark, root)
    return places.current_positions(t.position_log, t.accounts)


def training_spots(spark: SparkSession, root: str) -> DataFrame:
    """Gyms, trails and other places where at least five users train."""
    return places.training_spots(Tables(spark, root).position_log)


# Reference SQL (DuckDB) over views named like the tables.
CURRENT_POSITIONS_SQL = """
WITH p AS (SELECT user_id, lat_e6 / 1e6 AS lat, lon_e6 / 1e6 AS lon, "at" FROM position_log
           WHERE user_id >= 1075 AND lat_e6 BETWEEN -90000000 AND 90000000 AND lon_e6 BETWEEN -180000000 AND 180000000
             AND NOT (lat_e6 = 0 AND lon_e6 = 0)
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC, lat_e6, lon_e6) = 1)
SELECT * FROM p
UNION ALL SELECT user_id, lat, lon, NULL FROM accounts
WHERE user_id >= 1075 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
  AND user_id NOT IN (SELECT user_id FROM p)
"""

TRAINING_SPOTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT user_id, "at", lat_e6, lon_e6, CAST(floor(lat_e6 / 1000) AS BIGINT) AS y, CAST(floor(lon_e6 / 1000) AS BIGINT) AS x
                     FROM position_log WHERE user_id >= 1075 AND lat_e6 IS NOT NULL AND lon_e6 IS NOT NULL AND NOT (lat_e6 = 0 AND lon_e6 = 0)),
b AS (SELECT y, x FROM p GROUP BY ALL HAVING count(DISTINCT user_id) >= 5),
reach(y, x, v, u) USING KEY (y, x, v, u) AS (
  SELECT y, x, y, x FROM b
  UNION SELECT r.y, r.x, b.y, b.x FROM reach r JOIN b ON abs(b.y - r.v) <= 1 AND abs(b.x - r.u) <= 1),
s AS (SELECT y, x, min((v, u)) AS spot FROM reach GROUP BY y, x),
h AS (SELECT spot, (hour("at") + 8) % 24 AS hour, count(*) AS n FROM p JOIN s USING (y, x) GROUP BY ALL)
SELECT spot[1] AS cell_lat, spot[2] AS cell_lon, count(DISTINCT (y, x)) AS cells, count(DISTINCT user_id) AS users, count(*) AS visits,
       CAST((SELECT arg_max(hour, (n, -hour)) FROM h WHERE h.spot = s.spot) AS INT) AS peak_hour
FROM p JOIN s USING (y, x) GROUP BY spot
"""
