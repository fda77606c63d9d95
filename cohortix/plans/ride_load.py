"""Where and when ride demand peaks: riders waiting and rides on the road at once, and busy pickup zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.functions.dates import duration_micros
from cohortix.functions.numeric import safe_div
from cohortix.operators.scaling import attach_row
from cohortix.operators.timeline import running_totals, spans
from cohortix.sources.tables import load
from cohortix.sources.workspace import materialize

DEEPEST = 20
ZONE_SHARE = 100  # a zone holds at most one request in so many


def concurrent_rides(rides: DataFrame) -> DataFrame:
    """Per calendar hour, the most riders waiting and the most rides on the road at one moment.

    A rider waits from the request to the pickup or the cancellation,
    whichever comes first; a ride is on the road from pickup to dropoff. Each span adds one
    at its start and takes one away at its end. An hour's first moment always has a
    total, so quiet hours show what they took over from the hour before.
    """
    waiting = spans(F.col("request_ts"), F.least("pickup_ts", "cancel_ts"), "waiting")
    on_road = spans(F.col("pickup_ts"), F.col("dropoff_ts"), "on_road")
    used = rides.select("request_ts", "pickup_ts", "dropoff_ts", "cancel_ts")
    changes = used.select(F.explode(waiting).alias("c")).select("c.*").unionByName(used.select(F.explode(on_road).alias("c")).select("c.*"), allowMissingColumns=True)
    changes = changes.groupBy("at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("waiting", "on_road")])
    changes = materialize(changes, "ride-changes")
    hour = lambda c: F.date_trunc("hour", c).cast("timestamp_ntz")
    ends = changes.agg(hour(F.min("at")).alias("first"), hour(F.max("at")).alias("last"))
    hours = ends.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("at"))
    zero = F.lit(0).cast("long")
    totals = running_totals(changes.unionByName(hours.select("at", zero.alias("waiting"), zero.alias("on_road"))), "at", ["waiting", "on_road"])
    return totals.groupBy(hour(F.col("at")).alias("hour_start")).agg(F.max("waiting").alias("peak_waiting"), F.max("on_road").alias("peak_on_road"))


def _strip(degrees: Column, half: int) -> Column:
    """The number of the strip that holds a coordinate at the deepest level; strips run from ``-half`` to ``half`` degrees."""
    width = 2 * half / 2**DEEPEST  # exact in binary, so edges compare exactly
    near = F.floor((degrees + half) / width)
    at = near - F.when(degrees < near * width - half, 1).when(degrees >= (near + 1) * width - half, -1).otherwise(0)
    return F.least(at, F.lit(2**DEEPEST - 1))


def pickup_hotspots(rides: DataFrame) -> DataFrame:
    """Zones of the map with their requests, accepted share and mean wait; zones are small where demand is high.

    The map is halved both ways from level to level, and only busy cells are
    divided further: those with more than a hundredth of all located
    requests. Fewer than a hundred cells of a level can be busy, so the table of busy
    cells has a fixed bound and is broadcast. Requests are first reduced
    to one row for each deepest cell. Requests without a readable location form one row with no zone.
    """
    number = r"[+-]?(?:\d+\.?\d*|\.\d+)"
    pattern = rf"^\s*({number})\s+({number})\s*$"
    lat, lon = (F.regexp_extract("pickup_location", pattern, i).try_cast("double") for i in (1, 2))
    located = F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))
    wait = duration_micros("request_ts", "accept_ts")
    cells = rides.groupBy(F.when(located, _strip(lat, 90)).alias("lat"), F.when(located, _strip(lon, 180)).alias("lon")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("accept_ts").alias("accepted"), F.sum(wait).alias("wait"), F.count(wait).alias("waits")
    )
    cells = materialize(cells, "pickup-cells")
    at = lambda c, level: F.expr(f"shiftright({c}, {DEEPEST} - {level})").cast("int")
    levels = cells.where("lat is not null").select("lat", "lon", "requests", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level"))
    levels = levels.withColumns({"lat_index": at("lat", "level"), "lon_index": at("lon", "level")})
    place = ["level", "lat_index", "lon_index"]
    counted = attach_row(levels.groupBy(*place).agg(F.sum("requests").alias("n")), cells.where("lat is not null").agg(F.sum("requests").alias("total")))
    busy = materialize(counted.where(F.col("n") * ZONE_SHARE > F.col("total")).select(*place), "busy-cells")
    depth = levels.join(F.broadcast(busy), place).groupBy("lat", "lon").agg(F.least(F.count(F.lit(1)), F.lit(DEEPEST)).alias("depth"))
    zoned = cells.join(depth, ["lat", "lon"], "left").withColumn("level", F.when(F.col("lat").isNotNull(), F.coalesce("depth", F.lit(0))).cast("int"))
    zones = zoned.groupBy("level", at("lat", "level").alias("lat_index"), at("lon", "level").alias("lon_index")).agg(
        F.sum("requests").alias("requests"), F.sum("accepted").alias("accepted"), F.sum("wait").alias("wait"), F.sum("waits").alias("waits")
    )
    edge = lambda index, half: (index * F.lit(2.0 * half) / F.pow(F.lit(2.0), "level") - half).cast("double")
    lat_index, lon_index = F.col("lat_index"), F.col("lon_index")
    return zones.select(
        *place,
        edge(lat_index, 90).alias("south"),
        edge(lon_index, 180).alias("west"),
        edge(lat_index + 1, 90).alias("north"),
        edge(lon_index + 1, 180).alias("east"),
        "requests",
        safe_div("accepted", "requests").alias("accepted_share"),
        safe_div("wait", F.col("waits") * 1_000_000).alias("mean_wait_s"),
    )


def concurrent_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peaks of waiting riders and running rides for every calendar hour."""
    return concurrent_rides(load(spark, data_dir, "ride_requests"))


def pickup_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with demand and waits."""
    return pickup_hotspots(load(spark, data_dir, "ride_requests"))


CONCURRENT_RIDES_SQL = """
WITH s AS (SELECT 'w' AS kind, request_ts AS a, least(coalesce(pickup_ts, cancel_ts), coalesce(cancel_ts, pickup_ts)) AS b FROM ride_requests
           UNION ALL SELECT 'r', pickup_ts, dropoff_ts FROM ride_requests),
v AS (SELECT * FROM s WHERE b > a),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(b)), INTERVAL 1 hour)) AS t FROM v),
e AS (SELECT a AS t, kind, 1 AS n FROM v UNION ALL SELECT b, kind, -1 FROM v
      UNION ALL SELECT t, 'w', 0 FROM h UNION ALL SELECT t, 'r', 0 FROM h),
c AS (SELECT t, kind, sum(sum(n)) OVER (PARTITION BY kind ORDER BY t) AS n FROM e GROUP BY t, kind)
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS hour_start, max(n) FILTER (kind = 'w') AS peak_waiting, max(n) FILTER (kind = 'r') AS peak_on_road
FROM c GROUP BY 1
"""

# Every located request counts in its cell of each level; it belongs to the first that isn't busy.
PICKUP_HOTSPOTS_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS id, regexp_extract(pickup_location, '^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s+([+-]?(?:\d+\.?\d*|\.\d+))\s*$', ['lat', 'lon']) AS x,
                  accept_ts, epoch_us(accept_ts) - epoch_us(request_ts) AS wait FROM ride_requests),
q AS (SELECT *, TRY_CAST(x.lat AS DOUBLE) AS lat, TRY_CAST(x.lon AS DOUBLE) AS lon FROM p),
l AS (SELECT id, level, CAST(least(floor((lat + 90) / 180 * 2 ** level), 2 ** level - 1) AS INTEGER) AS lat_index,
             CAST(least(floor((lon + 180) / 360 * 2 ** level), 2 ** level - 1) AS INTEGER) AS lon_index
      FROM q, range(21) r(level) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
c AS (SELECT *, count(*) OVER (PARTITION BY level, lat_index, lon_index) AS n, (SELECT count(DISTINCT id) FROM l) AS total FROM l),
z AS (SELECT id, arg_min({'level': level, 'lat': lat_index, 'lon': lon_index}, level) AS z FROM c WHERE n * 100 <= total OR level = 20 GROUP BY id)
SELECT CAST(z.level AS INTEGER) AS level, z.lat AS lat_index, z.lon AS lon_index,
       z.lat * 180.0::DOUBLE / 2 ** z.level - 90 AS south, z.lon * 360.0::DOUBLE / 2 ** z.level - 180 AS west,
       (z.lat + 1) * 180.0::DOUBLE / 2 ** z.level - 90 AS north, (z.lon + 1) * 360.0::DOUBLE / 2 ** z.level - 180 AS east,
       count(*) AS requests, count(accept_ts) / count(*) AS accepted_share, avg(wait) / 1e6 AS mean_wait_s
FROM q LEFT JOIN z USING (id) GROUP BY z
"""
