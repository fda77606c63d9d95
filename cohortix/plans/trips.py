"""What trips are worth, and which of them have records that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortix.operators.cohort import is_true
from cohortix.sources.tables import load_many
from cohortix.sources.workspace import materialize, work_dir

LIST_USD, NET_USD = "decimal(20,2)", "decimal(20,4)"


def trip_ledger(sessions: DataFrame, hotels: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every trip with its price, discount and outcome, and the records that are missing or in excess.

    A trip is booked by its earliest session that is no cancellation. The three tables are
    stacked and reduced by trip in one aggregation, which keeps trips that only
    one of them has and is not changed by repeated session rows. The second table has one row for
    each ``record`` (``booking``, ``flight`` or ``hotel``) that is ``missing`` or ``in excess``.
    """
    booking = F.struct("session_start", "session_id", "user_id", "flight_booked", "hotel_booked", *[
        F.when(is_true(f"{part}_discount"), F.col(f"{part}_discount_amount")).alias(f"{part}_off") for part in ("flight", "hotel")
    ])
    visits = sessions.select(
        "trip_id", F.when(~is_true("cancellation"), booking).alias("booking"), F.when(is_true("cancellation"), F.col("session_start")).alias("cancelled_at")
    )
    price = lambda usd: F.coalesce(usd, F.lit(0)).cast(LIST_USD)
    stays = hotels.select("trip_id", price(F.col("hotel_per_room_usd") * F.col("rooms") * F.col("nights")).alias("hotel_usd"))
    seats = flights.select("trip_id", price(F.col("base_fare_usd") * F.col("seats")).alias("flight_usd"))
    records = visits.unionByName(stays, allowMissingColumns=True).unionByName(seats, allowMissingColumns=True)
    trips = records.where("trip_id is not null").groupBy("trip_id").agg(
        *[F.min(c).alias(c) for c in ("booking", "cancelled_at")], *[F.sum(c).cast(LIST_USD).alias(c) for c in ("hotel_usd", "flight_usd")]
    )
    has = {part: F.col(f"{part}_usd").isNotNull() for part in ("flight", "hotel")}
    usd = {part: F.coalesce(f"{part}_usd", F.lit(0)) for part in has}
    off = sum(usd[part] * F.coalesce(F.col(f"booking.{part}_off"), F.lit(0)) for part in has)
    unbooked = F.col("booking").isNull()
    differs = {part: is_true(f"booking.{part}_booked") != has[part] for part in has}
    outcome = (
        F.when(unbooked, "unbooked").when(differs["flight"] | differs["hotel"], "mismatched").when(F.col("cancelled_at").isNotNull(), "cancelled").otherwise("kept")
    )
    problem = lambda record, kind: F.struct(F.lit(record).alias("record"), kind.alias("problem"))
    wrong = [F.when(differs[part], problem(part, F.when(has[part], "in excess").otherwise("missing"))) for part in has]
    problems = F.when(unbooked, F.array(problem("booking", F.lit("missing")))).otherwise(F.array_compact(F.array(*wrong)))
    ledger = trips.select(
        "trip_id",
        "booking.user_id",
        F.col("booking.session_start").alias("booked_at"),
        "cancelled_at",
        (usd["flight"] + usd["hotel"]).cast(LIST_USD).alias("list_usd"),
        off.cast(NET_USD).alias("discount_usd"),
        outcome.alias("outcome"),
        problems.alias("problems"),
    ).withColumn("net_usd", (F.col("list_usd") - F.col("discount_usd")).cast(NET_USD))
    ledger = materialize(ledger, "trips")
    return ledger.drop("problems"), ledger.select("trip_id", "outcome", F.inline("problems"))


def run_trip_ledger(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: writes ``<output_dir>/set_aside``, the records that are missing or in excess, and returns the ledger."""
    t = load_many(spark, input_dir, ["sessions", "hotels", "flights"])
    ledger, apart = trip_ledger(t["sessions"], t["hotels"], t["flights"])
    apart.write.mode("overwrite").parquet(f"{output_dir}/set_aside")
    return ledger


def trip_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all trips; the records set aside go to a fresh work folder."""
    return run_trip_ledger(spark, data_dir, work_dir(spark, "trip_ledger"))


TRIP_LEDGER_SQL = """
WITH b AS (SELECT * FROM sessions WHERE trip_id IS NOT NULL AND NOT cancellation
           QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY session_start, session_id) = 1),
c AS (SELECT trip_id, min(session_start) AS cancelled_at FROM sessions WHERE cancellation GROUP BY trip_id),
k AS (SELECT trip_id FROM sessions UNION SELECT trip_id FROM hotels UNION SELECT trip_id FROM flights),
p AS (SELECT k.trip_id, b.user_id, b.session_start AS booked_at, c.cancelled_at, b.session_id, b.flight_booked, b.hotel_booked,
             f.trip_id IS NOT NULL AS flown, h.trip_id IS NOT NULL AS stayed,
             coalesce(f.base_fare_usd * f.seats, 0)::DECIMAL(20,2) AS flight_usd, coalesce(h.hotel_per_room_usd * h.rooms * h.nights, 0)::DECIMAL(20,2) AS hotel_usd,
             CASE WHEN b.flight_discount THEN coalesce(b.flight_discount_amount, 0) ELSE 0 END AS flight_off,
             CASE WHEN b.hotel_discount THEN coalesce(b.hotel_discount_amount, 0) ELSE 0 END AS hotel_off
      FROM k LEFT JOIN b USING (trip_id) LEFT JOIN c USING (trip_id) LEFT JOIN flights f USING (trip_id) LEFT JOIN hotels h USING (trip_id)
      WHERE k.trip_id IS NOT NULL)
SELECT trip_id, user_id, booked_at, cancelled_at, flight_usd + hotel_usd AS list_usd, flight_usd * flight_off + hotel_usd * hotel_off AS discount_usd,
       flight_usd + hotel_usd - flight_usd * flight_off - hotel_usd * hotel_off AS net_usd,
       CASE WHEN session_id IS NULL THEN 'unbooked' WHEN flight_booked <> flown OR hotel_booked <> stayed THEN 'mismatched'
            WHEN cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'kept' END AS outcome
FROM p
"""
