"""Flight-leg and aircraft reports.

``aircraft`` is a small fixed dimension, broadcast after its row count is
checked; legs are aggregated per aircraft before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.context import table
from lodestar.operators.intervals import daily_utilization, overlapping_pairs, peak_concurrency
from lodestar.operators.joins import fact_counts
from lodestar.operators.ranking import flag_group_best, top_k


def _legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "flight_legs")


def _aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "aircraft")


AIRCRAFT_DAILY_UTILIZATION_SQL = """
WITH b AS (SELECT strftime(departure_time, '%Y-%m-%d') AS date, aircraft_id,
                  coalesce(sum(date_diff('second', departure_time, arrival_time)), 0) AS s
           FROM flight_legs GROUP BY 1, 2)
SELECT b.date, b.aircraft_id,
       CAST(sign(b.s) * ((200 * abs(b.s) + 3600 * a.availability_hours_per_day)
                         // (7200 * a.availability_hours_per_day)) AS DOUBLE) / 100 AS utilization_rate
FROM b JOIN aircraft a ON a.aircraft_id = b.aircraft_id
"""


def aircraft_daily_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flown hours over available hours per aircraft and departure date, half-up to 2 places."""
    return daily_utilization(_legs(spark, tables_dir), _aircraft(spark, tables_dir), "aircraft_id",
                             "departure_time", "arrival_time", "availability_hours_per_day")


AIRCRAFT_FLIGHT_COUNTS_SQL = """
SELECT a.aircraft_id, a.model, count(*) AS flight_count
FROM flight_legs l JOIN aircraft a ON a.aircraft_id = l.aircraft_id GROUP BY a.aircraft_id, a.model
"""


def aircraft_flight_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs flown per known aircraft, with its model, sorted by aircraft id."""
    return fact_counts(_aircraft(spark, tables_dir), _legs(spark, tables_dir), "aircraft_id", "model",
                       out="flight_count")


BUSIEST_AIRCRAFT_MODEL_SQL = """
SELECT a.aircraft_id, a.model, count(*) AS legs
FROM flight_legs l JOIN aircraft a ON a.aircraft_id = l.aircraft_id
WHERE l.arrival_time IS NOT NULL GROUP BY a.aircraft_id, a.model ORDER BY legs DESC, a.aircraft_id LIMIT 1
"""


def busiest_aircraft_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known aircraft with the most completed legs (ties to the smallest id), with its model."""
    counts = fact_counts(_aircraft(spark, tables_dir), _legs(spark, tables_dir), "aircraft_id", "model",
                         out="legs", fact_filter=F.col("arrival_time").isNotNull())
    return top_k(counts, [F.col("legs").desc(), F.col("aircraft_id").asc()], 1)


_PEAK_BASE = """
WITH l AS (SELECT departure_time AS s, arrival_time AS e FROM flight_legs
           WHERE arrival_time IS NOT NULL AND arrival_time > departure_time),
     ev AS (SELECT s AS t, 1 AS st, 0 AS en FROM l UNION ALL SELECT e, 0, 1 FROM l),
     p AS (SELECT t, sum(st) AS st, sum(en) AS en FROM ev GROUP BY t),
     r AS (SELECT t, st, en, sum(st - en) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM p)
"""
PEAK_FLIGHTS_AIRBORNE_SQL = _PEAK_BASE + "SELECT CAST(coalesce(max(run), 0) AS BIGINT) AS peak FROM r"
PEAK_FLIGHTS_AIRBORNE_CLOSED_SQL = (
    _PEAK_BASE + "SELECT CAST(coalesce(max(run - (st - en) + st), 0) AS BIGINT) AS peak FROM r")


def peak_flights_airborne(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most legs in the air at one instant, legs as half-open [departure, arrival)."""
    return peak_concurrency(_legs(spark, tables_dir), "departure_time", "arrival_time")


def peak_flights_airborne_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most legs in the air at one instant, a landing and a departure at one instant overlapping."""
    return peak_concurrency(_legs(spark, tables_dir), "departure_time", "arrival_time", closed=True)


FLIGHT_CHEAPEST_FASTEST_SQL = """
WITH f AS (SELECT *, CASE WHEN regexp_full_match(travel_duration, '[0-9]+:[0-9]{2}')
                          THEN CAST(split_part(travel_duration, ':', 1) AS BIGINT) * 60
                               + CAST(split_part(travel_duration, ':', 2) AS BIGINT) END AS dur
           FROM flight_legs)
SELECT flight_id, flight_date, origin, destination, price, travel_duration,
       CASE WHEN price IS NOT NULL AND price = min(price) OVER g THEN 'Yes' ELSE 'No' END AS cheapest,
       CASE WHEN dur IS NOT NULL AND dur = min(dur) OVER g THEN 'Yes' ELSE 'No' END AS fastest
FROM f WINDOW g AS (PARTITION BY flight_date, origin, destination)
"""


def flight_cheapest_fastest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leg flagged Yes/No as the cheapest and the fastest of its route and day."""
    legs = _legs(spark, tables_dir).select("flight_id", "flight_date", "origin", "destination", "price",
                                           "travel_duration")
    return flag_group_best(legs, ["flight_date", "origin", "destination"], "price", "travel_duration")


TOP_FLIGHTS_BY_PRICE_SQL = """
SELECT flight_id, airline, price FROM flight_legs WHERE price IS NOT NULL ORDER BY price DESC, flight_id LIMIT 10
"""


def top_flights_by_price(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive legs (price descending, then flight id), cutting through ties."""
    legs = _legs(spark, tables_dir).filter(F.col("price").isNotNull()).select("flight_id", "airline", "price")
    return top_k(legs, [F.col("price").desc(), F.col("flight_id").asc()], k)


ROUTE_DAILY_PRICE_SPREAD_SQL = """
WITH g AS (SELECT origin, destination, flight_date, count(*) AS legs, count(price) AS priced_legs,
                  min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price
           FROM flight_legs GROUP BY origin, destination, flight_date),
     c AS (SELECT origin, destination, flight_date, airline AS cheapest_airline FROM flight_legs
           WHERE price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY origin, destination, flight_date ORDER BY price, airline) = 1)
SELECT g.*, c.cheapest_airline FROM g LEFT JOIN c USING (origin, destination, flight_date)
"""


def route_daily_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and flight date: legs, priced legs, lowest, mean and highest price, and the cheapest airline.

    Legs without a price count as legs but take no part in the prices; the
    cheapest airline is the one with the lowest price (alphabetically first
    on a tie), null when no leg has a price.  Everything is one grouped
    aggregate (the cheapest airline is the minimum of a (price, airline)
    pair), so it combines map-side and a busy route never sorts in one task.
    """
    price = F.col("price")
    best = F.min(F.when(price.isNotNull(), F.struct(price.alias("p"), F.col("airline").alias("a"))))
    return _legs(spark, tables_dir).groupBy("origin", "destination", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.count(price).alias("priced_legs"), F.min(price).alias("min_price"),
        F.avg(price).alias("avg_price"), F.max(price).alias("max_price"), best.alias("__best"),
    ).select("origin", "destination", "flight_date", "legs", "priced_legs", "min_price", "avg_price", "max_price",
             F.col("__best.a").alias("cheapest_airline"))


AIRCRAFT_DOUBLE_BOOKINGS_SQL = """
WITH l AS (SELECT * FROM flight_legs WHERE arrival_time > departure_time)
SELECT a.flight_id AS flight_id_1, b.flight_id AS flight_id_2, a.aircraft_id,
       greatest(a.departure_time, b.departure_time) AS overlap_start, least(a.arrival_time, b.arrival_time) AS overlap_end
FROM l a JOIN l b ON a.aircraft_id = b.aircraft_id AND a.flight_id < b.flight_id
 AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
"""


def aircraft_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of legs that have the same aircraft in the air at one instant, with the time they share."""
    return overlapping_pairs(_legs(spark, tables_dir), "aircraft_id", "flight_id", "departure_time", "arrival_time").select(
        "flight_id_1", "flight_id_2", "aircraft_id", "overlap_start", "overlap_end")
