"""Flight-operations marts: busiest aircraft and routes, delay statistics,
enriched flights, airline scorecards and airport traffic.

Each mart has a DataFrame function (inputs in, result out) and a
``*_from_folder(spark, folder)`` form that reads the raw tables of a data
folder. Aggregations run before joins, so only one row per group meets the
small reference tables; those are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.numeric import safe_corr
from martlet.operators.joins import broadcast_if_bounded
from martlet.sources.flights import read_airlines, read_airports, read_flights
from martlet.sources.sinks import write_parquet
from martlet.sources.tables import table_path


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_flights(spark, table_path(folder, "flights"))


# --------------------------------------------------------------------------- top aircraft

def top_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tail numbers with the most flight rows; ties by tail, binary order.

    NULL tails are ignored; the empty string is an ordinary tail. Spark plans
    the sort + limit as a top-k (TakeOrderedAndProject), not a full sort.
    """
    counts = flights.where(F.col("TAIL_NUMBER").isNotNull()).groupBy("TAIL_NUMBER").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("TAIL_NUMBER")).limit(k)


def top_aircraft_from_folder(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_aircraft(_flights(spark, folder), k)


TOP_AIRCRAFT_SQL = """
SELECT TAIL_NUMBER, count(*) AS count
FROM flights WHERE TAIL_NUMBER IS NOT NULL
GROUP BY TAIL_NUMBER ORDER BY count DESC, TAIL_NUMBER LIMIT 10
"""


# --------------------------------------------------------------------------- top routes

def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Busiest directed routes by flights with a known tail, with mean air time."""
    routes = flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count("TAIL_NUMBER").alias("tail_count"),
        F.avg("AIR_TIME").alias("avg_air_time"),
    )
    return routes.orderBy(F.desc("tail_count"), F.asc("ORIGIN_AIRPORT"), F.asc("DESTINATION_AIRPORT")).limit(k)


def top_routes_from_folder(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_routes(_flights(spark, folder), k)


TOP_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(TAIL_NUMBER) AS tail_count, avg(AIR_TIME) AS avg_air_time
FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
ORDER BY tail_count DESC, ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST LIMIT 10
"""


# --------------------------------------------------------------------------- airport delays

def airport_delays(flights: DataFrame, threshold: float = 1000) -> DataFrame:
    """Departure-delay statistics per origin whose worst delay reaches ``threshold`` (inclusive)."""
    stats = flights.groupBy("ORIGIN_AIRPORT").agg(
        F.avg("DEPARTURE_DELAY").alias("avg_delay"),
        F.min("DEPARTURE_DELAY").alias("min_delay"),
        F.max("DEPARTURE_DELAY").alias("max_delay"),
        # Rounded to 12 decimals: engines sum in different orders and disagree in the last bits.
        F.round(safe_corr(F.col("DEPARTURE_DELAY"), F.col("DAY_OF_WEEK").cast("double")), 12)
        .alias("corr_delay2day_of_week"),
    )
    return stats.where(F.col("max_delay") >= F.lit(threshold))


def airport_delays_from_folder(spark: SparkSession, folder: str, threshold: float = 1000) -> DataFrame:
    return airport_delays(_flights(spark, folder), threshold)


AIRPORT_DELAYS_SQL = """
SELECT ORIGIN_AIRPORT, avg(DEPARTURE_DELAY) AS avg_delay, min(DEPARTURE_DELAY) AS min_delay,
       max(DEPARTURE_DELAY) AS max_delay,
       round(CASE WHEN regr_sxx(DEPARTURE_DELAY, DAY_OF_WEEK) * regr_syy(DEPARTURE_DELAY, DAY_OF_WEEK) > 0
                  THEN regr_sxy(DEPARTURE_DELAY, DAY_OF_WEEK)
                       / sqrt(regr_sxx(DEPARTURE_DELAY, DAY_OF_WEEK) * regr_syy(DEPARTURE_DELAY, DAY_OF_WEEK))
             END, 12) AS corr_delay2day_of_week
FROM flights GROUP BY ORIGIN_AIRPORT HAVING max(DEPARTURE_DELAY) >= 1000
"""


# --------------------------------------------------------------------------- enriched flights

def _airport_role(airports: DataFrame, role: str) -> DataFrame:
    return airports.select(
        F.col("IATA_CODE").alias(f"_{role}_code"),
        F.col("COUNTRY").alias(f"{role}_COUNTRY"),
        F.col("AIRPORT").alias(f"{role}_AIRPORT_NAME"),
        F.col("LATITUDE").alias(f"{role}_LATITUDE"),
        F.col("LONGITUDE").alias(f"{role}_LONGITUDE"),
    )


ENRICHED_COLUMNS = [
    "AIRLINE_NAME", "TAIL_NUMBER",
    "ORIGIN_COUNTRY", "ORIGIN_AIRPORT_NAME", "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE",
    "DESTINATION_COUNTRY", "DESTINATION_AIRPORT_NAME", "DESTINATION_LATITUDE", "DESTINATION_LONGITUDE",
]


def enriched_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with its airline name and both airports' names, countries and coordinates.

    Inner joins: unmatched or NULL codes drop the flight, a duplicated
    reference key multiplies it. The reference tables are small and fixed, so
    they are broadcast (after a size check) and the flights are never shuffled.
    """
    names = broadcast_if_bounded(
        airlines.select(F.col("IATA_CODE").alias("_airline_code"), F.col("AIRLINE").alias("AIRLINE_NAME"))
    )
    origin = broadcast_if_bounded(_airport_role(airports, "ORIGIN"))
    destination = broadcast_if_bounded(_airport_role(airports, "DESTINATION"))
    joined = (
        flights.select("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .join(names, F.col("AIRLINE") == F.col("_airline_code"))
        .join(origin, F.col("ORIGIN_AIRPORT") == F.col("_ORIGIN_code"))
        .join(destination, F.col("DESTINATION_AIRPORT") == F.col("_DESTINATION_code"))
    )
    return joined.select(*ENRICHED_COLUMNS)


def enriched_flights_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_flights(
        _flights(spark, folder),
        read_airlines(spark, table_path(folder, "airlines")),
        read_airports(spark, table_path(folder, "airports")),
    )


def run_enriched_flights(spark: SparkSession, flights_path: str, airlines_path: str, airports_path: str,
                         result_path: str) -> int:
    """Write the enriched flights as Parquet and return the number of rows written.

    The count is gathered by an observation during the single write instead
    of running the joins a second time.
    """
    from pyspark.sql import Observation

    result = enriched_flights(
        read_flights(spark, flights_path), read_airlines(spark, airlines_path), read_airports(spark, airports_path)
    )
    observation = Observation("enriched_flights")
    write_parquet(result.observe(observation, F.count(F.lit(1)).alias("rows")), result_path)
    return int(observation.get["rows"])


ENRICHED_FLIGHTS_SQL = """
SELECT al.AIRLINE AS AIRLINE_NAME, f.TAIL_NUMBER,
       o.COUNTRY AS ORIGIN_COUNTRY, o.AIRPORT AS ORIGIN_AIRPORT_NAME, o.LATITUDE AS ORIGIN_LATITUDE,
       o.LONGITUDE AS ORIGIN_LONGITUDE,
       d.COUNTRY AS DESTINATION_COUNTRY, d.AIRPORT AS DESTINATION_AIRPORT_NAME, d.LATITUDE AS DESTINATION_LATITUDE,
       d.LONGITUDE AS DESTINATION_LONGITUDE
FROM flights f
JOIN airlines al ON f.AIRLINE = al.IATA_CODE
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
"""


# --------------------------------------------------------------------------- airline scorecard

def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline code: outcome counts, mean distance and air time, cancellations by reason.

    All counts come from one aggregation pass; the names are joined after
    grouping, so a code listed twice yields two rows and two codes sharing a
    name stay apart.
    """
    diverted, cancelled, reason = F.col("DIVERTED"), F.col("CANCELLED"), F.col("CANCELLATION_REASON")
    per_code = flights.groupBy("AIRLINE").agg(
        F.count_if((diverted == 0) & (cancelled == 0)).alias("correct_count"),
        F.count_if(diverted == 1).alias("diverted_count"),
        F.count_if(cancelled == 1).alias("cancelled_count"),
        F.avg("DISTANCE").alias("avg_distance"),
        F.avg("AIR_TIME").alias("avg_air_time"),
        F.count_if(reason == "A").alias("airline_issue_count"),
        F.count_if(reason == "B").alias("weather_issue_count"),
        F.count_if(reason == "C").alias("nas_issue_count"),
        F.count_if(reason == "D").alias("security_issue_count"),
    )
    names = broadcast_if_bounded(
        airlines.select(F.col("IATA_CODE").alias("_airline_code"), F.col("AIRLINE").alias("AIRLINE_NAME"))
    )
    joined = per_code.join(names, F.col("AIRLINE") == F.col("_airline_code"))
    return joined.select(
        "AIRLINE_NAME", "correct_count", "diverted_count", "cancelled_count", "avg_distance", "avg_air_time",
        "airline_issue_count", "weather_issue_count", "nas_issue_count", "security_issue_count",
    )


def airline_scorecard_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return airline_scorecard(_flights(spark, folder), read_airlines(spark, table_path(folder, "airlines")))


def run_airline_scorecard(spark: SparkSession, flights_path: str, airlines_path: str, result_path: str) -> None:
    write_parquet(airline_scorecard(read_flights(spark, flights_path), read_airlines(spark, airlines_path)),
                  result_path)


AIRLINE_SCORECARD_SQL = """
WITH per_code AS (
  SELECT AIRLINE,
         count(*) FILTER (WHERE DIVERTED = 0 AND CANCELLED = 0) AS correct_count,
         count(*) FILTER (WHERE DIVERTED = 1) AS diverted_count,
         count(*) FILTER (WHERE CANCELLED = 1) AS cancelled_count,
         avg(DISTANCE) AS avg_distance, avg(AIR_TIME) AS avg_air_time,
         count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS airline_issue_count,
         count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS weather_issue_count,
         count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS nas_issue_count,
         count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS security_issue_count
  FROM flights GROUP BY AIRLINE)
SELECT al.AIRLINE AS AIRLINE_NAME, correct_count, diverted_count, cancelled_count, avg_distance, avg_air_time,
       airline_issue_count, weather_issue_count, nas_issue_count, security_issue_count
FROM per_code p JOIN airlines al ON p.AIRLINE = al.IATA_CODE
"""


# --------------------------------------------------------------------------- airport traffic

def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and cancelled departures per known airport, zero-filled.

    One scan of the flights emits each leg under both of its codes and a
    single partial aggregation counts them, so the (skewed) hub airport is
    reduced map-side before the shuffle. Only known airports survive the join.
    """
    legs = flights.select(
        F.explode(
            F.array(
                F.struct(F.col("ORIGIN_AIRPORT").alias("code"), F.lit(True).alias("departing"),
                         (F.col("CANCELLED") == 1).alias("cancelled")),
                F.struct(F.col("DESTINATION_AIRPORT").alias("code"), F.lit(False).alias("departing"),
                         F.lit(False).alias("cancelled")),
            )
        ).alias("leg")
    ).select("leg.*")
    counts = legs.groupBy("code").agg(
        F.count_if("departing").alias("departures"),
        F.count_if(~F.col("departing")).alias("arrivals"),
        F.count_if(F.col("departing") & F.col("cancelled")).alias("cancelled_departures"),
    )
    joined = airports.select("IATA_CODE", "AIRPORT", "COUNTRY").join(
        counts, F.col("IATA_CODE") == F.col("code"), "left"
    )
    return joined.select(
        "IATA_CODE", "AIRPORT", "COUNTRY",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("departures", "arrivals", "cancelled_departures")],
    )


def airport_traffic_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return airport_traffic(_flights(spark, folder), read_airports(spark, table_path(folder, "airports")))


AIRPORT_TRAFFIC_SQL = """
SELECT a.IATA_CODE, a.AIRPORT, a.COUNTRY,
       (SELECT count(*) FROM flights f WHERE f.ORIGIN_AIRPORT = a.IATA_CODE) AS departures,
       (SELECT count(*) FROM flights f WHERE f.DESTINATION_AIRPORT = a.IATA_CODE) AS arrivals,
       (SELECT count(*) FROM flights f WHERE f.ORIGIN_AIRPORT = a.IATA_CODE AND f.CANCELLED = 1)
         AS cancelled_departures
FROM airports a
"""


# --------------------------------------------------------------------------- canonical load

def flights_canonical_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The flight rows in the canonical schema (what the canonical load stores)."""
    return _flights(spark, folder)


def run_flights_canonical_load(spark: SparkSession, input_paths: list[str] | str, result_path: str) -> None:
    """Ingest flight files into one Parquet table with the canonical schema, partitioned by YEAR and MONTH."""
    write_parquet(read_flights(spark, input_paths), result_path, partition_by=("YEAR", "MONTH"))


def run_top_aircraft(spark: SparkSession, flights_path: str, result_path: str, k: int = 10) -> None:
    write_parquet(top_aircraft(read_flights(spark, flights_path), k), result_path)


def run_top_routes(spark: SparkSession, flights_path: str, result_path: str, k: int = 10) -> None:
    write_parquet(top_routes(read_flights(spark, flights_path), k), result_path)


def run_airport_delays(spark: SparkSession, flights_path: str, result_path: str, threshold: float = 1000) -> None:
    write_parquet(airport_delays(read_flights(spark, flights_path), threshold), result_path)


# --------------------------------------------------------------------------- late aircraft

_TURNAROUND = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY", "airport"]


def delay_knock_on(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often flights leave each airport late after their aircraft came in late, and after it came in on time.

    A flight's inbound is the last other flight of the same aircraft and date that was due at its origin by its scheduled
    departure; of flights due at the same time, the one with the greatest delay. Flights due after midnight are nobody's
    inbound. Equal rows are one flight.

    Arrivals are counted per time and delay and departures per time before they are put in order, so the rows of one
    aircraft, day and airport stay few even if a placeholder tail number holds a large part of all flights.
    """
    rows = flights.distinct().where("TAIL_NUMBER <> ''")
    arrival, departure, delay = F.col("SCHEDULED_ARRIVAL"), F.col("SCHEDULED_DEPARTURE"), F.col("ARRIVAL_DELAY")
    came = arrival.isNotNull() & delay.isNotNull() & ~F.coalesce(arrival < departure, F.lit(False))
    arrivals = (rows.where(came).groupBy(*_TURNAROUND[:-1], F.col("DESTINATION_AIRPORT").alias("airport"),
                                         arrival.alias("at"), delay.alias("delay")).agg(F.count("*").alias("n")))
    # A round trip without duration is due when it leaves: it must not count as its own inbound.
    own = F.when(came & (F.col("ORIGIN_AIRPORT") == F.col("DESTINATION_AIRPORT")) & (arrival == departure), delay)
    departures = (rows.where(departure.isNotNull() & F.col("DEPARTURE_DELAY").isNotNull())
                  .groupBy(*_TURNAROUND[:-1], F.col("ORIGIN_AIRPORT").alias("airport"), departure.alias("at"), own.alias("own"))
                  .agg(F.count("*").alias("n"), F.count_if(F.col("DEPARTURE_DELAY") >= late_minutes).alias("n_late")))
    by_delay = Window.partitionBy(*_TURNAROUND).orderBy("at", "delay")
    other = F.when(F.col("n") > 1, F.col("delay")).otherwise(F.lag("delay").over(by_delay))
    events = arrivals.select(*_TURNAROUND, "at", F.struct("delay", other.alias("other")).alias("last")).unionByName(
        departures, allowMissingColumns=True)
    until = (Window.partitionBy(*_TURNAROUND).orderBy("at", F.col("last").isNull(), "last.delay")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("last", F.last("last", ignorenulls=True).over(until)).where("n is not null")
    inbound = F.when(F.col("own") == F.col("last.delay"), F.col("last.other")).otherwise(F.col("last.delay"))
    turned = found.withColumn("late_in", inbound >= late_minutes).where("late_in is not null")
    sums = turned.groupBy(F.col("airport").alias("ORIGIN_AIRPORT")).agg(
        F.sum("n").alias("turnarounds"), F.sum(F.when(F.col("late_in"), F.col("n")).otherwise(0)).alias("late_in"),
        F.sum(F.when(F.col("late_in"), F.col("n_late")).otherwise(0)).alias("late_both"), F.sum("n_late").alias("late_out"))
    return sums.select("ORIGIN_AIRPORT", "turnarounds", "late_in",
                       F.try_divide("late_both", "late_in").alias("late_after_late"),
                       F.try_divide(F.col("late_out") - F.col("late_both"), F.col("turnarounds") - F.col("late_in"))
                       .alias("late_after_punctual"))


def delay_knock_on_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return delay_knock_on(_flights(spark, folder))


DELAY_KNOCK_ON_SQL = """
WITH f AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER <> '')),
pairs AS (
  SELECT d.id, d.ORIGIN_AIRPORT, d.DEPARTURE_DELAY >= 15 AS late_out, a.ARRIVAL_DELAY >= 15 AS late,
         row_number() OVER (PARTITION BY d.id ORDER BY a.SCHEDULED_ARRIVAL DESC, a.ARRIVAL_DELAY DESC) AS k
  FROM f d JOIN f a ON a.TAIL_NUMBER = d.TAIL_NUMBER AND a.YEAR = d.YEAR AND a.MONTH = d.MONTH AND a.DAY = d.DAY
    AND a.DESTINATION_AIRPORT = d.ORIGIN_AIRPORT AND a.id <> d.id AND a.SCHEDULED_ARRIVAL <= d.SCHEDULED_DEPARTURE
  WHERE a.ARRIVAL_DELAY IS NOT NULL AND d.DEPARTURE_DELAY IS NOT NULL
    AND NOT coalesce(a.SCHEDULED_ARRIVAL < a.SCHEDULED_DEPARTURE, false))
SELECT ORIGIN_AIRPORT, count(*) AS turnarounds, count(*) FILTER (WHERE late) AS late_in,
       avg(CAST(late_out AS INTEGER)) FILTER (WHERE late) AS late_after_late,
       avg(CAST(late_out AS INTEGER)) FILTER (WHERE NOT late) AS late_after_punctual
FROM pairs WHERE k = 1 GROUP BY ORIGIN_AIRPORT
"""
