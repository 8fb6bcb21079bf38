from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.plans import flights
from martlet.sources.flights import FLIGHT_COLUMNS, conform, read_flights

COLS = "AIRLINE string, TAIL_NUMBER string, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, AIR_TIME double, " \
       "DEPARTURE_DELAY double, DAY_OF_WEEK int, DIVERTED int, CANCELLED int, CANCELLATION_REASON string, DISTANCE int"


def legs(spark, rows):
    full = [dict(zip([c.split()[0] for c in COLS.split(", ")], r)) for r in rows]
    df = spark.createDataFrame(full, COLS) if full else spark.createDataFrame([], COLS)
    return conform(df, FLIGHT_COLUMNS)


def leg(airline="AA", tail="N1", o="A", d="B", air=10.0, delay=0.0, dow=1, div=0, canc=0, reason=None, dist=100):
    return (airline, tail, o, d, air, delay, dow, div, canc, reason, dist)


def test_top_aircraft_null_ignored_empty_counted_ties_by_tail(spark):
    rows = [leg(tail=None)] * 5 + [leg(tail="")] * 2 + [leg(tail="Nb")] * 2 + [leg(tail="Na")] * 2 + [leg(tail="Nc")]
    got = [tuple(r) for r in flights.top_aircraft(legs(spark, rows), k=3).collect()]
    assert got == [("", 2), ("Na", 2), ("Nb", 2)]


def test_top_routes_directed_and_mean_uses_rows_without_tail(spark):
    rows = [leg(o="A", d="B", tail="N1", air=10.0), leg(o="A", d="B", tail=None, air=30.0),
            leg(o="B", d="A", tail="N2", air=5.0), leg(o="B", d="A", tail="", air=None)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in flights.top_routes(legs(spark, rows)).collect()}
    assert got == {("A", "B"): (1, 20.0), ("B", "A"): (2, 5.0)}


def test_airport_delays_threshold_and_degenerate_correlation(spark):
    rows = [leg(o="X", delay=999.0), leg(o="Y", delay=1000.0), leg(o="Z", delay=1500.0, dow=3),
            leg(o="Z", delay=1200.0, dow=3), leg(o="W", delay=None), leg(o="V", delay=1000.0, dow=1),
            leg(o="V", delay=0.0, dow=2)]
    got = {r[0]: r for r in flights.airport_delays(legs(spark, rows)).collect()}
    assert set(got) == {"Y", "Z", "V"}
    assert got["Y"]["corr_delay2day_of_week"] is None      # one row
    assert got["Z"]["corr_delay2day_of_week"] is None      # constant weekday
    assert got["V"]["corr_delay2day_of_week"] == pytest.approx(-1.0)


def test_enriched_flights_drops_unknown_and_multiplies_duplicate_codes(spark):
    rows = [leg(airline="AA", o="A", d="B"), leg(airline="AA", o="A", d="ZZZ"), leg(airline="DL", o="A", d="B",
                                                                                    canc=1)]
    airlines = spark.createDataFrame([("AA", "American"), ("DL", "Delta"), ("DL", "Delta 2")],
                                     "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([("A", "Alpha", "c", "s", "US", 1.0, 2.0), ("B", "Beta", None, None, "CA", 3.0, 4.0)],
                                     "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, "
                                     "LATITUDE double, LONGITUDE double")
    out = flights.enriched_flights(legs(spark, rows), airlines, airports)
    assert out.columns == flights.ENRICHED_COLUMNS
    names = sorted(r["AIRLINE_NAME"] for r in out.collect())
    assert names == ["American", "Delta", "Delta 2"]


def test_airline_scorecard_flags_and_reasons(spark):
    rows = [leg(div=None), leg(div=1, canc=1, reason="B"), leg(reason="A"), leg(canc=1, reason=None),
            leg(airline="ZZ")]
    airlines = spark.createDataFrame([("AA", "American")], "IATA_CODE string, AIRLINE string")
    r = flights.airline_scorecard(legs(spark, rows), airlines).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["correct_count"], r["diverted_count"], r["cancelled_count"]) == (1, 1, 2)
    assert (r["airline_issue_count"], r["weather_issue_count"]) == (1, 1)


def test_airport_traffic_counts_both_roles_and_zero_fills(spark):
    rows = [leg(o="A", d="B"), leg(o="A", d="B", canc=1), leg(o="B", d="Q")]
    airports = spark.createDataFrame([("A", "Alpha", "US"), ("B", "Beta", "CA"), ("C", "Gamma", "MX")],
                                     "IATA_CODE string, AIRPORT string, COUNTRY string")
    got = {r[0]: tuple(r)[3:] for r in flights.airport_traffic(legs(spark, rows), airports).collect()}
    assert got == {"A": (2, 0, 1), "B": (1, 2, 0), "C": (0, 0, 0)}


def test_conform_converts_producer_types_without_loss(spark):
    df = spark.createDataFrame([(12.0, 5, 7.5, "3"), (12.5, None, 1.0, "x")],
                               "AIR_TIME double, FLIGHT_NUMBER int, WHEELS_OFF double, DISTANCE string")
    out = conform(df, FLIGHT_COLUMNS)
    assert len(out.columns) == 31
    r = out.collect()
    assert r[0]["FLIGHT_NUMBER"] == "5" and r[0]["WHEELS_OFF"] is None and r[0]["DISTANCE"] == 3
    assert r[1]["WHEELS_OFF"] == 1 and r[1]["DISTANCE"] is None and r[1]["AIR_TIME"] == 12.5


def test_canonical_load_round_trip(spark, scratch, sf001):
    out = f"{scratch}/flights"
    flights.run_flights_canonical_load(spark, [f"{sf001}/flights.parquet"], out)
    back = spark.read.parquet(out)
    assert back.count() == spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert {"YEAR", "MONTH"} <= set(back.columns)


def test_enriched_flights_reports_row_count(spark, scratch, sf001):
    n = flights.run_enriched_flights(spark, f"{sf001}/flights.parquet", f"{sf001}/airlines.parquet",
                                     f"{sf001}/airports.parquet", f"{scratch}/enriched")
    assert n == spark.read.parquet(f"{scratch}/enriched").count() > 0


@pytest.mark.parametrize("name", ["top_aircraft", "top_routes", "airport_delays", "enriched_flights",
                                  "airline_scorecard", "airport_traffic"])
def test_flight_marts_match_sql(spark, sf001, same_as_sql, name):
    fn = getattr(flights, f"{name}_from_folder")
    same_as_sql(fn(spark, sf001), getattr(flights, f"{name.upper()}_SQL"), sf001)


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    flights.top_aircraft_from_folder(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<TAIL_NUMBER:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_one_folder_may_hold_files_of_different_types(spark, scratch):
    for air_time, number in (("12", "7"), ("12.5D", "'7A'"), ("13", "8")):
        spark.sql(f"SELECT {air_time} AS AIR_TIME, {number} AS FLIGHT_NUMBER").write.mode("append").parquet(
            f"{scratch}/mixed flights")
    got = read_flights(spark, f"{scratch}/mixed flights").select("AIR_TIME", "FLIGHT_NUMBER").collect()
    assert sorted(map(tuple, got)) == [(12.0, "7"), (12.5, "7A"), (13.0, "8")]


def test_footers_are_read_in_a_few_jobs(spark, scratch):
    """Forty made-up files of two producers: the number of Spark jobs follows the producers, not the files."""
    spark.range(20).selectExpr("CAST(id AS INT) AS AIR_TIME", "'1' AS FLIGHT_NUMBER").repartition(20).write.parquet(f"{scratch}/in/a")
    spark.range(20).selectExpr("CAST(id AS DOUBLE) AS AIR_TIME", "id AS FLIGHT_NUMBER").repartition(20).write.parquet(f"{scratch}/in/b")
    context = spark.sparkContext
    context.setJobGroup("footers", "reading footers")
    try:
        flights = read_flights(spark, [f"{scratch}/in/a", f"{scratch}/in/b"])
        jobs = len(context.statusTracker().getJobIdsForGroup("footers"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 12
    assert flights.agg({"AIR_TIME": "sum"}).first()[0] == 380.0 and flights.schema["AIR_TIME"].dataType.simpleString() == "double"
