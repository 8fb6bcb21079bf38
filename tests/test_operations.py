"""Late aircraft, travel times between zones and catalogue changes: reference SQL and hand-made cases."""

from __future__ import annotations

import pytest

from martlet.plans import bulkload, flights, taxi
from martlet.sources.flights import FLIGHT_COLUMNS, conform


@pytest.mark.parametrize(("module", "name"), [
    (flights, "delay_knock_on"), (taxi, "zone_trip_times"), (bulkload, "catalogue_changes")])
def test_matches_reference_sql(spark, sf001, same_as_sql, module, name):
    same_as_sql(getattr(module, f"{name}_from_folder")(spark, sf001), getattr(module, f"{name.upper()}_SQL"), sf001)


def knock_on(spark, legs):
    """Legs of one day: tail, origin, destination, scheduled departure, its delay, scheduled arrival, its delay."""
    rows = spark.createDataFrame([(2024, 5, 1, *leg) for leg in legs],
                                 "YEAR int, MONTH int, DAY int, TAIL_NUMBER string, ORIGIN_AIRPORT string, "
                                 "DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_DELAY double, "
                                 "SCHEDULED_ARRIVAL int, ARRIVAL_DELAY int")
    return {r[0]: tuple(r)[1:] for r in flights.delay_knock_on(conform(rows, FLIGHT_COLUMNS)).collect()}


def test_late_aircraft_leave_late(spark):
    legs = [("N1", "A", "B", 800, 0.0, 900, 15), ("N1", "B", "C", 900, 20.0, 1000, 14), ("N1", "C", "D", 1100, 30.0, 1200, 0),
            ("N1", "C", "D", 1100, 30.0, 1200, 0)]  # the last row is a copy
    assert knock_on(spark, legs) == {"B": (1, 1, 1.0, None), "C": (1, 0, None, 1.0)}


def test_which_flight_brought_the_aircraft(spark):
    two_at_once = [("N1", "A", "B", 700, 0.0, 900, 3), ("N1", "C", "B", 800, 0.0, 900, 40), ("N1", "B", "A", 930, 0.0, 1000, 0)]
    assert knock_on(spark, two_at_once) == {"B": (1, 1, 0.0, None)}
    not_known = [("N1", "A", "B", 800, 0.0, 900, 40), ("N1", "C", "B", 850, 0.0, 920, None), ("N1", "B", "A", 930, 50.0, 1000, 0),
                 ("", "A", "B", 800, 0.0, 900, 40), ("", "B", "A", 930, 0.0, 1000, 0), (None, "B", "A", 930, 0.0, 1000, 0)]
    assert knock_on(spark, not_known) == {"B": (1, 1, 1.0, None)}
    after_midnight = [("N1", "A", "B", 2300, 0.0, 30, 40), ("N1", "B", "A", 900, 0.0, 1000, 0)]
    assert knock_on(spark, after_midnight) == {"A": (1, 0, None, 0.0)}


def test_a_round_trip_is_not_its_own_inbound(spark):
    trip = ("N1", "B", "B", 900, 60.0, 900, 60)
    assert knock_on(spark, [trip]) == {}
    assert knock_on(spark, [("N1", "A", "B", 700, 0.0, 800, 2), trip]) == {"B": (1, 0, None, 1.0)}


def test_times_between_zones(spark):
    rows = [(1, 2, k, float(k), 10.0) for k in range(1, 11)] + [(2, 1, 5, None, -3.0), (2, 1, 0, 1.0, 1.0), (None, 1, 5, 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "pulocation_id int, dolocation_id int, m int, trip_distance double, fare_amount double")
    trips = trips.selectExpr("*", "timestamp_ntz'2024-05-01 23:55:00' as tpep_pickup_datetime",
                             "timestamp_ntz'2024-05-01 23:55:00' + make_interval(0, 0, 0, 0, 0, m) as tpep_dropoff_datetime")
    got = sorted(map(tuple, taxi.zone_trip_times(trips).collect()))
    assert got == [(1, 2, 10, 5.5, 9.0, 5.5, 10.0), (2, 1, 1, 5.0, 5.0, None, None)]


def test_changes_between_deliveries(spark):
    rows = [(1, "part.txt", "1|a|"), (1, "part.txt", "2|b|"), (1, "part.txt", "3|c|"), (1, "part.txt", "3|c|"),
            (3, "part.txt", "3|c|"), (3, "part.txt", "2|x|"), (3, "part.txt", "4|d|"), (3, "part.txt", "\\N|e|"),
            (3, "partsupp.txt", "1|1|x|"), (3, "partsupp.txt", "1|2|x|"), (3, "partsupp.txt", "1"), (7, "part.txt", "3|c|"),
            (7, "part.txt", "3|new|"), (7, "part.txt", "2|x|"), (7, "part.txt", "4|d|"), (7, "partsupp.txt", "1|2|x|")]
    lines = spark.createDataFrame(rows, "load_id long, file_name string, line string")
    got = set(map(tuple, bulkload.catalogue_changes(lines).collect()))
    assert got == {(3, "part.txt", "1", None, "removed"), (3, "part.txt", "2", None, "changed"),
                   (3, "part.txt", "4", None, "added"), (3, "partsupp.txt", "1", "1", "added"),
                   (3, "partsupp.txt", "1", "2", "added"), (7, "part.txt", "3", None, "changed"),
                   (7, "partsupp.txt", "1", "1", "removed")}
    assert bulkload.catalogue_changes(lines.limit(0)).count() == 0
