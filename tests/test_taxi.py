from __future__ import annotations

import datetime as dt

from martlet.plans import taxi
from martlet.sources.trips import read_trip_csv, read_trip_folder, trips_from_lines

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")


def line(vendor="1", pickup="2020-01-05 10:00:00", payment="1", rate="1", tip="1.00", total="10.00"):
    return f"{vendor},{pickup},{pickup},1,1.0,{rate},N,1,2,{payment},8.0,0,0.5,{tip},0,0.3,{total},2.5"


def lines_df(spark, lines, file_name="yellow_tripdata_2020-01.csv"):
    rows = [(file_name, 0, HEADER)] + [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_daily_trips_keeps_vendor_text_and_drops_null(spark):
    df = lines_df(spark, [line(vendor=""), line(vendor="x"), line(vendor="01"), line(vendor="1", total="-5.00"),
                          line(vendor="1", tip="")])
    got = {r["vendor_id"]: (r["sum_amount"], r["avg_tips"]) for r in taxi.daily_trips(trips_from_lines(df)).collect()}
    assert got == {"x": (10.0, 1.0), "01": (10.0, 1.0), "1": (5.0, 1.0)}


def test_daily_trips_order_date_desc_nulls_last(spark):
    df = lines_df(spark, [line(pickup="2020-01-05 10:00:00", vendor="2"), line(pickup="2020-02-30 10:00:00"),
                          line(pickup="2020-01-07 10:00:00", vendor="1"), line(pickup="2020-01-07 11:00:00", vendor="2")])
    got = [(r["dt"], r["vendor_id"]) for r in taxi.daily_trips(trips_from_lines(df)).collect()]
    assert got == [(dt.date(2020, 1, 7), "1"), (dt.date(2020, 1, 7), "2"), (dt.date(2020, 1, 5), "2"), (None, "1")]


def test_labelled_matches_integer_vendor_text_and_drops_unknown_codes(spark):
    df = lines_df(spark, [line(vendor="01"), line(vendor="x"), line(vendor="4"), line(rate="99"),
                          line(payment="0"), line(vendor="2", payment="2", rate="2")])
    got = sorted((r["vendor_id"], r["vendor_name"], r["payment_name"], r["rate_name"])
                 for r in taxi.label_daily_trips(taxi.daily_trips(trips_from_lines(df))).collect())
    assert got == [("01", "Creative Mobile Technologies, LLC", "Credit card", "Standard rate"),
                   ("2", "VeriFone Inc", "Cash", "JFK")]


def test_monthly_tips_dirty_lines_and_binary_rounding(spark):
    df = lines_df(spark, [
        line(tip="2.675"),                               # rounds to 2.67 by its binary value
        line(pickup="2020-1-5 9:5:1", tip="1.00"),      # unpadded timestamp kept
        line(payment=" 2 ", tip="-1.00"),                # code with spaces, negative tip kept
        line(payment="01"), line(tip=""), line(tip="nan"), line(pickup="2019-12-31 23:59:59"),
        line(pickup="2020-02-30 01:00:00"), "1,2020-01-05 10:00:00,short",
    ])
    got = [tuple(r) for r in taxi.monthly_tips(df).collect()]
    assert got == [("2020-01", "Credit card", "1.835"), ("2020-01", "Cash", "-1.000")]


def test_rejects_report_first_failing_check(spark):
    df = lines_df(spark, ["1,2,3", line(pickup="2020-02-30 01:00:00", payment="9"), line(payment="01"),
                          line(tip="nan"), line()])
    got = sorted((r["line_no"], r["reason"]) for r in taxi.trip_line_rejects(df).collect())
    assert got == [(0, "bad_timestamp"), (1, "short"), (2, "bad_timestamp"), (3, "bad_payment"), (4, "bad_tip")]


def test_csv_folder_reader_equals_line_parser(spark, scratch):
    body = [line(vendor="1"), line(vendor="x", tip="nan"), "2,2020-3-7 9:5:1,,", line() + ",extra,fields"]
    with open(f"{scratch}/yellow_tripdata_2020-01.csv", "w") as f:
        f.write("\n".join([HEADER] + body) + "\n")
    with open(f"{scratch}/yellow_tripdata_2020-02.csv", "w") as f:
        f.write("\n".join([HEADER.lower(), line(vendor="2")]) + "\n")
    from_files = read_trip_csv(spark, scratch).drop("file_name")
    lines = lines_df(spark, body).unionByName(lines_df(spark, [line(vendor="2")], "b").where("line_no > 0"))
    from_lines = trips_from_lines(lines).drop("file_name")
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_lines.collect()))


def test_taxi_marts_match_sql(spark, sf001, same_as_sql):
    same_as_sql(taxi.trips_csv_from_folder(spark, sf001), taxi.TYPED_TRIPS_SQL, sf001)
    same_as_sql(taxi.daily_trips_from_folder(spark, sf001), taxi.DAILY_TRIPS_SQL, sf001)
    same_as_sql(taxi.daily_trips_labelled_from_folder(spark, sf001), taxi.DAILY_TRIPS_LABELLED_SQL, sf001)
    same_as_sql(taxi.trip_line_rejects_from_folder(spark, sf001), taxi.TRIP_LINE_REJECTS_SQL, sf001)


def test_typed_load_and_tip_report_from_files(spark, scratch):
    body = [line(tip="2.675"), line(payment="2", tip="1.00"), line(pickup="2020-2-1 0:0:0", tip="0.10")]
    with open(f"{scratch}/yellow_tripdata_2020-01.csv", "w") as f:
        f.write("\n".join([HEADER] + body) + "\n")
    taxi.run_trips_csv_load(spark, scratch + "/yellow_tripdata_2020-01.csv", f"{scratch}/trips")
    stored = spark.read.parquet(f"{scratch}/trips")
    assert stored.count() == 3 and "pickup_month" in stored.columns
    taxi.run_monthly_tips(spark, scratch + "/yellow_tripdata_2020-01.csv", f"{scratch}/report")
    report = sorted(tuple(r) for r in spark.read.csv(f"{scratch}/report").collect())
    assert report == [("2020-01", "Cash", "1.000"), ("2020-01", "Credit card", "2.670"), ("2020-02", "Credit card", "0.100")]


def test_daily_totals_keep_huge_and_tiny_amounts(spark):
    rows = [("a", 1e33, 0.0000004), ("a", 5.5, 0.0000002), ("b", 0.1, None), ("b", 0.2, None), ("c", None, 1.0)]
    trips = spark.createDataFrame(rows, "vendor_id string, total_amount double, tip_amount double").selectExpr(
        "*", "TIMESTAMP_NTZ'2020-01-01 00:00:00' AS tpep_pickup_datetime", "1 AS payment_type", "1 AS ratecode_id")
    got = {r["vendor_id"]: (r["sum_amount"], r["avg_tips"]) for r in taxi.daily_totals(trips).collect()}
    assert got["a"][0] == 1e33 and abs(got["a"][1] - 0.0000003) < 1e-15
    assert got["b"] == (0.3, None) and got["c"] == (None, 1.0)


def test_folder_of_csv_files_keeps_every_line(spark, scratch):
    """Made-up files: blank lines, a repeated header text, odd line ends, many extra fields, and a file read in splits."""
    header = ",".join(f"h{i}" for i in range(18))
    texts = {"a.csv": f"{header}\n1,2020-01-02 03:04:05\n\n{header}\n\"2\"\r3\r\n4" + ",9" * 5000 + "\n", "b.csv": header,
             "large.csv": header + "\n" + "".join(f"{i % 7},2020-01-02 03:04:05,,1\n" for i in range(20_000))}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        trips = read_trip_folder(spark, scratch)
        assert trips.rdd.getNumPartitions() > 8
        counts = {r["file_name"]: r["count"] for r in trips.groupBy("file_name").count().collect()}
        vendors = [r[0] for r in trips.where("file_name = 'a.csv'").select("vendor_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
    assert counts == {"a.csv": 6, "large.csv": 20_000}
    assert sorted(map(str, vendors)) == sorted(["1", "None", "h0", '"2"', "3", "4"])
