"""Taxi-revenue marts: typed trip load, daily mart (plain and labelled), the
monthly tip report and the quarantine of lines that report cannot use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.numeric import format_fixed, scaled_round_half_even
from martlet.functions.parsing import parse_integer, parse_timestamp, strip_ws
from martlet.sources.sinks import write_csv, write_parquet
from martlet.sources.tables import read_table
from martlet.sources.trips import TRIP_NAMES, read_trip_csv, trips_from_lines

# Code dictionaries of the trip files (code -> name).
VENDOR_NAMES = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc"}
RATE_NAMES = {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester", 5: "Negotiated fare",
              6: "Group ride"}
PAYMENT_NAMES = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}


def _lookup(mapping: dict[int, str], code: Column) -> Column:
    """Name for an integer code from a fixed dictionary, NULL for unknown or NULL codes.

    A literal map keeps the lookup inside generated code; no join is needed.
    """
    literal = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.when(code.isNotNull(), F.try_element_at(literal, code))


def trip_lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_lines")


# --------------------------------------------------------------------------- typed load

def trips_csv_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows (file_name plus 18 columns) parsed from the raw trip lines."""
    return trips_from_lines(trip_lines_from_folder(spark, folder))


def run_trips_csv_load(spark: SparkSession, csv_path: str, result_path: str) -> None:
    """Parse all CSV files of a folder by position and store them partitioned by pickup month."""
    trips = read_trip_csv(spark, csv_path).withColumn(
        "pickup_month", F.date_format("tpep_pickup_datetime", "yyyy-MM")
    )
    write_parquet(trips, result_path, partition_by=("pickup_month",))


# --------------------------------------------------------------------------- daily mart

DAILY_KEYS = ["dt", "vendor_id", "payment_type", "ratecode_id"]
# Money is summed as decimals: exact, so the result does not depend on the order in
# which partial sums from different tasks (or stream batches) are combined.
MONEY = "decimal(38,6)"
# Sums of smaller amounts fit MONEY for 10^14 rows.
LARGE_AMOUNT = 1e18


def sum_parts(col: str) -> tuple[Column, Column]:
    """Decimal sum of a double column's amounts that MONEY holds, and double sum of all others."""
    value = F.col(col)
    fits = (F.abs(value) < LARGE_AMOUNT) & (value.try_cast(MONEY).cast("double") == value)
    return F.sum(F.when(fits, value.try_cast(MONEY))), F.sum(F.when(~fits, value))


def whole_sum(exact: Column, others: Column) -> Column:
    """The sum, as a double, of the two ``sum_parts``."""
    exact = exact.cast("double")
    return F.coalesce(exact + others, exact, others)


def exact_sum(col: str) -> Column:
    """Sum of a double column: exact for amounts that MONEY holds, plus a double sum of all others."""
    return whole_sum(*sum_parts(col))


def daily_measures(amount_sum: str, tip_sum: str, tip_count: str) -> list[Column]:
    """sum_amount and avg_tips (as doubles) from the sums and the tip count."""
    return [
        F.col(amount_sum).cast("double").alias("sum_amount"),
        F.try_divide(F.col(tip_sum).cast("double"), F.col(tip_count).cast("double")).alias("avg_tips"),
    ]


def daily_totals(trips: DataFrame) -> DataFrame:
    """Revenue and mean tip per pickup day, vendor text, payment type and rate code, in no order.

    Trips without a vendor are dropped; NULL day, payment or rate form groups.
    """
    daily = (
        trips.where(F.col("vendor_id").isNotNull())
        .groupBy(
            F.to_date("tpep_pickup_datetime").alias("dt"), "vendor_id", "payment_type", "ratecode_id"
        )
        .agg(exact_sum("total_amount").alias("_amount"), exact_sum("tip_amount").alias("_tips"),
             F.count("tip_amount").alias("_tip_count"))
    )
    return daily.select(*DAILY_KEYS, *daily_measures("_amount", "_tips", "_tip_count"))


def daily_trips(trips: DataFrame) -> DataFrame:
    """The daily totals by day descending (NULL last), then vendor."""
    return daily_totals(trips).orderBy(F.col("dt").desc_nulls_last(), F.col("vendor_id").asc_nulls_first())


def daily_trips_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trips(trips_csv_from_folder(spark, folder))


def label_daily_trips(daily: DataFrame) -> DataFrame:
    """Add rate, vendor and payment names; rows with any unknown code are dropped.

    Vendor text matches a code when it reads as that integer (``01`` is 1).
    """
    labelled = daily.select(
        *daily.columns,
        _lookup(RATE_NAMES, F.col("ratecode_id")).alias("rate_name"),
        _lookup(VENDOR_NAMES, parse_integer(F.col("vendor_id"), "int")).alias("vendor_name"),
        _lookup(PAYMENT_NAMES, F.col("payment_type")).alias("payment_name"),
    )
    return labelled.where(
        F.col("rate_name").isNotNull() & F.col("vendor_name").isNotNull() & F.col("payment_name").isNotNull()
    )


def daily_trips_labelled_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return label_daily_trips(daily_totals(trips_csv_from_folder(spark, folder)))


def run_daily_trips(spark: SparkSession, csv_path: str, result_path: str, labelled_path: str | None = None) -> None:
    """Write the daily mart and, optionally, its labelled form.

    The daily aggregate is cached because both outputs consume it; it is one
    row per day and code combination, far smaller than the trips.
    """
    daily = daily_trips(read_trip_csv(spark, csv_path)).cache()
    try:
        write_parquet(daily, result_path)
        if labelled_path:
            write_parquet(label_daily_trips(daily), labelled_path)
    finally:
        daily.unpersist()


def _typed_trips_sql(source: str = "trip_lines") -> str:
    def field(i: int) -> str:
        return f"nullif(f[{i + 1}], '')"

    def int_(i: int) -> str:
        return f"CASE WHEN regexp_full_match(trim({field(i)}), '[+-]?[0-9]+') THEN TRY_CAST(trim({field(i)}) AS INTEGER) END"

    def dbl(i: int) -> str:
        return (f"CASE WHEN regexp_full_match(trim({field(i)}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
                f"THEN TRY_CAST(trim({field(i)}) AS DOUBLE) END")

    def ts(i: int) -> str:
        return (f"CASE WHEN regexp_full_match({field(i)}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
                f"[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN try_strptime({field(i)}, '%Y-%m-%d %H:%M:%S') END")

    kinds = {"string": field, "int": int_, "double": dbl, "timestamp_ntz": ts}
    from martlet.sources.trips import TRIP_COLUMNS

    cols = ",\n  ".join(f"{kinds[k](i)} AS {n}" for i, (n, k) in enumerate(TRIP_COLUMNS))
    return f"SELECT file_name,\n  {cols}\nFROM (SELECT file_name, string_split(line, ',') AS f FROM {source} WHERE line_no >= 1)"


TYPED_TRIPS_SQL = _typed_trips_sql()


def _exact_sum_sql(col: str) -> str:
    fits = f"abs({col}) < 1e18 AND CAST(TRY_CAST({col} AS DECIMAL(38,6)) AS DOUBLE) = {col}"
    exact = f"CAST(sum(CASE WHEN {fits} THEN TRY_CAST({col} AS DECIMAL(38,6)) END) AS DOUBLE)"
    others = f"sum(CASE WHEN NOT ({fits}) THEN {col} END)"
    return f"coalesce({exact} + {others}, {exact}, {others})"


DAILY_TRIPS_SQL = f"""
WITH trips AS ({TYPED_TRIPS_SQL})
SELECT CAST(tpep_pickup_datetime AS DATE) AS dt, vendor_id, payment_type, ratecode_id,
       {_exact_sum_sql("total_amount")} AS sum_amount,
       {_exact_sum_sql("tip_amount")} / count(tip_amount) AS avg_tips
FROM trips WHERE vendor_id IS NOT NULL
GROUP BY ALL
"""

DAILY_TRIPS_LABELLED_SQL = f"""
WITH daily AS ({DAILY_TRIPS_SQL}),
vendor(id, name) AS (VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'VeriFone Inc')),
rate(id, name) AS (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                          (5, 'Negotiated fare'), (6, 'Group ride')),
payment(id, name) AS (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                             (6, 'Voided trip'))
SELECT d.*, r.name AS rate_name, v.name AS vendor_name, p.name AS payment_name
FROM daily d
JOIN rate r ON d.ratecode_id = r.id
JOIN vendor v ON CASE WHEN regexp_full_match(trim(d.vendor_id), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(d.vendor_id) AS INTEGER) END = v.id
JOIN payment p ON d.payment_type = p.id
"""


# --------------------------------------------------------------------------- monthly tips

def _line_checks(lines: DataFrame) -> DataFrame:
    """Split each raw line as the tip report does and evaluate its four checks."""
    fields = F.split(strip_ws(F.col("line")), ",", -1)
    payment = strip_ws(F.get(fields, 9))
    tip_text = strip_ws(F.get(fields, 13))
    return lines.select(
        "file_name", "line_no", "line",
        (F.size(fields) < 14).alias("short"),
        parse_timestamp(F.get(fields, 1)).alias("pickup"),
        payment.alias("payment_code"),
        payment.isin("1", "2", "3", "4", "5", "6").alias("payment_ok"),
        F.when(tip_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), tip_text.try_cast("double")).alias("tip"),
    )


# From here on doubles are too far apart to hold cents.
WHOLE_CENTS = 2.0**53 / 100


def reject_reason() -> Column:
    return (
        F.when(F.col("short"), F.lit("short"))
        .when(F.col("pickup").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("payment_ok"), F.lit("bad_payment"))
        .when(F.col("tip").isNull() | F.isnan("tip") | (F.abs("tip") == float("inf")), F.lit("bad_tip"))
    )


def monthly_tips(lines: DataFrame, year: int = 2020) -> DataFrame:
    """Mean tip per pickup month of ``year`` and payment type, as report text.

    Each tip is rounded to cents by its exact binary value before averaging;
    cents are summed as integers and the mean is printed with three decimals.
    Ordered by month, then payment code.
    """
    checked = _line_checks(lines).where(reject_reason().isNull())
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = checked.where((F.col("pickup") >= start) & (F.col("pickup") < end))
    huge = F.abs("tip") >= WHOLE_CENTS  # such a double has no cents to round
    per_month = in_year.groupBy(
        F.date_format("pickup", "yyyy-MM").alias("month"), F.col("payment_code").cast("int").alias("code")
    ).agg(F.sum(F.when(~huge, scaled_round_half_even(F.col("tip"), 2))).alias("cents"),
          F.sum(F.when(huge, F.col("tip") * 100)).alias("huge_cents"), F.count("*").alias("trips"))
    cents = F.coalesce(F.col("cents").cast("double"), F.lit(0.0)) + F.coalesce("huge_cents", F.lit(0.0))
    report = per_month.select(
        "month",
        "code",
        _lookup(PAYMENT_NAMES, F.col("code")).alias("payment_name"),
        format_fixed(cents / F.lit(100.0) / F.col("trips"), 3).alias("avg_tip"),
    )
    return report.orderBy("month", "code").select("month", "payment_name", "avg_tip")


def monthly_tips_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_tips(trip_lines_from_folder(spark, folder))


def run_monthly_tips(spark: SparkSession, text_path: str, report_path: str, year: int = 2020) -> None:
    """Read trip files as plain text and write the report as one headerless CSV file.

    The report has at most twelve months times six codes, so it is written
    from a single partition.
    """
    raw = spark.read.text(text_path).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    write_csv(monthly_tips(raw, year).coalesce(1), report_path)


# --------------------------------------------------------------------------- rejects

def trip_line_rejects(lines: DataFrame) -> DataFrame:
    """Every line the tip report cannot use, with the first check it fails."""
    checked = _line_checks(lines).withColumn("reason", reject_reason())
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def trip_line_rejects_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return trip_line_rejects(trip_lines_from_folder(spark, folder))


def run_trip_line_rejects(spark: SparkSession, folder: str, quarantine_path: str) -> None:
    write_parquet(trip_line_rejects(trip_lines_from_folder(spark, folder)), quarantine_path)


TRIP_LINE_REJECTS_SQL = """
WITH s AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), ',') AS f
  FROM trip_lines),
c AS (
  SELECT file_name, line_no, line, len(f) < 14 AS short,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup,
         trim(f[10]) IN ('1', '2', '3', '4', '5', '6') AS payment_ok,
         regexp_full_match(trim(f[14]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS tip_ok
  FROM s)
SELECT file_name, line_no,
       CASE WHEN short THEN 'short' WHEN pickup IS NULL THEN 'bad_timestamp'
            WHEN NOT payment_ok THEN 'bad_payment' ELSE 'bad_tip' END AS reason, line
FROM c WHERE short OR pickup IS NULL OR NOT payment_ok OR NOT tip_ok
"""

__all__ = ["TRIP_NAMES"]


# --------------------------------------------------------------------------- trips between zones

def zone_trip_times(trips: DataFrame) -> DataFrame:
    """Exact median duration, distance and fare of the trips from each zone to each other, and the duration that nine in
    ten trips don't exceed.

    Trips need both zones and a drop-off after the pickup. Negative fares are refunds or disputes and don't count.
    Percentiles keep one count per distinct value, so a pair of zones with very many trips is counted before the shuffle.
    """
    elapsed = F.expr("timestampdiff(MICROSECOND, tpep_pickup_datetime, tpep_dropoff_datetime)")
    known = trips.where("pulocation_id is not null and dolocation_id is not null").withColumn("minutes", elapsed / 6e7)
    return known.where("minutes > 0").groupBy("pulocation_id", "dolocation_id").agg(
        F.count("*").alias("trips"), F.median("minutes").alias("median_minutes"),
        F.expr("percentile_disc(0.9) within group (order by minutes)").alias("p90_minutes"),
        F.median("trip_distance").alias("median_distance"),
        F.median(F.when(F.col("fare_amount") >= 0, F.col("fare_amount"))).alias("median_fare"))


def zone_trip_times_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return zone_trip_times(trips_csv_from_folder(spark, folder))


ZONE_TRIP_TIMES_SQL = f"""
WITH trips AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS minutes FROM ({TYPED_TRIPS_SQL})
  WHERE pulocation_id IS NOT NULL AND dolocation_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT pulocation_id, dolocation_id, count(*) AS trips, median(minutes) AS median_minutes,
       quantile_disc(minutes, 0.9) AS p90_minutes, median(trip_distance) AS median_distance,
       median(fare_amount) FILTER (WHERE fare_amount >= 0) AS median_fare
FROM trips GROUP BY pulocation_id, dolocation_id
"""
