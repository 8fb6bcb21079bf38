from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from martlet.plans import bulkload
from martlet.sources.copytext import copy_fields, split_copy_fields


def copy_df(spark, rows):
    return spark.createDataFrame(rows, "load_id bigint, file_name string, line_no bigint, line string")


def test_split_honours_null_marker_and_escapes(spark):
    df = spark.createDataFrame([("1|\\N|a\\|b|c\\\\|\\\\N|x\\N||",)], "line string")
    got = df.select(split_copy_fields(F.col("line"))).first()[0]
    assert got == ["1", None, "a|b", "c\\", "\\N", "x\\N", "", ""]


def test_copy_fields_one_row_per_field(spark):
    out = copy_fields(copy_df(spark, [(1, "region.txt", 1, "0|R|c|")]))
    assert [(r["field_no"], r["value"]) for r in out.orderBy("field_no").collect()] == [
        (1, "0"), (2, "R"), (3, "c"), (4, "")]


def test_violations_one_row_per_broken_rule(spark):
    rows = [
        (1, "region.txt", 1, "0|REGION 0|ok|"),
        (1, "region.txt", 2, "\\N|" + "X" * 26 + "|c|"),        # null key and too long
        (1, "region.txt", 3, "1|R|"),                           # wrong field count only
        (1, "partsupp.txt", 1, "1|2|3000000000|12345678901234.00|c|"),  # int overflow, 14 integer digits
        (1, "partsupp.txt", 2, "1|2|3|1.234|c|"),              # three decimals
        (1, "partsupp.txt", 3, "1|2|x|-5.5|c|"),               # not an integer
        (1, "region.txt", 4, "0|REGION 0|dup key is fine|"),
    ]
    got = sorted((r["file_name"], r["line_no"], r["rule"]) for r in
                 bulkload.line_violations(copy_df(spark, rows)).collect())
    assert got == [("partsupp.txt", 1, "bad_decimal"), ("partsupp.txt", 1, "bad_integer"),
                   ("partsupp.txt", 2, "bad_decimal"), ("partsupp.txt", 3, "bad_integer"),
                   ("region.txt", 2, "null_key"), ("region.txt", 2, "too_long"), ("region.txt", 3, "field_count")]


def delivery(load_id, region_name="REGION 0", bad=False):
    rows = [(load_id, "region.txt", 1, f"0|{region_name}|c|"), (load_id, "region.txt", 2, "0|dup|c \\| d|"),
            (load_id, "nation.txt", 1, "0|N|0|\\N|"), (load_id, "customer.txt", 1, "1|C|A|0|P|1.50|SEG|c|"),
            (load_id, "part.txt", 1, "1|P|M|B|T|5|C|2.00|c|"), (load_id, "partsupp.txt", 1, "1|1|5|3.25||"),
            (load_id, "supplier.txt", 1, "1|S|A|0|P|1.00|c|")]
    if bad:
        rows.append((load_id, "supplier.txt", 2, "\\N|S|A|0|P|1.00|c|"))
    return rows


def test_reload_all_or_nothing_and_repeatable(spark, scratch):
    db = f"load_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    lines = copy_df(spark, delivery(1) + delivery(2, "CHANGED", bad=True))

    report = {r["table_name"]: tuple(r)[1:] for r in bulkload.reload_tables(spark, lines, 1, db).collect()}
    assert report["region"] == ("loaded", 2, 0) and report["partsupp"] == ("loaded", 1, 0)
    region = spark.table(f"{db}.region").orderBy("r_name").collect()
    assert region[0]["r_name"] == "REGION 0".ljust(25) and region[1]["r_comment"] == "c | d"
    assert spark.table(f"{db}.nation").first()["n_comment"] is None
    assert spark.table(f"{db}.partsupp").first()["ps_comment"] == ""
    assert spark.table(f"{db}.region").first()["n_emp"] == "  "

    failed = {r["table_name"]: tuple(r)[1:] for r in bulkload.reload_tables(spark, lines, 2, db).collect()}
    assert failed["supplier"] == ("unchanged", 0, 1) and failed["region"] == ("unchanged", 0, 0)
    assert sorted(r["r_name"].strip() for r in spark.table(f"{db}.region").collect()) == ["REGION 0", "dup"]

    bulkload.reload_tables(spark, lines, 1, db)
    assert spark.table(f"{db}.region").count() == 2 and spark.table(f"{db}.customer").count() == 1


def test_failed_reload_changes_no_table(spark, scratch, monkeypatch):
    db = f"load_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    lines = copy_df(spark, delivery(1) + delivery(2, "CHANGED") + [(2, "customer.txt", 2, "2|C|A|0|P|1.50|SEG|c|")])
    bulkload.reload_tables(spark, lines, 1, db)
    whole = bulkload.typed_rows

    def fail_at_third(frame, table):
        if table == list(bulkload.TABLE_SPECS)[2]:
            raise OSError("disk full")
        return whole(frame, table)

    monkeypatch.setattr(bulkload, "typed_rows", fail_at_third)
    with pytest.raises(OSError, match="disk full"):
        bulkload.reload_tables(spark, lines, 2, db)
    assert spark.table(f"{db}.customer").count() == 1
    monkeypatch.undo()
    bulkload.reload_tables(spark, lines, 2, db)
    assert spark.table(f"{db}.customer").count() == 2
    assert "CHANGED" in {r["r_name"].strip() for r in spark.table(f"{db}.region").collect()}


def test_reload_from_folder_fills_tables(spark, scratch):
    copy_df(spark, delivery(1) + delivery(2, "LATEST")).write.parquet(f"{scratch}/copy_lines.parquet")
    before = {d.name for d in spark.catalog.listDatabases()}
    report = {r["table_name"]: r["rows"] for r in bulkload.reload_tables_from_folder(spark, scratch).collect()}
    (db,) = {d.name for d in spark.catalog.listDatabases()} - before
    assert report == {t: spark.table(f"{db}.{t}").count() for t in bulkload.TABLE_SPECS}
    assert "LATEST" in {r["r_name"].strip() for r in spark.table(f"{db}.region").collect()}


def test_bulkload_queries_match_sql(spark, sf001, same_as_sql):
    same_as_sql(bulkload.copy_text_parse_from_folder(spark, sf001), bulkload.COPY_TEXT_PARSE_SQL, sf001)
    same_as_sql(bulkload.load_line_violations_from_folder(spark, sf001), bulkload.LOAD_LINE_VIOLATIONS_SQL, sf001)
