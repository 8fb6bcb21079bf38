"""Bulk load of the six supplier-catalogue tables from pipe-delimited deliveries.

A delivery (``load_id``) holds one text file per table. Lines are split with
escape handling, checked against the table definitions, and loaded only if
every line of all six files is valid: validation runs before any table is
touched, so a bad delivery leaves the previous contents in place.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.operators.joins import broadcast_if_bounded
from martlet.session import new_folder
from martlet.sources.copytext import copy_fields, split_copy_fields
from martlet.sources.tables import read_table


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str  # int, decimal, char or varchar
    length: int | None = None

    @property
    def ddl_type(self) -> str:
        if self.kind == "int":
            return "INT"
        if self.kind == "decimal":
            return "DECIMAL(15,2)"
        return f"{self.kind.upper()}({self.length})"


def _spec(*cols: tuple) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(*c) for c in cols) + (ColumnSpec("n_emp", "char", 2),)


# Table definitions: columns in file order, each table ending in n_emp char(2)
# that takes the empty field after a line's trailing pipe. The first column is NOT NULL.
TABLE_SPECS: dict[str, tuple[ColumnSpec, ...]] = {
    "customer": _spec(("c_custkey", "int"), ("c_name", "varchar", 25), ("c_address", "varchar", 40),
                      ("c_nationkey", "int"), ("c_phone", "char", 15), ("c_acctbal", "decimal"),
                      ("c_mktsegment", "char", 10), ("c_comment", "varchar", 117)),
    "nation": _spec(("n_nationkey", "int"), ("n_name", "char", 25), ("n_regionkey", "int"),
                    ("n_comment", "varchar", 152)),
    "region": _spec(("r_regionkey", "int"), ("r_name", "char", 25), ("r_comment", "varchar", 152)),
    "part": _spec(("p_partkey", "int"), ("p_name", "varchar", 55), ("p_mfgr", "char", 25), ("p_brand", "char", 10),
                  ("p_type", "varchar", 25), ("p_size", "int"), ("p_container", "char", 10),
                  ("p_retailprice", "decimal"), ("p_comment", "varchar", 23)),
    "partsupp": _spec(("ps_partkey", "int"), ("ps_suppkey", "int"), ("ps_availqty", "int"),
                      ("ps_supplycost", "decimal"), ("ps_comment", "varchar", 199)),
    "supplier": _spec(("s_suppkey", "int"), ("s_name", "char", 25), ("s_address", "varchar", 40),
                      ("s_nationkey", "int"), ("s_phone", "char", 15), ("s_acctbal", "decimal"),
                      ("s_comment", "varchar", 101)),
}

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_15_2_TEXT = r"^[+-]?([0-9]{1,13}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
RULES = ["field_count", "null_key", "bad_integer", "bad_decimal", "too_long"]


def _table_of(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.txt$", "")


def _rule_checks(table: str, fields: Column) -> Column:
    """Array of the rules one line of ``table`` breaks (field_count alone if the count is wrong)."""
    specs = TABLE_SPECS[table]
    values = [F.get(fields, i) for i in range(len(specs))]
    bad_int = F.lit(False)
    bad_dec = F.lit(False)
    too_long = F.lit(False)
    for spec, v in zip(specs, values, strict=True):
        if spec.kind == "int":
            bad_int = bad_int | (v.isNotNull() & ~F.coalesce(v.rlike(INT_TEXT) & v.try_cast("int").isNotNull(),
                                                             F.lit(False)))
        elif spec.kind == "decimal":
            bad_dec = bad_dec | (v.isNotNull() & ~v.rlike(DECIMAL_15_2_TEXT))
        else:
            too_long = too_long | F.coalesce(F.char_length(v) > spec.length, F.lit(False))
    checks = [
        (values[0].isNull(), "null_key"),
        (bad_int, "bad_integer"),
        (bad_dec, "bad_decimal"),
        (too_long, "too_long"),
    ]
    rules = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())
    return F.when(F.size(fields) != len(specs), F.array(F.lit("field_count"))).otherwise(rules)


def line_violations(lines: DataFrame) -> DataFrame:
    """One row per (load line, broken rule); lines of unknown tables are not checked."""
    fields = split_copy_fields(F.col("line"))
    table = _table_of(F.col("file_name"))
    per_table = F.lit(None).cast("array<string>")
    for name in TABLE_SPECS:
        per_table = F.when(table == name, _rule_checks(name, fields)).otherwise(per_table)
    return lines.select("load_id", "file_name", "line_no", F.explode(per_table).alias("rule"))


def copy_text_parse_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return copy_fields(read_table(spark, folder, "copy_lines"))


def load_line_violations_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return line_violations(read_table(spark, folder, "copy_lines"))


def run_load_line_violations(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> None:
    """Quarantine every broken load line, apart from the tables, with the rules it breaks."""
    from martlet.sources.sinks import write_parquet

    broken = line_violations(lines).groupBy("load_id", "file_name", "line_no").agg(
        F.sort_array(F.collect_set("rule")).alias("rules"))
    write_parquet(lines.join(broken, ["load_id", "file_name", "line_no"]), quarantine_path)


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Rows of one table from its (valid) lines, typed; char columns padded to their length."""
    specs = TABLE_SPECS[table]
    fields = split_copy_fields(F.col("line"))
    cols = []
    for i, spec in enumerate(specs):
        v = F.get(fields, i)
        if spec.kind == "int":
            cols.append(v.cast("int").alias(spec.name))
        elif spec.kind == "decimal":
            cols.append(v.cast("decimal(15,2)").alias(spec.name))
        elif spec.kind == "char":
            cols.append(F.rpad(v, spec.length, " ").alias(spec.name))
        else:
            cols.append(v.alias(spec.name))
    return lines.where(_table_of(F.col("file_name")) == table).select(*cols)


def delivery_report(lines: DataFrame, load_id: int) -> DataFrame:
    """Status of loading delivery ``load_id``: per table its rows, invalid lines and status.

    All six tables are loaded only if no line of the delivery is invalid.
    """
    spark = lines.sparkSession
    delivery = lines.where(F.col("load_id") == F.lit(load_id))
    tables = spark.createDataFrame([(t,) for t in TABLE_SPECS], "table_name string")
    line_counts = delivery.groupBy(_table_of(F.col("file_name")).alias("table_name")).agg(
        F.count("*").alias("line_count")
    )
    bad_lines = (
        line_violations(delivery)
        .select("file_name", "line_no")
        .distinct()
        .groupBy(_table_of(F.col("file_name")).alias("table_name"))
        .agg(F.count("*").alias("invalid_lines"))
    )
    per_table = (
        tables.join(line_counts, "table_name", "left")
        .join(bad_lines, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
            F.coalesce("invalid_lines", F.lit(0).cast("bigint")).alias("invalid"),
        )
    )
    total_invalid = F.sum("invalid").over(Window.partitionBy())  # six rows
    loaded = total_invalid == 0
    return per_table.select(
        "table_name",
        F.when(loaded, F.lit("loaded")).otherwise(F.lit("unchanged")).alias("status"),
        F.when(loaded, F.col("line_count")).otherwise(F.lit(0).cast("bigint")).alias("rows"),
        F.col("invalid"),
    )


def latest_delivery(lines: DataFrame) -> int | None:
    """The greatest load_id, or None without any lines."""
    return lines.agg(F.max("load_id")).first()[0]


def latest_valid_delivery(lines: DataFrame) -> int | None:
    """The greatest load_id without an invalid line, or None if there is none."""
    bad = line_violations(lines).select("load_id").distinct()
    return latest_delivery(lines.select("load_id").distinct().join(bad, "load_id", "left_anti"))


def catalogue_changes(lines: DataFrame) -> DataFrame:
    """What each delivery adds, changes and removes against the one before, file by file and key by key.

    The key is a line's first field, in partsupp.txt its first two. A key has changed if the deliveries' sets of lines
    with it differ. Every line is compared with its own copy in the other delivery, so a key with very many lines is
    spread over tasks.
    """
    fields = split_copy_fields(F.col("line"))
    paired = F.col("file_name") == "partsupp.txt"
    keyed = lines.select("load_id", "file_name", "line", F.get(fields, 0).alias("key_1"),
                         F.when(paired, F.get(fields, 1)).alias("key_2"))
    keyed = keyed.where(F.col("key_1").isNotNull() & (~paired | F.col("key_2").isNotNull()))
    in_order = Window.orderBy("load_id")  # a row per delivery
    loads = lines.select("load_id").distinct().select(
        "load_id", F.lead("load_id").over(in_order).alias("next"), (F.row_number().over(in_order) == 1).alias("first"))
    sides = F.array(F.struct(F.when(~F.col("first"), F.col("load_id")).alias("load_id"), F.lit(True).alias("new")),
                    F.struct(F.col("next").alias("load_id"), F.lit(False).alias("new")))
    roles = loads.select(F.col("load_id").alias("of"), F.explode(sides).alias("role")).select("of", "role.*").dropna()
    compared = keyed.withColumnRenamed("load_id", "of").join(broadcast_if_bounded(roles), "of")
    key = ["load_id", "file_name", "key_1", "key_2"]
    by_line = compared.groupBy(*key, "line").agg(F.bool_or("new").alias("new"), F.bool_or(~F.col("new")).alias("old"))
    by_key = by_line.groupBy(*key).agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"),
                                       F.bool_or(F.col("new") != F.col("old")).alias("differs"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return by_key.where("differs").select(*key, change.alias("change"))


def catalogue_changes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_changes(read_table(spark, folder, "copy_lines"))


def cheapest_suppliers(tables: dict[str, DataFrame]) -> DataFrame:
    """Per part and region: the supplier with the lowest cost (the smallest key on ties), that cost, and all suppliers.

    Takes partsupp, supplier, nation and region. Offers without a cost, or whose supplier has no region, don't count.
    """
    offers = tables["partsupp"].where("ps_supplycost IS NOT NULL").groupBy("ps_partkey", "ps_suppkey").agg(
        F.min("ps_supplycost").alias("cost"))
    places = tables["supplier"].join(tables["nation"], F.col("s_nationkey") == F.col("n_nationkey")).join(
        tables["region"], F.col("n_regionkey") == F.col("r_regionkey")).select("s_suppkey", F.rtrim("r_name").alias("region")).distinct()
    found = offers.join(places, F.col("ps_suppkey") == F.col("s_suppkey"))
    best = found.groupBy("region", F.col("ps_partkey").alias("part_key")).agg(
        F.min(F.struct("cost", "s_suppkey")).alias("best"), F.count("*").alias("suppliers"))
    return best.select("region", "part_key", F.col("best.s_suppkey").alias("supplier_key"), F.col("best.cost").alias("min_cost"), "suppliers")


def cheapest_suppliers_from_folder(spark: SparkSession, folder: str, load_id: int | None = None) -> DataFrame:
    """``cheapest_suppliers`` of one delivery (default: the latest without an invalid line)."""
    lines = read_table(spark, folder, "copy_lines")
    load_id = latest_valid_delivery(lines) if load_id is None else load_id
    delivery = lines.where(F.col("load_id") == F.lit(load_id))
    return cheapest_suppliers({table: typed_rows(delivery, table) for table in ("partsupp", "supplier", "nation", "region")})


def reload_tables_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest delivery into the tables of a new database in the shared folder; the report of that load."""
    lines = read_table(spark, folder, "copy_lines")
    location = new_folder(spark, "catalog")
    database = f"catalog_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return reload_tables(spark, lines, latest_delivery(lines), database)


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the six tables if they do not exist yet.

    Each is a view of the load that ``current_load`` names last, over a Parquet table (``<table>_loads``) that holds
    the rows of every load. One new row in ``current_load`` therefore switches all six at once.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.current_load (written_at BIGINT, load STRING) USING parquet")
    for table, specs in TABLE_SPECS.items():
        if spark.catalog.tableExists(f"{database}.{table}"):
            if spark.catalog.getTable(f"{database}.{table}").tableType != "VIEW":
                raise ValueError(f"{database}.{table} is a table of its own, which can't be switched with the others")
            continue
        cols = ", ".join(f"{s.name} {s.ddl_type}" for s in specs)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table}_loads ({cols}, load STRING) USING parquet "
                  "PARTITIONED BY (load)")
        spark.sql(f"CREATE VIEW {database}.{table} AS SELECT {', '.join(s.name for s in specs)} "
                  f"FROM {database}.{table}_loads "
                  f"WHERE load = (SELECT max_by(load, written_at) FROM {database}.current_load)")


def reload_tables(spark: SparkSession, lines: DataFrame, load_id: int | None, database: str) -> DataFrame:
    """Create the tables if missing, then replace all six from one delivery, or none.

    Every line of the delivery is validated first. Only when no line breaks a
    rule are its rows written, next to those of earlier loads; the tables show
    them all at once when the last one is complete, and keep their contents if
    anything fails before. A rerun with the same delivery produces the same
    tables. Returns the report, with the rows counted in what was written.
    """
    create_tables(spark, database)
    if load_id is None:  # nothing was delivered
        return spark.createDataFrame([(t, "unchanged", 0, 0) for t in TABLE_SPECS], "table_name string, status string, rows long, invalid long")
    delivery = lines.where(F.col("load_id") == F.lit(load_id)).cache()
    try:
        report = delivery_report(delivery, load_id)
        rows = [r.asDict() for r in report.collect()]  # six rows
        if all(r["status"] == "loaded" for r in rows):
            load = uuid.uuid4().hex
            for table in TABLE_SPECS:
                typed_rows(delivery, table).withColumn("load", F.lit(load)).write.insertInto(f"{database}.{table}_loads")
            for r in rows:
                written = spark.table(f"{database}.{r['table_name']}_loads").where(F.col("load") == load).count()
                if written != r["rows"]:
                    raise RuntimeError(f"{r['table_name']}: {written} of {r['rows']} rows were written")
            switch = spark.createDataFrame([(time.time_ns(), load)], "written_at bigint, load string")
            switch.coalesce(1).write.insertInto(f"{database}.current_load")
        return spark.createDataFrame([tuple(r.values()) for r in rows], report.schema)
    finally:
        delivery.unpersist()


# --------------------------------------------------------------------------- SQL checks (DuckDB)

_SPLIT_SQL = (
    "list_transform(string_split(regexp_replace(regexp_replace(line, '\\\\\\\\', chr(57344), 'g'), "
    "'\\\\[|]', chr(57345), 'g'), '|'), lambda x: CASE WHEN x = '\\N' THEN NULL "
    "ELSE replace(replace(x, chr(57345), '|'), chr(57344), '\\') END)"
)

COPY_TEXT_PARSE_SQL = f"""
SELECT load_id, file_name, line_no, CAST(generate_subscripts(f, 1) AS INTEGER) AS field_no, unnest(f) AS value
FROM (SELECT load_id, file_name, line_no, {_SPLIT_SQL} AS f FROM copy_lines)
"""


def _violations_sql() -> str:
    parts = []
    for table, specs in TABLE_SPECS.items():
        def v(i: int) -> str:
            return f"f[{i + 1}]"

        ints = " OR ".join(
            f"({v(i)} IS NOT NULL AND NOT coalesce(regexp_full_match({v(i)}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({v(i)} AS INTEGER) IS NOT NULL, false))"
            for i, s in enumerate(specs) if s.kind == "int") or "false"
        decs = " OR ".join(
            f"({v(i)} IS NOT NULL AND NOT regexp_full_match({v(i)}, '[+-]?([0-9]{{1,13}}([.][0-9]{{0,2}})?|[.][0-9]{{1,2}})'))"
            for i, s in enumerate(specs) if s.kind == "decimal") or "false"
        longs = " OR ".join(
            f"coalesce(length({v(i)}) > {s.length}, false)" for i, s in enumerate(specs) if s.length) or "false"
        parts.append(f"""
SELECT load_id, file_name, line_no, unnest(CASE WHEN len(f) <> {len(specs)} THEN ['field_count']
  ELSE list_filter([CASE WHEN f[1] IS NULL THEN 'null_key' END, CASE WHEN {ints} THEN 'bad_integer' END,
                    CASE WHEN {decs} THEN 'bad_decimal' END, CASE WHEN {longs} THEN 'too_long' END],
                   lambda x: x IS NOT NULL) END) AS rule
FROM (SELECT load_id, file_name, line_no, {_SPLIT_SQL} AS f FROM copy_lines WHERE file_name = '{table}.txt')""")
    return "\nUNION ALL".join(parts)


LOAD_LINE_VIOLATIONS_SQL = _violations_sql()


def _fields_sql(table: str, columns: dict[int, str]) -> str:
    picked = ", ".join(f"f[{i}] AS {name}" for i, name in columns.items())
    return f"(SELECT {picked} FROM (SELECT load_id, file_name, {_SPLIT_SQL} AS f FROM good) WHERE file_name = '{table}.txt')"


CHEAPEST_SUPPLIERS_SQL = f"""
WITH good AS (SELECT * FROM copy_lines WHERE load_id = (
  SELECT max(load_id) FROM copy_lines WHERE load_id NOT IN (SELECT load_id FROM ({LOAD_LINE_VIOLATIONS_SQL})))),
o AS (SELECT DISTINCT rtrim(r.name, ' ') AS region, p.part::INT AS part_key, s.supp::INT AS supplier_key, p.cost::DECIMAL(15,2) AS cost
      FROM {_fields_sql("partsupp", {1: "part", 2: "supp", 4: "cost"})} p
      JOIN {_fields_sql("supplier", {1: "supp", 4: "nation"})} s ON p.supp::INT = s.supp::INT
      JOIN {_fields_sql("nation", {1: "nation", 3: "region"})} n ON s.nation::INT = n.nation::INT
      JOIN {_fields_sql("region", {1: "region", 2: "name"})} r ON n.region::INT = r.region::INT WHERE p.cost IS NOT NULL)
SELECT region, part_key, arg_min(supplier_key, (cost, supplier_key)) AS supplier_key, min(cost) AS min_cost,
       count(DISTINCT supplier_key) AS suppliers FROM o GROUP BY region, part_key
"""

CATALOGUE_CHANGES_SQL = f"""
WITH loads AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS before FROM (SELECT DISTINCT load_id FROM copy_lines)),
fields AS (SELECT load_id, file_name, line, {_SPLIT_SQL} AS f FROM copy_lines),
keyed AS (
  SELECT load_id, file_name, f[1] AS key_1, CASE WHEN file_name = 'partsupp.txt' THEN f[2] END AS key_2,
         list_sort(list(DISTINCT line)) AS lines
  FROM fields WHERE f[1] IS NOT NULL AND (file_name <> 'partsupp.txt' OR f[2] IS NOT NULL) GROUP BY ALL),
new AS (SELECT l.load_id AS at, k.* FROM keyed k JOIN loads l ON k.load_id = l.load_id WHERE l.before IS NOT NULL),
old AS (SELECT l.load_id AS at, k.* FROM keyed k JOIN loads l ON k.load_id = l.before)
SELECT coalesce(n.at, o.at) AS load_id, coalesce(n.file_name, o.file_name) AS file_name,
       coalesce(n.key_1, o.key_1) AS key_1, coalesce(n.key_2, o.key_2) AS key_2,
       CASE WHEN o.at IS NULL THEN 'added' WHEN n.at IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new n FULL JOIN old o ON n.at = o.at AND n.file_name = o.file_name AND n.key_1 = o.key_1
  AND n.key_2 IS NOT DISTINCT FROM o.key_2
WHERE n.lines IS DISTINCT FROM o.lines
"""
