"""Jobs over tables without rows: a new game, or a delivery that hasn't come."""

from __future__ import annotations

import pytest

from martlet.plans import bulkload, kimball, ltv
from tests.conftest import TABLES


@pytest.fixture(scope="module")
def nothing(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    ltv.ltv_prediction_from_folder,
     bulkload.cheapest_suppliers_from_folder])
def test_no_rows_in_no_rows_out(spark, nothing, query):
    assert query(spark, nothing).count() == 0


def test_loads_without_rows(spark, nothing):
    assert {r["row_count"] for r in kimball.kimball_load_from_folder(spark, nothing).collect()} == {0}
    report = bulkload.reload_tables_from_folder(spark, nothing).collect()
    assert len(report) == 6 and {r["status"] for r in report} == {"unchanged"}


def test_players_without_payments_are_predicted_zero(spark, nothing, data_root, scratch):
    for name in TABLES:
        source = nothing if name == "payments" else f"{data_root}/sf0.001"
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = ltv.ltv_prediction_from_folder(spark, scratch).collect()
    assert rows and {tuple(r)[1:] for r in rows} == {(0, 0.0, 0.0)}
