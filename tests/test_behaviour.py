"""Player analyses and supplier costs: reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans import bulkload


def test_cheapest_suppliers_match_reference_sql(spark, sf001, same_as_sql):
    same_as_sql(bulkload.cheapest_suppliers_from_folder(spark, sf001), bulkload.CHEAPEST_SUPPLIERS_SQL, sf001)


def at(day, hour, minute=0):
    return dt.datetime(2024, 5, day, hour, minute)
