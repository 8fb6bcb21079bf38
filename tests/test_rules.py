from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martlet.plans.rules import attribute_sessions, price_purchase, promo_eligibility

T = dt.datetime(2024, 3, 10, 12, 0, 0)
PLAYER_DDL = ("user_id bigint, nickname string, email string, registration_date date, country string, "
              "birth_date date, gender string, rank int, silver_balance bigint, gold_balance bigint, "
              "changed_at timestamp_ntz, seq bigint, loaded_at timestamp_ntz")
ITEM_DDL = ("item_id bigint, group_id bigint, name string, rarity_level string, price_silver decimal(15,2), "
            "price_gold decimal(15,2), changed_at timestamp_ntz, seq bigint")
PROMO_DDL = ("promo_id bigint, group_id bigint, name string, start_date date, end_date date, discount int, "
             "discount_type string, target_country string, target_rank int, target_account_age int")
PURCHASE_DDL = ("purchase_id bigint, user_id bigint, item_id bigint, amount int, purchase_type string, "
                "purchase_date timestamp_ntz, loaded_at timestamp_ntz")


def inputs(spark):
    players = spark.createDataFrame([
        (1, "a", "a@x", dt.date(2023, 3, 11), "Falmora", None, "male", 3, 0, 0, dt.datetime(2023, 3, 11), 1,
         dt.datetime(2023, 3, 11)),
    ], PLAYER_DDL)
    items = spark.createDataFrame([
        (10, 4, "Sword", "rare", Decimal("3.33"), None, dt.datetime(2020, 1, 1), 1),
        (11, 4, "Shield", "rare", Decimal("2.00"), Decimal("1.00"), dt.datetime(2020, 1, 1), 2),
    ], ITEM_DDL)
    promos = spark.createDataFrame([
        (100, 4, "all", dt.date(2024, 3, 1), dt.date(2024, 3, 10), 15, "silver", None, None, None),   # last day
        (101, 4, "rank", dt.date(2024, 3, 1), dt.date(2024, 3, 31), 15, "both", "Falmora", 3, 365),    # minimums met
        (102, 4, "too young", dt.date(2024, 3, 1), dt.date(2024, 3, 31), 50, "both", None, None, 366),
        (103, 5, "other group", dt.date(2024, 3, 1), dt.date(2024, 3, 31), 50, "both", None, None, None),
    ], PROMO_DDL)
    purchases = spark.createDataFrame([
        (1000, 1, 10, 3, "silver", T, T), (1000, 1, 10, 3, "silver", T, T),   # repeated row
        (1001, 1, 10, 1, "gold", T, T),                                       # no gold price
        (1002, 1, 99, 1, "silver", T, T),                                     # unknown item
        (1003, 2, 11, 2, "gold", T, T),                                       # unknown player
    ], PURCHASE_DDL)
    return purchases, items, promos, players


def test_eligibility_targets_and_boundaries(spark):
    purchases, items, promos, players = inputs(spark)
    got = sorted(tuple(r) for r in promo_eligibility(purchases, items, promos, players).collect())
    assert got == [(1000, 100), (1000, 101), (1001, 100), (1001, 101), (1003, 100)]


def test_price_uses_best_discount_lowest_id_and_exact_rounding(spark):
    purchases, items, promos, players = inputs(spark)
    got = {r["purchase_id"]: (r["promo_id"], r["unit_price"], r["total_price"])
           for r in price_purchase(purchases, items, promos, players).collect()}
    # 3 * 3.33 * 85 / 100 = 8.4915 -> 8.49 ; equal discounts 15/15 -> lower promo id
    assert got[1000] == (100, Decimal("3.33"), Decimal("8.49"))
    assert got[1001] == (101, None, None)          # promotion chosen even without a price
    assert got[1002] == (None, None, None)
    assert got[1003] == (None, Decimal("1.00"), Decimal("2.00"))


def test_session_attribution_outside_overlapping_and_open(spark):
    sessions = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), "PvE", "mobile"),
        (1, dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 1, 1, 10, 45), "PvP", None),   # overlaps
        (2, dt.datetime(2024, 1, 1, 10), None, "PvE", "console"),                             # open
    ], "user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, game_mode string, platform string")
    payments = spark.createDataFrame([
        (1, 1, dt.datetime(2024, 1, 1, 10, 40)), (2, 1, dt.datetime(2024, 1, 1, 10, 50)),
        (3, 1, dt.datetime(2024, 1, 1, 12)), (4, 2, dt.datetime(2024, 1, 2, 9)), (5, 2, dt.datetime(2024, 1, 2, 11)),
        (6, 3, dt.datetime(2024, 1, 1, 10)),
    ], "payment_id bigint, user_id bigint, payment_date timestamp_ntz")
    got = {r["payment_id"]: (r["platform"], r["game_mode"]) for r in attribute_sessions(payments, sessions).collect()}
    assert got == {1: ("unknown", "PvP"), 2: ("unknown", "unknown"), 3: ("unknown", "unknown"),
                   4: ("console", "PvE"), 5: ("unknown", "unknown"), 6: ("unknown", "unknown")}
