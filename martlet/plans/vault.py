"""Data Vault model of the online game: eight hubs, five links, nine
satellites and a point-in-time table for players.

Business keys follow the model: players by email, items by name, promotions
by (name, start date), reference hubs by name or code. Hash keys depend only
on business keys, hubs and links are append-only, and satellites version
attributes per business key. The ``*_content`` functions return the business
content of each table; ``vault_tables`` adds hash keys, ``load_dttm`` and
``source_id`` for storage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import sqlcheck as _sql
from martlet.functions.keys import hash_key
from martlet.operators.dedupe import earliest_per_key, latest_per_key
from martlet.operators.history import VALID_FROM, VALID_TO, asof_lookup, collapse_versions, version_starts
from martlet.operators.joins import broadcast_if_bounded
from martlet.operators.sequence import busiest, fill_from_neighbours, running_total, time_bucket
from martlet.plans.kimball import GameTables, dim_item_history, fact_game_session, fact_payment, row_counts
from martlet.plans.rules import item_version_at, priced_purchases
from martlet.session import new_folder, stored
from martlet.sources.sinks import write_append_only

# Hub key of the placeholder promotion linked to purchases without one.
NO_PROMO_KEY = "0" * 64

USER_INFO_ATTRS = ["nickname", "registration_date", "country", "birth_date", "gender"]
USER_BALANCE_ATTRS = ["silver_balance", "gold_balance"]
USER_PROGRESS_ATTRS = ["rank"]
ITEM_INFO_ATTRS = ["rarity_level", "price_silver", "price_gold"]
PROMO_INFO_ATTRS = ["end_date", "discount", "discount_type", "target_country", "target_rank", "target_account_age"]

# Reference hubs: hub table, lookup kind, and the session column adding values to it.
REFERENCE_HUBS = [
    ("hub_payment_method", "payment_method", None),
    ("hub_currency", "currency", None),
    ("hub_game_mode", "game_mode", "game_mode"),
    ("hub_platform", "platform", "platform"),
    ("hub_item_group", "item_group", None),
]


# --------------------------------------------------------------------------- shared lookups

#: From when on the earliest known email of a player holds.
BEGINNING = dt.datetime(1, 1, 1)


def email_periods(player_changes: DataFrame, spread: Column | None = None) -> DataFrame:
    """When each email of a player began to hold: few rows, as most changes leave the email alone.

    The earliest row's email holds from the beginning of time, so one as-of
    lookup finds it too and a busy player's events are never joined on user_id.
    ``spread`` (here and below) tells the busiest players or emails from the
    others, see ``sequence.busiest``; default: any may be busy.
    """
    changed = version_starts(player_changes, ["user_id"], "changed_at", "seq", ["email"], spread=spread)
    first = earliest_per_key(player_changes, ["user_id"], ["changed_at", "seq"], ["email"]).select(
        "user_id", F.lit(BEGINNING).cast("timestamp_ntz").alias(VALID_FROM), "email")
    return changed.unionByName(first)


def email_at(events: DataFrame, emails: DataFrame, ts: str, spread: Column | None = None) -> DataFrame:
    """Add the player's email at ``ts`` from the ``email_periods``: from the row with the greatest (changed_at, seq)
    at or before it, else from the player's earliest row; NULL for unknown players.
    """
    found = asof_lookup(events, emails.withColumnRenamed("email", "_email_then"), ["user_id"], ts, VALID_FROM, ["_email_then"],
                        spread=spread)
    return found.withColumnRenamed("_email_then", "email")


def _lookup(game_lookups: DataFrame, kind: str, key: str, name: str) -> DataFrame:
    rows = game_lookups.where(F.col("kind") == kind).groupBy("id").agg(F.max("name").alias("name"))
    return broadcast_if_bounded(rows.select(F.col("id").alias(key), F.col("name").alias(name)))


# --------------------------------------------------------------------------- hubs

def hub_user_content(player_changes: DataFrame) -> DataFrame:
    """Distinct non-NULL emails (exact text) with the first time each was seen."""
    return player_changes.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("changed_at").alias("first_seen"))


def hub_item_content(item_changes: DataFrame) -> DataFrame:
    return item_changes.groupBy("name").agg(F.min("changed_at").alias("first_seen"))


def hub_promo_content(promos: DataFrame) -> DataFrame:
    return promos.select("name", "start_date").distinct()


def reference_hubs_content(game_lookups: DataFrame, game_sessions: DataFrame) -> DataFrame:
    """(hub, business_key) of the five reference hubs: lookup names plus values seen in sessions."""
    kinds = {kind: hub for hub, kind, _ in REFERENCE_HUBS}
    mapping = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])
    from_lookups = game_lookups.where(F.col("kind").isin(*kinds)).select(
        F.element_at(mapping, F.col("kind")).alias("hub"), F.col("name").alias("business_key"))
    seen = game_sessions.select(
        F.explode(F.array(
            F.struct(F.lit("hub_game_mode").alias("hub"), F.col("game_mode").alias("business_key")),
            F.struct(F.lit("hub_platform").alias("hub"), F.col("platform").alias("business_key")),
        )).alias("v")).select("v.*").where(F.col("business_key").isNotNull())
    return from_lookups.unionByName(seen).distinct()


# --------------------------------------------------------------------------- links

def vault_links_content(item_changes: DataFrame, promos: DataFrame, game_lookups: DataFrame) -> DataFrame:
    """Item-to-group and promotion-to-group pairs by business keys; unknown groups left out."""
    groups = _lookup(game_lookups, "item_group", "_gid", "group_name")
    items = item_changes.join(groups, F.col("group_id") == F.col("_gid")).select(
        F.lit("link_item").alias("link"), F.col("name").alias("parent_name"),
        F.lit(None).cast("date").alias("parent_start_date"), "group_name")
    offers = promos.join(groups, F.col("group_id") == F.col("_gid")).select(
        F.lit("link_promo").alias("link"), F.col("name").alias("parent_name"),
        F.col("start_date").alias("parent_start_date"), "group_name")
    return items.unionByName(offers).distinct()


def payments_by_email(t: GameTables, emails: DataFrame | None = None, spread: Column | None = None) -> DataFrame:
    """The payment fact with the player's email at the time of payment.

    Here and below, ``emails`` takes the ``email_periods`` where they are stored already.
    """
    emails = email_periods(t.player_changes) if emails is None else emails
    return email_at(fact_payment(t.payments), emails, "payment_date", spread)


def link_payment_content(t: GameTables, payments: DataFrame | None = None) -> DataFrame:
    """Payments by business keys; ``payments`` takes the ``payments_by_email`` where they are stored already."""
    with_email = payments_by_email(t) if payments is None else payments
    methods = _lookup(t.game_lookups, "payment_method", "_mid", "method_name")
    currencies = _lookup(t.game_lookups, "currency", "_cid", "currency_code")
    joined = (with_email.join(methods, F.col("method_id") == F.col("_mid"), "left")
              .join(currencies, F.col("currency_id") == F.col("_cid"), "left"))
    return joined.select("payment_id", "email", "method_name", "currency_code")


def purchases_by_email(t: GameTables, emails: DataFrame | None = None, spread: Column | None = None) -> DataFrame:
    """The priced purchases with the player's email at the time of purchase (see ``email_at``).

    One lookup finds the email and all that the price depends on. The earliest
    email joins the changes as one that tells nothing else about the player.
    """
    emails = email_periods(t.player_changes) if emails is None else emails
    first = emails.where(F.col(VALID_FROM) == F.lit(BEGINNING).cast("timestamp_ntz")).select(
        "user_id", "email", F.col(VALID_FROM).alias("changed_at"))
    changes = t.player_changes.unionByName(first, allowMissingColumns=True)
    return priced_purchases(t.purchases, t.item_changes, t.promos, changes, ["email"], spread)


def link_purchase_content(t: GameTables, purchases: DataFrame | None = None) -> DataFrame:
    """Purchases by business keys; ``purchases`` takes the ``purchases_by_email`` where they are stored already."""
    with_email = (purchases_by_email(t) if purchases is None else purchases).select(
        "purchase_id", "user_id", "item_id", "purchase_date", "promo_id", "email")
    with_item = item_version_at(with_email, t.item_changes, "purchase_date", ["name"])
    first_names = broadcast_if_bounded(
        earliest_per_key(dim_item_history(t.item_changes), ["item_id"], [VALID_FROM], ["name"]).select(
            F.col("item_id").alias("_iid"), F.col("name").alias("_first_name")),
        bounded_by=t.item_changes)
    offers = broadcast_if_bounded(t.promos.select(F.col("promo_id").alias("_promo"), F.col("name").alias("promo_name"),
                                                  F.col("start_date").alias("promo_start_date")))
    joined = (with_item.join(first_names, F.col("item_id") == F.col("_iid"), "left")
              .join(offers, F.col("promo_id") == F.col("_promo"), "left"))
    return joined.select("purchase_id", "email", F.coalesce("name", "_first_name").alias("item_name"), "promo_name",
                         "promo_start_date")


def link_game_session_content(t: GameTables, sessions: DataFrame | None = None, emails: DataFrame | None = None,
                              spread: Column | None = None) -> DataFrame:
    """Sessions by business keys; ``sessions`` takes the session fact where it is stored already."""
    sessions = fact_game_session(t.game_sessions) if sessions is None else sessions
    with_email = email_at(sessions.select("user_id", "start_time", "platform", "game_mode"),
                          email_periods(t.player_changes) if emails is None else emails, "start_time", spread)
    return with_email.select("user_id", "start_time", "email", "platform", "game_mode")


# --------------------------------------------------------------------------- satellites

def _email_version_starts(player_changes: DataFrame, attrs: list[str]) -> DataFrame:
    """Start and attributes of each version per email (no end): what the PIT table needs."""
    starts = version_starts(player_changes.where(F.col("email").isNotNull()), ["email"], "changed_at", "seq", attrs)
    return starts.select("email", VALID_FROM, *attrs)


def _email_versions(player_changes: DataFrame, attrs: list[str], spread: Column | None = None) -> DataFrame:
    versions = collapse_versions(player_changes.where(F.col("email").isNotNull()), ["email"], "changed_at", "seq",
                                 attrs, spread=spread)
    return versions.select("email", VALID_FROM, VALID_TO, *attrs)


def sat_user_info_content(player_changes: DataFrame, spread: Column | None = None) -> DataFrame:
    return _email_versions(player_changes, USER_INFO_ATTRS, spread)


def sat_user_balance_content(player_changes: DataFrame, spread: Column | None = None) -> DataFrame:
    return _email_versions(player_changes, USER_BALANCE_ATTRS, spread)


def sat_user_progress_content(player_changes: DataFrame, spread: Column | None = None) -> DataFrame:
    return _email_versions(player_changes, USER_PROGRESS_ATTRS, spread)


def sat_item_info_content(item_changes: DataFrame) -> DataFrame:
    versions = collapse_versions(item_changes, ["name"], "changed_at", "seq", ITEM_INFO_ATTRS)
    return versions.select("name", VALID_FROM, VALID_TO, *ITEM_INFO_ATTRS)


SAT_PAYMENT_INFO = ["payment_id", "currency_amount", "gold_amount", "payment_date"]
SAT_GAME_SESSION_INFO = ["user_id", "start_time", "end_time", "duration"]


def sat_payment_info_content(payments: DataFrame) -> DataFrame:
    return fact_payment(payments).select(*SAT_PAYMENT_INFO)


def sat_game_session_info_content(game_sessions: DataFrame) -> DataFrame:
    return fact_game_session(game_sessions).select(*SAT_GAME_SESSION_INFO)


def sat_purchase_info_content(t: GameTables, priced: DataFrame | None = None) -> DataFrame:
    if priced is None:
        priced = priced_purchases(t.purchases, t.item_changes, t.promos, t.player_changes)
    return priced.select("purchase_id", "amount", "purchase_type", "total_price", "purchase_date")


def sat_promo_info_content(promos: DataFrame) -> DataFrame:
    return latest_per_key(promos, ["name", "start_date"], ["promo_id"], PROMO_INFO_ATTRS)


def prediction_points(t: GameTables, payments: DataFrame | None = None, spread: Column | None = None) -> DataFrame:
    """Per email and payment instant: lifetime and trailing-365-day gold bought (no period end).

    Payments are summed per (email, instant) first. Each instant adds its gold
    to both totals and, as an expiry event 365 days later, takes it out of the
    trailing-year total again; one running total over these events (expiries
    ordered first at equal times, so a payment exactly 365 days back is out)
    gives both measures without a range window over a busy email's history.
    ``payments`` takes the ``payments_by_email`` where they are stored already.
    """
    pay = (payments_by_email(t) if payments is None else payments).select("user_id", "email", "payment_date", "gold_amount")
    known = pay.join(t.player_changes.select("user_id").distinct(), "user_id", "left_semi")
    per_instant = known.groupBy("email", "payment_date").agg(F.sum("gold_amount").alias("gold"))
    paid = per_instant.select("email", F.col("payment_date").alias("_t"), F.lit(1).alias("_kind"),
                              F.col("gold").alias("_plus"), F.col("gold").alias("_signed"))
    expired = per_instant.select("email", (F.col("payment_date") + F.expr("INTERVAL 365 DAYS")).alias("_t"),
                                 F.lit(0).alias("_kind"), F.lit(0).cast("bigint").alias("_plus"),
                                 (-F.col("gold")).alias("_signed"))
    events = paid.unionByName(expired).withColumn("_bucket", time_bucket("_t", spread=spread))
    totals = running_total(events, ["email"], ["_t", "_kind"], "_bucket", ["_plus", "_signed"], ["ltv", "ltv_year"], spread)
    return totals.where(F.col("_kind") == 1).select(
        "email", F.col("_t").alias(VALID_FROM), F.col("ltv").cast("bigint").alias("ltv"),
        F.col("ltv_year").cast("bigint").alias("ltv_year"))


def sat_user_prediction_content(t: GameTables, points: DataFrame | None = None, spread: Column | None = None) -> DataFrame:
    """Observed lifetime and trailing-year gold per email, versioned at each payment instant.

    ``points`` takes the ``prediction_points`` where they are stored already.
    """
    points = (prediction_points(t) if points is None else points).withColumn("_bucket", time_bucket(VALID_FROM, spread=spread))
    closed = fill_from_neighbours(points, ["email"], [VALID_FROM], "_bucket", VALID_FROM, VALID_TO, "backward",
                                  inclusive=False, spread=spread)
    return closed.select("email", VALID_FROM, VALID_TO, "ltv", "ltv_year")


# --------------------------------------------------------------------------- point in time

PIT_SATELLITES = ["sat_user_info", "sat_user_progress", "sat_user_balance", "sat_user_prediction"]


def pit_user_content(satellites: dict[str, DataFrame], spread: Column | None = None) -> DataFrame:
    """Per email and instant (any satellite's version start), the version in force in each satellite.

    Only the satellites' ``email`` and ``valid_from_dttm`` are used, so version
    starts (``user_satellite_starts``) suffice.
    """
    starts = None
    for name in PIT_SATELLITES:
        s = satellites[name].select("email", F.col(VALID_FROM).alias("instant"),
                                    *[F.col(VALID_FROM).alias(f"{n}_dttm") if n == name
                                      else F.lit(None).cast("timestamp_ntz").alias(f"{n}_dttm")
                                      for n in PIT_SATELLITES])
        starts = s if starts is None else starts.unionByName(s)
    # Dealt out by email and bucket once, for the instants and for both fills.
    dealt = starts.withColumn("_bucket", time_bucket("instant", spread=spread)).repartition("email", "_bucket")
    per_instant = dealt.groupBy("email", "_bucket", "instant").agg(
        *[F.max(f"{n}_dttm").alias(f"{n}_dttm") for n in PIT_SATELLITES])
    # The version in force in each satellite: its latest start at or before the instant.
    filled = fill_from_neighbours(per_instant, ["email"], ["instant"], "_bucket",
                                  [f"{n}_dttm" for n in PIT_SATELLITES], [f"_{n}" for n in PIT_SATELLITES], "forward", spread=spread)
    closed = fill_from_neighbours(filled, ["email"], ["instant"], "_bucket", "instant", VALID_TO, "backward",
                                  inclusive=False, spread=spread)
    return closed.select(
        "email",
        F.col("instant").alias(VALID_FROM),
        VALID_TO,
        *[F.col(f"_{n}").alias(f"{n}_dttm") for n in PIT_SATELLITES],
    )


def user_satellite_starts(t: GameTables) -> dict[str, DataFrame]:
    """Version starts (with attributes) of the four player satellites, without period ends."""
    return {
        "sat_user_info": _email_version_starts(t.player_changes, USER_INFO_ATTRS),
        "sat_user_progress": _email_version_starts(t.player_changes, USER_PROGRESS_ATTRS),
        "sat_user_balance": _email_version_starts(t.player_changes, USER_BALANCE_ATTRS),
        "sat_user_prediction": prediction_points(t),
    }


def user_satellites(t: GameTables, points: DataFrame | None = None, spread: Column | None = None) -> dict[str, DataFrame]:
    return {
        "sat_user_info": sat_user_info_content(t.player_changes, spread),
        "sat_user_progress": sat_user_progress_content(t.player_changes, spread),
        "sat_user_balance": sat_user_balance_content(t.player_changes, spread),
        "sat_user_prediction": sat_user_prediction_content(t, points, spread),
    }


SNAPSHOT_AT = dt.datetime(2024, 12, 31, 23, 59, 59)


def user_vault_snapshot(satellites: dict[str, DataFrame], pit: DataFrame, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Every email as the vault knew it at ``at``: PIT row in force, then equi-joins to each version."""
    moment = F.lit(at).cast("timestamp_ntz")
    rows = pit.where((F.col(VALID_FROM) <= moment) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > moment)))
    columns = {
        "sat_user_info": USER_INFO_ATTRS,
        "sat_user_progress": USER_PROGRESS_ATTRS,
        "sat_user_balance": USER_BALANCE_ATTRS,
        "sat_user_prediction": ["ltv", "ltv_year"],
    }
    for name, attrs in columns.items():
        sat = satellites[name].select(F.col("email").alias(f"_{name}_email"),
                                      F.col(VALID_FROM).alias(f"_{name}_from"), *attrs)
        rows = rows.join(sat, (F.col("email") == F.col(f"_{name}_email"))
                         & (F.col(f"{name}_dttm") == F.col(f"_{name}_from")), "left")
    return rows.select("email", "nickname", "registration_date", "country", "birth_date", "gender", "rank",
                       "silver_balance", "gold_balance", "ltv", "ltv_year")


# --------------------------------------------------------------------------- storage form

def _hub(df: DataFrame, key: str, business: list[str]) -> DataFrame:
    return df.select(hash_key(*business).alias(key), *df.columns)


def busiest_players(t: GameTables) -> Column:
    """The players with the most raw rows."""
    logs = [t.player_changes, t.game_sessions, t.purchases, t.payments]
    return busiest(reduce(DataFrame.union, [rows.select("user_id") for rows in logs]), "user_id")


def vault_tables(t: GameTables, load_dttm: dt.datetime, source_id: str) -> dict[str, DataFrame]:
    """Hubs, links and satellites with hash keys, ``load_dttm`` and ``source_id``.

    The point-in-time table follows from the stored satellites (``run_vault_load``).
    """
    # A few names, for which all sessions are read.
    refs = stored(reference_hubs_content(t.game_lookups, t.game_sessions), "reference-hubs")
    links = vault_links_content(t.item_changes, t.promos, t.game_lookups)
    players = busiest_players(t)
    emails = stored(email_periods(t.player_changes, players), "email-periods")
    purchases = stored(purchases_by_email(t, emails, players), "purchases-by-email")
    payments = stored(payments_by_email(t, emails, players), "payments-by-email")
    sessions = stored(fact_game_session(t.game_sessions), "sessions")
    owners = busiest(t.player_changes.select("email").union(payments.select("email")), "email")
    points = stored(prediction_points(t, payments, owners), "prediction-points")  # keeps the plan short
    sats = user_satellites(t, points, owners)
    placeholder = t.promos.sparkSession.createDataFrame(
        [(NO_PROMO_KEY, None, None)], "promo_hk string, name string, start_date date")
    tables: dict[str, DataFrame] = {
        "hub_user": _hub(hub_user_content(t.player_changes), "user_hk", ["email"]),
        "hub_item": _hub(hub_item_content(t.item_changes), "item_hk", ["name"]),
        "hub_promo": _hub(hub_promo_content(t.promos), "promo_hk", ["name", "start_date"]).unionByName(placeholder),
    }
    for hub, _, _ in REFERENCE_HUBS:
        tables[hub] = refs.where(F.col("hub") == hub).select(hash_key("business_key").alias(f"{hub[4:]}_hk"),
                                                             F.col("business_key").alias("name"))
    tables["link_item"] = links.where(F.col("link") == "link_item").select(
        hash_key("parent_name", "group_name").alias("link_item_hk"), hash_key("parent_name").alias("item_hk"),
        hash_key("group_name").alias("item_group_hk"))
    tables["link_promo"] = links.where(F.col("link") == "link_promo").select(
        hash_key("parent_name", "parent_start_date", "group_name").alias("link_promo_hk"),
        hash_key("parent_name", "parent_start_date").alias("promo_hk"), hash_key("group_name").alias("item_group_hk"))
    tables["link_payment"] = link_payment_content(t, payments).select(
        hash_key("payment_id").alias("payment_hk"), hash_key("email").alias("user_hk"),
        hash_key("method_name").alias("payment_method_hk"), hash_key("currency_code").alias("currency_hk"))
    tables["link_purchase"] = link_purchase_content(t, purchases).select(
        hash_key("purchase_id").alias("purchase_hk"), hash_key("email").alias("user_hk"),
        hash_key("item_name").alias("item_hk"),
        F.when(F.col("promo_name").isNull() & F.col("promo_start_date").isNull(), F.lit(NO_PROMO_KEY))
        .otherwise(hash_key("promo_name", "promo_start_date")).alias("promo_hk"))
    tables["link_game_session"] = link_game_session_content(t, sessions, emails, players).select(
        hash_key("user_id", "start_time").alias("game_session_hk"), hash_key("email").alias("user_hk"),
        hash_key("platform").alias("platform_hk"), hash_key("game_mode").alias("game_mode_hk"))
    for name, sat in sats.items():
        tables[name] = sat.select(hash_key("email").alias("user_hk"), *sat.columns)
    tables["sat_item_info"] = sat_item_info_content(t.item_changes).select(hash_key("name").alias("item_hk"), "*")
    tables["sat_payment_info"] = payments.select(hash_key("payment_id").alias("payment_hk"), *SAT_PAYMENT_INFO)
    tables["sat_game_session_info"] = sessions.select(
        hash_key("user_id", "start_time").alias("game_session_hk"), *SAT_GAME_SESSION_INFO)
    tables["sat_purchase_info"] = sat_purchase_info_content(t, purchases).select(
        hash_key("purchase_id").alias("purchase_hk"), "*")
    tables["sat_promo_info"] = sat_promo_info_content(t.promos).select(
        hash_key("name", "start_date").alias("promo_hk"), "*")
    return {name: _stamped(df, load_dttm, source_id) for name, df in tables.items()}


def stored_pit(satellites: dict[str, DataFrame]) -> DataFrame:
    """The point-in-time table, with its hash key, of satellites that are written already."""
    versions = reduce(DataFrame.union, [satellites[name].select("email") for name in PIT_SATELLITES])
    return pit_user_content(satellites, busiest(versions, "email")).select(hash_key("email").alias("user_hk"), "*")


def _stamped(df: DataFrame, load_dttm: dt.datetime, source_id: str) -> DataFrame:
    return df.select("*", F.lit(load_dttm).cast("timestamp_ntz").alias("load_dttm"), F.lit(source_id).alias("source_id"))


VAULT_TABLE_KEYS = {
    "hub_user": ["user_hk"], "hub_item": ["item_hk"], "hub_promo": ["promo_hk"],
    "hub_payment_method": ["payment_method_hk"], "hub_currency": ["currency_hk"], "hub_game_mode": ["game_mode_hk"],
    "hub_platform": ["platform_hk"], "hub_item_group": ["item_group_hk"],
    "link_item": ["link_item_hk"], "link_promo": ["link_promo_hk"], "link_payment": ["payment_hk"],
    "link_purchase": ["purchase_hk"], "link_game_session": ["game_session_hk"],
    "sat_user_info": ["user_hk", VALID_FROM], "sat_user_balance": ["user_hk", VALID_FROM],
    "sat_user_progress": ["user_hk", VALID_FROM], "sat_user_prediction": ["user_hk", VALID_FROM],
    "sat_item_info": ["item_hk", VALID_FROM], "sat_payment_info": ["payment_hk"],
    "sat_game_session_info": ["game_session_hk"], "sat_purchase_info": ["purchase_hk"],
    "sat_promo_info": ["promo_hk"], "pit_user": ["user_hk", VALID_FROM],
}


APPEND_ONLY = [name for name in VAULT_TABLE_KEYS if name.startswith(("hub_", "link_"))]
VERSIONED = [name for name, keys in VAULT_TABLE_KEYS.items() if VALID_FROM in keys and name != "pit_user"]


def _closed_periods(versions: DataFrame) -> DataFrame:
    """End every version where its key's next one starts, also where a later load brought that one."""
    key = versions.columns[0]
    ended = fill_from_neighbours(versions.drop(VALID_TO).withColumn("_bucket", time_bucket(VALID_FROM)), [key],
                                 [VALID_FROM], "_bucket", VALID_FROM, VALID_TO, "backward", inclusive=False)
    return ended.select(*versions.columns)


def run_vault_load(spark: SparkSession, t: GameTables, previous: str | None, target: str,
                   load_dttm: dt.datetime, source_id: str) -> DataFrame:
    """Write the vault to the new folder ``target`` from all raw rows so far, on top of the previous load.

    ``t`` must hold the history of everyone in it; ``increments.add_to_vault`` takes only the new rows of a day.
    Stored hub and link rows never change; satellite rows whose content changed
    (a corrected payment) are replaced, and a new version ends the one stored
    before it. All other rows keep their ``load_dttm`` and ``source_id``, so
    loading the same batch again adds no rows. The point-in-time table is built
    from the stored satellites. The previous folder is only read, so a failed
    load leaves it intact and a restart simply writes ``target`` again. Returns
    row counts of the 23 tables.

    A late change is placed between the stored versions; a version that only
    repeated its predecessor was not stored and does not reappear after it.
    """
    batch = vault_tables(t, load_dttm, source_id)
    written = write_append_only(spark, batch, VAULT_TABLE_KEYS, previous, target, APPEND_ONLY,
                                dict.fromkeys(VERSIONED, (VALID_TO, _closed_periods)))
    pit = stored_pit(written)
    written |= write_append_only(spark, {"pit_user": _stamped(pit, load_dttm, source_id)}, VAULT_TABLE_KEYS, previous,
                                 target)
    return row_counts(written)


# --------------------------------------------------------------------------- folder forms

def hub_user_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return hub_user_content(GameTables(spark, folder).player_changes)


def hub_item_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return hub_item_content(GameTables(spark, folder).item_changes)


def hub_promo_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return hub_promo_content(GameTables(spark, folder).promos)


def vault_reference_hubs_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return reference_hubs_content(t.game_lookups, t.game_sessions)


def vault_links_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return vault_links_content(t.item_changes, t.promos, t.game_lookups)


def link_payment_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return link_payment_content(GameTables(spark, folder))


def link_purchase_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return link_purchase_content(GameTables(spark, folder))


def link_game_session_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return link_game_session_content(GameTables(spark, folder))


def sat_user_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_user_info_content(GameTables(spark, folder).player_changes)


def sat_user_balance_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_user_balance_content(GameTables(spark, folder).player_changes)


def sat_user_progress_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_user_progress_content(GameTables(spark, folder).player_changes)


def sat_item_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_item_info_content(GameTables(spark, folder).item_changes)


def sat_payment_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_payment_info_content(GameTables(spark, folder).payments)


def sat_game_session_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_game_session_info_content(GameTables(spark, folder).game_sessions)


def sat_purchase_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_purchase_info_content(GameTables(spark, folder))


def sat_promo_info_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_promo_info_content(GameTables(spark, folder).promos)


def sat_user_prediction_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return sat_user_prediction_content(GameTables(spark, folder))


def pit_user_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return pit_user_content(user_satellite_starts(GameTables(spark, folder)))


def user_vault_snapshot_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    starts = user_satellite_starts(GameTables(spark, folder))
    return user_vault_snapshot(starts, pit_user_content(starts))


def vault_load_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole vault into a new shared folder; row counts of the written tables."""
    return run_vault_load(spark, GameTables(spark, folder), None, new_folder(spark, "vault"), dt.datetime.now(), folder)


# --------------------------------------------------------------------------- reference SQL (DuckDB)


def _email_at_sql(alias: str, ts: str) -> str:
    return f"""coalesce(
  (SELECT pc_.email FROM player_changes pc_ WHERE pc_.user_id = {alias}.user_id AND pc_.changed_at <= {alias}.{ts}
   ORDER BY pc_.changed_at DESC, pc_.seq DESC LIMIT 1),
  (SELECT pc_.email FROM player_changes pc_ WHERE pc_.user_id = {alias}.user_id
   ORDER BY pc_.changed_at, pc_.seq LIMIT 1))"""


HUB_USER_SQL = "SELECT email, min(changed_at) AS first_seen FROM player_changes WHERE email IS NOT NULL GROUP BY email"
HUB_ITEM_SQL = "SELECT name, min(changed_at) AS first_seen FROM item_changes GROUP BY name"
HUB_PROMO_SQL = "SELECT DISTINCT name, start_date FROM promos"
VAULT_REFERENCE_HUBS_SQL = """
SELECT DISTINCT hub, business_key FROM (
  SELECT CASE kind WHEN 'payment_method' THEN 'hub_payment_method' WHEN 'currency' THEN 'hub_currency'
                   WHEN 'game_mode' THEN 'hub_game_mode' WHEN 'platform' THEN 'hub_platform'
                   ELSE 'hub_item_group' END AS hub, name AS business_key
  FROM game_lookups WHERE kind IN ('payment_method', 'currency', 'game_mode', 'platform', 'item_group')
  UNION ALL SELECT 'hub_game_mode', game_mode FROM game_sessions WHERE game_mode IS NOT NULL
  UNION ALL SELECT 'hub_platform', platform FROM game_sessions WHERE platform IS NOT NULL)
"""
VAULT_LINKS_SQL = """
WITH g AS (SELECT id, max(name) AS name FROM game_lookups WHERE kind = 'item_group' GROUP BY id)
SELECT DISTINCT 'link_item' AS link, i.name AS parent_name, CAST(NULL AS DATE) AS parent_start_date,
       g.name AS group_name FROM item_changes i JOIN g ON i.group_id = g.id
UNION
SELECT DISTINCT 'link_promo', p.name, p.start_date, g.name FROM promos p JOIN g ON p.group_id = g.id
"""
LINK_PAYMENT_SQL = f"""
WITH m AS (SELECT id, max(name) AS name FROM game_lookups WHERE kind = 'payment_method' GROUP BY id),
c AS (SELECT id, max(name) AS name FROM game_lookups WHERE kind = 'currency' GROUP BY id)
SELECT f.payment_id, {_email_at_sql('f', 'payment_date')} AS email, m.name AS method_name, c.name AS currency_code
FROM {_sql.FACT_PAYMENT} f LEFT JOIN m ON f.method_id = m.id LEFT JOIN c ON f.currency_id = c.id
"""
LINK_PURCHASE_SQL = f"""
WITH first_name AS (SELECT item_id, name FROM {_sql.DIM_ITEM_HISTORY}
                    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY valid_from_dttm) = 1)
SELECT p.purchase_id, {_email_at_sql('p', 'purchase_date')} AS email, coalesce(p.name, fn.name) AS item_name,
       pr.name AS promo_name, pr.start_date AS promo_start_date
FROM {_sql.item_at(_sql.PURCHASES, 'purchase_date', ['name'])} p
LEFT JOIN first_name fn ON p.item_id = fn.item_id
LEFT JOIN {_sql.PRICE_PURCHASE} x ON p.purchase_id = x.purchase_id
LEFT JOIN promos pr ON x.promo_id = pr.promo_id
"""
LINK_GAME_SESSION_SQL = f"""
SELECT s.user_id, s.start_time, {_email_at_sql('s', 'start_time')} AS email, s.platform, s.game_mode
FROM {_sql.FACT_GAME_SESSION} s
"""


def _email_sat_sql(attrs: list[str]) -> str:
    v = _sql.versions_sql("(SELECT * FROM player_changes WHERE email IS NOT NULL)", ["email"], "changed_at", "seq",
                          attrs)
    return f"SELECT email, valid_from_dttm, valid_to_dttm, {', '.join(attrs)} FROM {v}"


SAT_USER_INFO_SQL = _email_sat_sql(USER_INFO_ATTRS)
SAT_USER_BALANCE_SQL = _email_sat_sql(USER_BALANCE_ATTRS)
SAT_USER_PROGRESS_SQL = _email_sat_sql(USER_PROGRESS_ATTRS)
SAT_ITEM_INFO_SQL = (
    "SELECT name, valid_from_dttm, valid_to_dttm, " + ", ".join(ITEM_INFO_ATTRS) + " FROM "
    + _sql.versions_sql("item_changes", ["name"], "changed_at", "seq", ITEM_INFO_ATTRS)
)
SAT_PAYMENT_INFO_SQL = f"SELECT payment_id, currency_amount, gold_amount, payment_date FROM {_sql.FACT_PAYMENT}"
SAT_GAME_SESSION_INFO_SQL = f"SELECT user_id, start_time, end_time, duration FROM {_sql.FACT_GAME_SESSION}"
SAT_PURCHASE_INFO_SQL = f"""
SELECT p.purchase_id, p.amount, p.purchase_type, x.total_price, p.purchase_date
FROM {_sql.PURCHASES} p LEFT JOIN {_sql.PRICE_PURCHASE} x ON p.purchase_id = x.purchase_id
"""
SAT_PROMO_INFO_SQL = ("SELECT name, start_date, " + ", ".join(PROMO_INFO_ATTRS)
                      + " FROM promos QUALIFY row_number() OVER (PARTITION BY name, start_date ORDER BY promo_id DESC) = 1")
SAT_USER_PREDICTION_SQL = f"""
WITH pe AS (
  SELECT {_email_at_sql('f', 'payment_date')} AS email, f.payment_date, f.gold_amount
  FROM {_sql.FACT_PAYMENT} f WHERE f.user_id IN (SELECT user_id FROM player_changes)),
inst AS (SELECT DISTINCT email, payment_date AS t FROM pe)
SELECT i.email, i.t AS valid_from_dttm,
       lead(i.t) OVER (PARTITION BY i.email ORDER BY i.t) AS valid_to_dttm,
       (SELECT CAST(sum(gold_amount) AS BIGINT) FROM pe WHERE pe.email = i.email AND pe.payment_date <= i.t) AS ltv,
       (SELECT CAST(sum(gold_amount) AS BIGINT) FROM pe WHERE pe.email = i.email AND pe.payment_date <= i.t
          AND pe.payment_date > i.t - INTERVAL 365 DAYS) AS ltv_year
FROM inst i
"""
PIT_USER_SQL = f"""
WITH info AS ({SAT_USER_INFO_SQL}), prog AS ({SAT_USER_PROGRESS_SQL}), bal AS ({SAT_USER_BALANCE_SQL}),
pred AS ({SAT_USER_PREDICTION_SQL}),
inst AS (SELECT DISTINCT email, valid_from_dttm AS t FROM (
  SELECT email, valid_from_dttm FROM info UNION ALL SELECT email, valid_from_dttm FROM prog
  UNION ALL SELECT email, valid_from_dttm FROM bal UNION ALL SELECT email, valid_from_dttm FROM pred))
SELECT i.email, i.t AS valid_from_dttm, lead(i.t) OVER (PARTITION BY i.email ORDER BY i.t) AS valid_to_dttm,
  (SELECT max(valid_from_dttm) FROM info s WHERE s.email = i.email AND s.valid_from_dttm <= i.t) AS sat_user_info_dttm,
  (SELECT max(valid_from_dttm) FROM prog s WHERE s.email = i.email AND s.valid_from_dttm <= i.t) AS sat_user_progress_dttm,
  (SELECT max(valid_from_dttm) FROM bal s WHERE s.email = i.email AND s.valid_from_dttm <= i.t) AS sat_user_balance_dttm,
  (SELECT max(valid_from_dttm) FROM pred s WHERE s.email = i.email AND s.valid_from_dttm <= i.t) AS sat_user_prediction_dttm
FROM inst i
"""
USER_VAULT_SNAPSHOT_SQL = f"""
WITH info AS ({SAT_USER_INFO_SQL}), prog AS ({SAT_USER_PROGRESS_SQL}), bal AS ({SAT_USER_BALANCE_SQL}),
pred AS ({SAT_USER_PREDICTION_SQL}), pit AS ({PIT_USER_SQL})
SELECT p.email, info.nickname, info.registration_date, info.country, info.birth_date, info.gender, prog.rank,
       bal.silver_balance, bal.gold_balance, pred.ltv, pred.ltv_year
FROM pit p
LEFT JOIN info ON info.email = p.email AND info.valid_from_dttm = p.sat_user_info_dttm
LEFT JOIN prog ON prog.email = p.email AND prog.valid_from_dttm = p.sat_user_progress_dttm
LEFT JOIN bal ON bal.email = p.email AND bal.valid_from_dttm = p.sat_user_balance_dttm
LEFT JOIN pred ON pred.email = p.email AND pred.valid_from_dttm = p.sat_user_prediction_dttm
WHERE p.valid_from_dttm <= TIMESTAMP '2024-12-31 23:59:59'
  AND (p.valid_to_dttm IS NULL OR p.valid_to_dttm > TIMESTAMP '2024-12-31 23:59:59')
"""
