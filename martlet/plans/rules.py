"""Business rules of the game warehouse: promotion eligibility, purchase
pricing, session attribution of payments and the integrity audit.

Point-in-time lookups come in two shapes. The item catalogue and the promotion
list are fixed, small tables: they are broadcast after a size check, so the
(skewed) purchases are never shuffled for them. Player state grows with the
data and is looked up with the union-and-carry-forward as-of operator, which
never pairs every event of a player with every version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import sqlcheck as _sql
from martlet.operators.dedupe import latest_per_key
from martlet.operators.history import asof_lookup, asof_range_join
from martlet.operators.joins import broadcast_if_bounded
from martlet.plans.kimball import (
    PURCHASE_COLUMNS,
    GameTables,
    dim_item_history,
    fact_game_session,
    fact_payment,
    unique_purchases,
)


def item_version_at(events: DataFrame, item_changes: DataFrame, ts: str, values: list[str]) -> DataFrame:
    """Add the item attributes ``values`` valid at ``ts`` (NULL for unknown items or before the first version)."""
    versions = broadcast_if_bounded(dim_item_history(item_changes), bounded_by=item_changes)
    return asof_range_join(events, versions, ["item_id"], ts, values)


def user_state_at(events: DataFrame, player_changes: DataFrame, ts: str, values: list[str],
                  spread: Column | None = None) -> DataFrame:
    """Add the player attributes ``values`` of the dim_user_history version valid at ``ts``.

    The last change up to ``ts`` has them, whether or not it opened the version.
    """
    states = latest_per_key(player_changes, ["user_id", "changed_at"], ["seq"], values)
    return asof_lookup(events, states, ["user_id"], ts, "changed_at", values, spread=spread)


def _target_met(target: Column, condition: Column) -> Column:
    # A NULL target applies to everyone; a non-NULL target is never met by a NULL value.
    return target.isNull() | F.coalesce(condition, F.lit(False))


def _qualifies(offer: Column | None = None) -> Column:
    """Whether a purchase in context meets a promotion of its group: columns, or the fields of ``offer``."""
    def of(name: str) -> Column:
        return F.col(name) if offer is None else offer[name]

    day = F.to_date("purchase_date")
    return (
        (of("start_date") <= day) & (day <= of("end_date"))
        & _target_met(of("target_country"), F.col("country") == of("target_country"))
        & _target_met(of("target_rank"), F.col("rank") >= of("target_rank"))
        & _target_met(of("target_account_age"),
                      F.datediff(day, F.col("registration_date")) >= of("target_account_age"))
    )


def purchases_in_context(purchases: DataFrame, item_changes: DataFrame, player_changes: DataFrame,
                         also: Sequence[str] = (), spread: Column | None = None) -> DataFrame:
    """Unique purchases with the item's group and prices and the player's state at purchase time.

    Only the lookup of the player shuffles purchases, so it comes first, while they are narrow.
    """
    with_player = user_state_at(unique_purchases(purchases), player_changes, "purchase_date",
                                ["country", "rank", "registration_date", *also], spread)
    return item_version_at(with_player, item_changes, "purchase_date", ["group_id", "price_silver", "price_gold"])


def qualifying_offers(context: DataFrame, promos: DataFrame) -> DataFrame:
    """Each purchase in context joined to every promotion it qualifies for (discount type ignored)."""
    offers = broadcast_if_bounded(promos.select(
        "promo_id", F.col("group_id").alias("_promo_group"), "start_date", "end_date", "discount", "discount_type",
        "target_country", "target_rank", "target_account_age",
    ))
    return context.join(offers, (F.col("group_id") == F.col("_promo_group")) & _qualifies())


def eligible_pairs(purchases: DataFrame, item_changes: DataFrame, promos: DataFrame,
                   player_changes: DataFrame) -> DataFrame:
    """Each purchase joined to every promotion it qualifies for (all purchase columns kept)."""
    return qualifying_offers(purchases_in_context(purchases, item_changes, player_changes), promos)


def promo_eligibility(purchases: DataFrame, item_changes: DataFrame, promos: DataFrame,
                      player_changes: DataFrame) -> DataFrame:
    """Every (purchase, promotion) pair where the purchase qualifies; discount type is ignored."""
    return eligible_pairs(purchases, item_changes, promos, player_changes).select("purchase_id", "promo_id")


def promo_eligibility_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return promo_eligibility(t.purchases, t.item_changes, t.promos, t.player_changes)


def priced_purchases(purchases: DataFrame, item_changes: DataFrame, promos: DataFrame, player_changes: DataFrame,
                     also: Sequence[str] = (), spread: Column | None = None) -> DataFrame:
    """Every purchase once, with promo_id, unit_price and total_price beside its own columns.

    The promotion must qualify and discount the purchase's currency (or both);
    the largest discount wins, then the smallest promo_id. The total is
    amount * unit_price * (100 - discount) / 100 in exact decimals, rounded to
    cents half away from zero. The promotions of an item group travel as one
    array, so the best one is picked in place: no purchase is multiplied by its
    offers, aggregated again or joined back. ``also`` names attributes of the
    player at purchase time to add.
    """
    context = purchases_in_context(purchases, item_changes, player_changes, also, spread)
    offers = broadcast_if_bounded(promos.groupBy(F.col("group_id").alias("_promo_group")).agg(F.collect_list(F.struct(
        "promo_id", "start_date", "end_date", "discount", "discount_type", "target_country", "target_rank",
        "target_account_age")).alias("_offers")), bounded_by=promos)
    usable = F.filter("_offers", lambda offer: _qualifies(offer) & (
        (offer["discount_type"] == F.col("purchase_type")) | (offer["discount_type"] == "both")))
    best = F.array_max(F.transform(usable, lambda offer: F.struct(
        offer["discount"].alias("discount"), (-offer["promo_id"]).alias("_rank"), offer["promo_id"].alias("promo_id"))))
    chosen = context.join(offers, F.col("group_id") == F.col("_promo_group"), "left").select(
        *PURCHASE_COLUMNS, *also, best.alias("_best"),
        F.when(F.col("purchase_type") == "silver", F.col("price_silver"))
        .when(F.col("purchase_type") == "gold", F.col("price_gold")).alias("unit_price"))
    discount = F.coalesce(F.col("_best.discount"), F.lit(0))
    exact = F.col("amount").cast("decimal(10,0)") * F.col("unit_price") * (F.lit(100) - discount).cast("decimal(10,0)")
    total = F.round(exact / F.lit(100).cast("decimal(3,0)"), 2).try_cast("decimal(15,2)")
    return chosen.select(*PURCHASE_COLUMNS, F.col("_best.promo_id").alias("promo_id"),
                         F.col("unit_price").cast("decimal(15,2)").alias("unit_price"), total.alias("total_price"), *also)


def price_purchase(purchases: DataFrame, item_changes: DataFrame, promos: DataFrame,
                   player_changes: DataFrame) -> DataFrame:
    """Unit price at purchase time, best applicable promotion and exact discounted total of every purchase."""
    return priced_purchases(purchases, item_changes, promos, player_changes).select(
        "purchase_id", "promo_id", "unit_price", "total_price")


def price_purchase_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return price_purchase(t.purchases, t.item_changes, t.promos, t.player_changes)


# --------------------------------------------------------------------------- session attribution

OPEN_SESSION_LIMIT_HOURS = 24


def attribute_sessions(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each payment with the platform and game mode of the session the player was in.

    The session is the player's latest one starting at or before the payment;
    it applies if the payment is before its end (an open session is taken to
    end 24 hours after its start). Otherwise, or for a NULL platform, the
    value is ``unknown``.
    """
    s = sessions.select("user_id", F.col("start_time").alias("_s_start"), F.col("end_time").alias("_s_end"),
                        F.col("platform").alias("_s_platform"), F.col("game_mode").alias("_s_mode"))
    found = asof_lookup(payments, s, ["user_id"], "payment_date", "_s_start",
                        ["_s_start", "_s_end", "_s_platform", "_s_mode"])
    end = F.coalesce(F.col("_s_end"),
                     F.col("_s_start") + F.expr(f"INTERVAL {OPEN_SESSION_LIMIT_HOURS} HOURS"))
    applies = F.col("_s_start").isNotNull() & (F.col("payment_date") < end)
    return found.select(
        *payments.columns,
        F.when(applies, F.coalesce(F.col("_s_platform"), F.lit("unknown"))).otherwise(F.lit("unknown")).alias("platform"),
        F.when(applies, F.coalesce(F.col("_s_mode"), F.lit("unknown"))).otherwise(F.lit("unknown")).alias("game_mode"),
    )


def session_attribution(payments: DataFrame, game_sessions: DataFrame) -> DataFrame:
    attributed = attribute_sessions(fact_payment(payments), fact_game_session(game_sessions))
    return attributed.select("payment_id", "user_id", "platform", "game_mode")


def session_attribution_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return session_attribution(t.payments, t.game_sessions)


# --------------------------------------------------------------------------- as-of payment view

def payment_user_asof(payments: DataFrame, player_changes: DataFrame) -> DataFrame:
    """Each payment with the player's country and rank as of the payment."""
    pay = fact_payment(payments).select("payment_id", "user_id", "payment_date")
    return user_state_at(pay, player_changes, "payment_date", ["country", "rank"])


def payment_user_asof_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return payment_user_asof(t.payments, t.player_changes)


# --------------------------------------------------------------------------- integrity audit

def _any_null(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def _violations(rows: DataFrame, found: dict[tuple[str, str], Column]) -> DataFrame:
    """A row per (table, rule) with the sum of its column over all rows, 0 if there are none."""
    counts = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                       F.coalesce(F.sum(count.cast("bigint")), F.lit(0)).alias("violations"))
              for (table, rule), count in found.items()]
    return rows.agg(F.array(*counts).alias("counts")).selectExpr("inline(counts)")


def _row_rules(df: DataFrame, table: str, keys: list[str], **rules: Column) -> DataFrame:
    """Repeated keys and the rows that break each of ``rules``, in one pass over the table."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(r) for r, c in rules.items()])
    return _violations(groups, {(table, "duplicate_key"): F.col("n") - 1, **{(table, r): F.col(r) for r in rules}})


def _unknown(known: Column, reference: DataFrame, **tables: tuple[DataFrame, str, str]) -> DataFrame:
    """Rows whose key (table: rows, column, rule) is null or not in ``reference``, for all tables in one shuffle.

    References and referring rows are counted per key together, without a join, so a key that very many rows share is
    summed up before the shuffle.
    """
    rows = reference.select(known.alias("key"), F.lit("").alias("source"))
    for table, (df, column, _) in tables.items():
        rows = rows.unionByName(df.select(F.col(column).alias("key"), F.lit(table).alias("source")))
    keys = rows.groupBy("key").agg(*[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in ("", *tables)])
    missing = F.col("key").isNull() | (F.col("n_") == 0)
    return _violations(keys, {(t, rule): F.when(missing, F.col(f"n_{t}")) for t, (_, _, rule) in tables.items()})


def integrity_audit(t: GameTables) -> DataFrame:
    """Violation counts of keys, references, required values and value sets in the raw tables."""
    lookups = {kind: t.game_lookups.where(F.col("kind") == kind) for kind in ("payment_method", "platform", "item_group")}
    items, promos = t.item_changes, t.promos
    parts = [
        _row_rules(t.purchases, "purchases", ["purchase_id"], null_value=_any_null(t.purchases),
                   bad_value=~F.coalesce(F.col("purchase_type").isin("silver", "gold"), F.lit(False))),
        _row_rules(t.payments, "payments", ["payment_id"], null_value=_any_null(t.payments)),
        _row_rules(t.game_sessions, "game_sessions", ["user_id", "start_time"]),
        _unknown(F.col("user_id"), t.player_changes, purchases=(t.purchases, "user_id", "unknown_user"),
                 payments=(t.payments, "user_id", "unknown_user"),
                 game_sessions=(t.game_sessions, "user_id", "unknown_user")),
        _unknown(F.col("item_id"), items, purchases=(t.purchases, "item_id", "unknown_item")),
        _unknown(F.col("id"), lookups["payment_method"], payments=(t.payments, "method_id", "unknown_method")),
        _unknown(F.col("name"), lookups["platform"], game_sessions=(t.game_sessions, "platform", "bad_value")),
        _unknown(F.col("id"), lookups["item_group"], promos=(promos, "group_id", "unknown_group")),
        _violations(t.player_changes, {("player_changes", "null_value"): _any_null(t.player_changes)}),
        _violations(items, {("item_changes", "no_price"): F.col("price_silver").isNull() & F.col("price_gold").isNull()}),
        _violations(promos, {("promos", "bad_period"): F.col("end_date") < F.col("start_date")}),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_integrity_audit(spark: SparkSession, folder: str, audit_path: str) -> None:
    """Write the violation counts as an audit table."""
    from martlet.sources.sinks import write_parquet

    write_parquet(integrity_audit(GameTables(spark, folder)), audit_path)


def integrity_audit_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_audit(GameTables(spark, folder))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PROMO_ELIGIBILITY_SQL = f"SELECT purchase_id, promo_id FROM {_sql.ELIGIBLE}"
PRICE_PURCHASE_SQL = f"SELECT * FROM {_sql.PRICE_PURCHASE}"
SESSION_ATTRIBUTION_SQL = f"SELECT * FROM {_sql.SESSION_ATTRIBUTION}"
PAYMENT_USER_ASOF_SQL = f"""
SELECT payment_id, user_id, payment_date, country, rank
FROM {_sql.user_at('(SELECT payment_id, user_id, payment_date FROM ' + _sql.FACT_PAYMENT + ')', 'payment_date',
                   ['country', 'rank'])}
"""
INTEGRITY_AUDIT_SQL = """
SELECT 'purchases' AS table_name, 'duplicate_key' AS rule, count(*) - count(DISTINCT purchase_id) AS violations FROM purchases
UNION ALL SELECT 'purchases', 'unknown_user', count(*) FROM purchases WHERE user_id NOT IN (SELECT user_id FROM player_changes WHERE user_id IS NOT NULL) OR user_id IS NULL
UNION ALL SELECT 'purchases', 'unknown_item', count(*) FROM purchases WHERE item_id NOT IN (SELECT item_id FROM item_changes WHERE item_id IS NOT NULL) OR item_id IS NULL
UNION ALL SELECT 'purchases', 'null_value', count(*) FROM purchases WHERE purchase_id IS NULL OR user_id IS NULL OR item_id IS NULL OR amount IS NULL OR purchase_type IS NULL OR purchase_date IS NULL OR loaded_at IS NULL
UNION ALL SELECT 'purchases', 'bad_value', count(*) FROM purchases WHERE purchase_type IS NULL OR purchase_type NOT IN ('silver', 'gold')
UNION ALL SELECT 'payments', 'duplicate_key', count(*) - count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'payments', 'unknown_user', count(*) FROM payments WHERE user_id NOT IN (SELECT user_id FROM player_changes WHERE user_id IS NOT NULL) OR user_id IS NULL
UNION ALL SELECT 'payments', 'unknown_method', count(*) FROM payments WHERE method_id NOT IN (SELECT id FROM game_lookups WHERE kind = 'payment_method') OR method_id IS NULL
UNION ALL SELECT 'payments', 'null_value', count(*) FROM payments WHERE payment_id IS NULL OR user_id IS NULL OR method_id IS NULL OR currency_id IS NULL OR currency_amount IS NULL OR gold_amount IS NULL OR payment_date IS NULL OR loaded_at IS NULL
UNION ALL SELECT 'game_sessions', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, start_time FROM game_sessions)) FROM game_sessions
UNION ALL SELECT 'game_sessions', 'unknown_user', count(*) FROM game_sessions WHERE user_id NOT IN (SELECT user_id FROM player_changes WHERE user_id IS NOT NULL) OR user_id IS NULL
UNION ALL SELECT 'game_sessions', 'bad_value', count(*) FROM game_sessions WHERE platform IS NULL OR platform NOT IN (SELECT name FROM game_lookups WHERE kind = 'platform')
UNION ALL SELECT 'player_changes', 'null_value', count(*) FROM player_changes WHERE user_id IS NULL OR nickname IS NULL OR email IS NULL OR registration_date IS NULL OR country IS NULL OR birth_date IS NULL OR gender IS NULL OR rank IS NULL OR silver_balance IS NULL OR gold_balance IS NULL OR changed_at IS NULL OR seq IS NULL OR loaded_at IS NULL
UNION ALL SELECT 'item_changes', 'no_price', count(*) FROM item_changes WHERE price_silver IS NULL AND price_gold IS NULL
UNION ALL SELECT 'promos', 'bad_period', count(*) FROM promos WHERE end_date < start_date
UNION ALL SELECT 'promos', 'unknown_group', count(*) FROM promos WHERE group_id NOT IN (SELECT id FROM game_lookups WHERE kind = 'item_group') OR group_id IS NULL
"""
