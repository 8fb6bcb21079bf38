"""DuckDB SQL building blocks for the warehouse queries' reference SQL.

The reference SQL states what a query returns in plain SQL over the raw
tables (registered as views under their names); tests compare it with the
Spark plans.
"""

from __future__ import annotations


def versions_sql(source: str, keys: list[str], ts: str, tiebreak: str | None, attrs: list[str]) -> str:
    """Periods in which ``attrs`` of each key stayed the same (NULL equals NULL)."""
    k = ", ".join(keys)
    order = f"ORDER BY {tiebreak} DESC" if tiebreak else ""
    changed = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in attrs)
    a = ", ".join(attrs)
    return f"""(
SELECT {k}, {a}, {ts} AS valid_from_dttm, lead({ts}) OVER (PARTITION BY {k} ORDER BY {ts}) AS valid_to_dttm
FROM (
  SELECT *, (row_number() OVER w = 1) OR {changed} AS opens
  FROM (SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {k}, {ts} {order}) = 1)
  WINDOW w AS (PARTITION BY {k} ORDER BY {ts})
) WHERE opens)"""


def latest_sql(source: str, keys: list[str], order: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"(SELECT {cols} FROM {source} QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1)"


USER_ATTRS = ["nickname", "email", "registration_date", "country", "birth_date", "gender", "rank",
              "silver_balance", "gold_balance"]
ITEM_ATTRS = ["group_id", "name", "rarity_level", "price_silver", "price_gold"]

DIM_USER_HISTORY = versions_sql("player_changes", ["user_id"], "changed_at", "seq", USER_ATTRS)
DIM_ITEM_HISTORY = versions_sql("item_changes", ["item_id"], "changed_at", "seq", ITEM_ATTRS)
FACT_PAYMENT = latest_sql("payments", ["payment_id"], "loaded_at DESC",
                          ["payment_id", "user_id", "method_id", "currency_id", "currency_amount", "gold_amount",
                           "payment_date"])
FACT_GAME_SESSION = f"""(
SELECT user_id, start_time, end_time,
       CAST(floor(epoch_us(end_time - start_time) / 60000000) AS INTEGER) AS duration, game_mode, platform
FROM {latest_sql('game_sessions', ['user_id', 'start_time'], '(end_time IS NOT NULL) DESC, loaded_at DESC, '
                 '(game_mode IS NOT NULL)::INT + (platform IS NOT NULL)::INT DESC',
                 ['user_id', 'start_time', 'end_time', 'game_mode', 'platform'])})"""
PURCHASES = latest_sql("purchases", ["purchase_id"], "loaded_at DESC",
                       ["purchase_id", "user_id", "item_id", "amount", "purchase_type", "purchase_date"])


def user_at(events: str, ts: str, values: list[str]) -> str:
    """Events with the player's dim_user_history values valid at ``ts`` (left join)."""
    cols = ", ".join(f"u.{v}" for v in values)
    return f"""(SELECT e.*, {cols} FROM {events} e LEFT JOIN {DIM_USER_HISTORY} u
  ON e.user_id = u.user_id AND u.valid_from_dttm <= e.{ts} AND (u.valid_to_dttm IS NULL OR e.{ts} < u.valid_to_dttm))"""


def item_at(events: str, ts: str, values: list[str]) -> str:
    cols = ", ".join(f"i.{v}" for v in values)
    return f"""(SELECT e.*, {cols} FROM {events} e LEFT JOIN {DIM_ITEM_HISTORY} i
  ON e.item_id = i.item_id AND i.valid_from_dttm <= e.{ts} AND (i.valid_to_dttm IS NULL OR e.{ts} < i.valid_to_dttm))"""


ELIGIBLE = f"""(
SELECT p.*, pr.promo_id, pr.discount, pr.discount_type
FROM {user_at(item_at(PURCHASES, 'purchase_date', ['group_id']), 'purchase_date', ['country', 'rank', 'registration_date'])} p
JOIN promos pr ON p.group_id = pr.group_id
  AND pr.start_date <= CAST(p.purchase_date AS DATE) AND CAST(p.purchase_date AS DATE) <= pr.end_date
  AND (pr.target_country IS NULL OR coalesce(p.country = pr.target_country, false))
  AND (pr.target_rank IS NULL OR coalesce(p.rank >= pr.target_rank, false))
  AND (pr.target_account_age IS NULL
       OR coalesce(date_diff('day', p.registration_date, CAST(p.purchase_date AS DATE)) >= pr.target_account_age, false)))"""

PRICE_PURCHASE = f"""(
WITH best AS (
  SELECT purchase_id, arg_max(promo_id, CAST(discount AS BIGINT) * 1000000000000 - promo_id) AS promo_id, max(discount) AS discount
  FROM {ELIGIBLE} WHERE discount_type = purchase_type OR discount_type = 'both' GROUP BY purchase_id),
priced AS (
  SELECT p.purchase_id, p.amount,
         CASE WHEN p.purchase_type = 'silver' THEN price_silver WHEN p.purchase_type = 'gold' THEN price_gold END
           AS unit_price
  FROM {item_at(PURCHASES, 'purchase_date', ['price_silver', 'price_gold'])} p)
SELECT pr.purchase_id, b.promo_id, CAST(pr.unit_price AS DECIMAL(15,2)) AS unit_price,
       CAST(round(CAST(pr.amount AS DECIMAL(38,6)) * pr.unit_price * (100 - coalesce(b.discount, 0)) / 100, 2)
            AS DECIMAL(15,2)) AS total_price
FROM priced pr LEFT JOIN best b ON pr.purchase_id = b.purchase_id)"""

SESSION_ATTRIBUTION = f"""(
WITH pay AS {FACT_PAYMENT}, s AS {FACT_GAME_SESSION},
pick AS (
  SELECT p.payment_id, p.user_id, p.payment_date,
         arg_max(s.start_time, s.start_time) AS s_start
  FROM pay p LEFT JOIN s ON s.user_id = p.user_id AND s.start_time <= p.payment_date
  GROUP BY ALL)
SELECT k.payment_id, k.user_id,
       CASE WHEN s.start_time IS NOT NULL AND k.payment_date < coalesce(s.end_time, s.start_time + INTERVAL 24 HOURS)
            THEN coalesce(s.platform, 'unknown') ELSE 'unknown' END AS platform,
       CASE WHEN s.start_time IS NOT NULL AND k.payment_date < coalesce(s.end_time, s.start_time + INTERVAL 24 HOURS)
            THEN coalesce(s.game_mode, 'unknown') ELSE 'unknown' END AS game_mode
FROM pick k LEFT JOIN s ON s.user_id = k.user_id AND s.start_time = k.s_start)"""
