"""Versioned history (type-2 slowly changing dimensions) and as-of lookups.

Both are expressed with windows over each key's time sequence, cut into time
buckets so that a hot key spreads over several tasks (see ``sequence``).
Neither pairs every event of a key with every version of it: as-of lookups
union the two sides and carry the last version forward, which is linear in
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.dedupe import latest_per_key
from martlet.operators.sequence import DEFAULT_BUCKET, fill_from_neighbours, time_bucket

VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"


def version_starts(
    changes: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str | None,
    attrs: Sequence[str],
    valid_from: str = VALID_FROM,
    bucket_unit: str = DEFAULT_BUCKET,
    spread: Column | None = None,
) -> DataFrame:
    """The changes that open a version (``keys``, ``attrs``, ``valid_from``), without their ends.

    Enough for as-of lookups, which only need each version's start. Of several
    changes of one key at the same ``ts`` only the one with the greatest
    ``tiebreak`` counts (exact repeats collapse the same way); a change opens
    a version when any attribute differs from the previous counted change,
    NULL equal to NULL. ``spread`` (here and below) tells which keys have too
    many rows for one task, see ``sequence.busiest``; default: any may.
    """
    return _opened(changes, keys, ts, tiebreak, attrs, valid_from, bucket_unit, spread).drop("_bucket")


def _opened(changes: DataFrame, keys: Sequence[str], ts: str, tiebreak: str | None, attrs: Sequence[str], valid_from: str,
            bucket_unit: str, spread: Column | None) -> DataFrame:
    """The ``version_starts`` with their time bucket.

    The changes are dealt out by key and bucket once, which serves every later step.
    """
    keys, attrs = list(keys), list(attrs)
    rows = changes.select(*keys, ts, *([] if tiebreak is None else [tiebreak]), *attrs,
                          time_bucket(ts, bucket_unit, spread).alias("_bucket"))
    dealt, instant = rows.repartition(*keys, "_bucket"), [*keys, "_bucket", ts]
    counted = dealt.dropDuplicates(instant) if tiebreak is None else latest_per_key(dealt, instant, [tiebreak], attrs)
    staged = counted.withColumn("_state", F.struct(*attrs))
    with_prev = fill_from_neighbours(staged, keys, [ts], "_bucket", "_state", "_previous", "forward", inclusive=False,
                                     spread=spread)
    opened = with_prev.where(F.col("_previous").isNull() | ~F.col("_previous").eqNullSafe(F.col("_state")))
    return opened.select(*keys, *attrs, F.col(ts).alias(valid_from), "_bucket")


def collapse_versions(
    changes: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str | None,
    attrs: Sequence[str],
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
    bucket_unit: str = DEFAULT_BUCKET,
    spread: Column | None = None,
) -> DataFrame:
    """Periods in which ``attrs`` of each key stayed the same.

    The versions of ``version_starts``, each closed by the next version's
    start (``valid_to`` NULL for the current one), so periods neither overlap
    nor leave gaps. Windows run per key and time bucket (see ``sequence``), so
    a hot key is not sorted by one task alone.
    """
    keys, attrs = list(keys), list(attrs)
    staged = _opened(changes, keys, ts, tiebreak, attrs, valid_from, bucket_unit, spread)
    with_next = fill_from_neighbours(staged, keys, [valid_from], "_bucket", valid_from, valid_to, "backward",
                                     inclusive=False, spread=spread)
    return with_next.select(*keys, *attrs, valid_from, valid_to)


def asof_lookup(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_ts: str,
    version_ts: str,
    values: Sequence[str],
    inclusive: bool = True,
    bucket_unit: str = DEFAULT_BUCKET,
    spread: Column | None = None,
) -> DataFrame:
    """Add to each event the ``values`` of the latest version of its key starting at or before it.

    With ``inclusive`` a version starting exactly at the event's time applies
    (the newer version wins a boundary). Events without such a version, or
    with a NULL key, get NULL values; every event is kept exactly once.
    Events and versions are unioned and the last version is carried forward
    along each key's time sequence, so no event is paired with every version.
    """
    keys, values = list(keys), list(values)
    event_cols = events.columns
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = events.where(has_key)
    unkeyed = events.where(~has_key)

    version_rank = 0 if inclusive else 2
    version_type = versions.select(F.struct(*values)).schema[0].dataType
    left = keyed.select(
        *keys,
        F.col(event_ts).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*event_cols).alias("_event"),
        F.lit(None).cast(version_type).alias("_version"),
    )
    right = versions.where(F.col(version_ts).isNotNull()).select(
        *keys,
        F.col(version_ts).alias("_t"),
        F.lit(version_rank).alias("_side"),
        F.lit(None).cast(left.schema["_event"].dataType).alias("_event"),
        F.struct(*values).alias("_version"),
    )
    merged = left.unionByName(right).withColumn("_bucket", time_bucket("_t", bucket_unit, spread))
    filled = fill_from_neighbours(merged, keys, ["_t", "_side"], "_bucket", "_version", "_current", "forward", spread=spread)
    found = filled.where(F.col("_side") == 1).select(
        *[F.col("_event")[c].alias(c) for c in event_cols],
        *[F.col("_current")[v].alias(v) for v in values],
    )
    missing = unkeyed.select(*event_cols, *[F.lit(None).cast(versions.schema[v].dataType).alias(v) for v in values])
    return found.unionByName(missing)


def asof_range_join(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    event_ts: str,
    values: Sequence[str],
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
) -> DataFrame:
    """As-of lookup against a small, bounded period table (left join on key and period).

    Meant for fixed dimensions (such as the item catalogue) that the caller has
    proven small enough to broadcast: every event meets only the few periods
    of its own key, and the event side is never shuffled.
    """
    keys, values = list(keys), list(values)
    p = periods.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(valid_from).alias("_p_from"),
                       F.col(valid_to).alias("_p_to"), *[F.col(v).alias(f"_p_{v}") for v in values])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_p_{k}"))
    cond = cond & (F.col("_p_from") <= F.col(event_ts)) & (F.col("_p_to").isNull() | (F.col(event_ts) < F.col("_p_to")))
    joined = events.join(p, cond, "left")
    return joined.select(*events.columns, *[F.col(f"_p_{v}").alias(v) for v in values])
