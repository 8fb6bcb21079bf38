"""Values from neighbouring rows of a key's time sequence, safe for hot keys.

A window partitioned only by an entity key sends every row of that key to
one task; if one player or email holds a large share of all rows, that task
sorts them alone. Here the sequence of each key is cut into time buckets and
windows run per (key, bucket), so a hot key spreads over as many tasks as it
has buckets. Values crossing a bucket edge come from a per-(key, bucket)
summary (one row per bucket, built with a partial aggregation) and a window
over those summaries, which is small even for the hottest key.

Most keys have about one row per bucket, so their summary is as large as the
rows. Where the busiest keys are known (``busiest``), only those are cut into
buckets and summed up; every other key's sequence stays whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "month"
#: Bucket of the sequences that aren't cut; no truncated time equals it.
WHOLE = dt.datetime(9999, 1, 1, 0, 0, 1)
#: So many keys are cut into buckets; any other key has less than a hundredth of the rows.
BUSIEST = 100


def busiest(rows: DataFrame, key: str) -> Column:
    """Whether ``key`` is among those with the most ``rows``, or NULL: the ``spread`` of the functions below."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return F.col(key).isin([r[0] for r in counts.orderBy(F.desc("count"), key).limit(BUSIEST).collect()]) | F.col(key).isNull()


def time_bucket(ts: str, unit: str = DEFAULT_BUCKET, spread: Column | None = None) -> Column:
    """Bucket of a timestamp: its start truncated to ``unit`` (monotonic in time).

    With ``spread``, keys for which it doesn't hold have a single bucket.
    """
    start = F.date_trunc(unit, F.col(ts))
    return start if spread is None else F.when(spread, start).otherwise(F.lit(WHOLE))


def fill_from_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    value: str | Sequence[str],
    out: str | Sequence[str],
    direction: str = "forward",
    inclusive: bool = True,
    spread: Column | None = None,
) -> DataFrame:
    """Add ``out``: the nearest non-NULL ``value`` of the same key, looking back or ahead.

    ``forward`` takes the last non-NULL value among rows ordered before the
    row (and the row itself if ``inclusive``); ``backward`` takes the first
    non-NULL value among rows ordered after it. Rows are ordered by
    ``bucket`` then ``order``, where ``bucket`` must not decrease along
    ``order`` (such as a truncated timestamp). Several columns can be filled
    at once (``value`` and ``out`` as lists): they share the windows and the
    summary, so the input plan is referenced only twice however many columns
    are filled. ``spread`` is that of the ``time_bucket``.
    """
    keys, order = list(keys), list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    forward = direction == "forward"
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    if forward:
        near = in_bucket.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        pick, outermost = F.last, F.max_by
    else:
        near = in_bucket.rowsBetween(0 if inclusive else 1, Window.unboundedFollowing)
        pick, outermost = F.first, F.min_by
    # The summary is a plain aggregation: every task sums up its own rows before the shuffle, and rows that
    # are dealt out by key and bucket already aren't shuffled again, neither for the summary nor for the windows.
    # Each step is a single select: every DataFrame call re-analyses the plan.
    n = len(values)
    with_local = df.select(
        "*", *[pick(v, ignorenulls=True).over(near).alias(f"_local{i}") for i, v in enumerate(values)])
    buckets = (df if spread is None else df.where(spread)).groupBy(*keys, bucket).agg(
        *[outermost(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_edge{i}") for i, v in enumerate(values)])
    across = Window.partitionBy(*keys).orderBy(bucket)
    beyond = (across.rowsBetween(Window.unboundedPreceding, -1) if forward
              else across.rowsBetween(1, Window.unboundedFollowing))
    edges = buckets.select(*keys, bucket,
                           *[pick(f"_edge{i}", ignorenulls=True).over(beyond).alias(f"_carried{i}") for i in range(n)])
    joined = with_local.join(edges, [*keys, bucket], "left")
    return joined.select(
        *df.columns, *[F.coalesce(f"_local{i}", f"_carried{i}").alias(o) for i, o in enumerate(outs)])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  value: str | Sequence[str], out: str | Sequence[str], spread: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Within a bucket the sum runs over a window; the totals of earlier buckets
    come from a per-(key, bucket) summary summed over the key's buckets.
    Several columns can be summed at once (lists), sharing windows and summary.
    ``spread`` is that of the ``time_bucket``.
    """
    keys, order = list(keys), list(order)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = len(values)
    staged = df.select(
        "*",
        *[F.sum(v).over(upto).alias(f"_local{i}") for i, v in enumerate(values)],
        *[F.sum(v).over(whole_bucket).alias(f"_total{i}") for i, v in enumerate(values)],
    )
    totals = (staged if spread is None else staged.where(spread)).groupBy(*keys, bucket).agg(*[F.first(f"_total{i}").alias(f"_total{i}") for i in range(n)])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, bucket, *[F.sum(f"_total{i}").over(earlier).alias(f"_prior{i}") for i in range(n)])
    joined = staged.join(prior, [*keys, bucket], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_local{i}") + F.coalesce(F.col(f"_prior{i}"), F.lit(0))).alias(o) for i, o in enumerate(outs)])
