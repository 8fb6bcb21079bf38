"""The bucketed neighbour fill against a brute-force scan of each key's sequence."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.operators import sequence
from martlet.operators.sequence import busiest, fill_from_neighbours, running_total, time_bucket

T0 = dt.datetime(2024, 1, 1)


def brute(rows, direction, inclusive):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            if direction == "forward":
                candidates = seq[: i + 1] if inclusive else seq[:i]
                vals = [c[3] for c in candidates if c[3] is not None]
                out[r[2]] = vals[-1] if vals else None
            else:
                candidates = seq[i:] if inclusive else seq[i + 1:]
                vals = [c[3] for c in candidates if c[3] is not None]
                out[r[2]] = vals[0] if vals else None
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 400), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=40),
       st.sampled_from(["forward", "backward"]), st.booleans())
def test_fill_matches_brute_force_across_buckets(spark, raw, direction, inclusive):
    # one hot key (1) spread over many months with gaps, values often missing
    rows = [(k, T0 + dt.timedelta(days=d), i, v) for i, (k, d, v) in enumerate(raw)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int, v int").withColumn("b", time_bucket("t"))
    got = fill_from_neighbours(df, ["k"], ["t", "id"], "b", "v", "filled", direction, inclusive)
    assert got.count() == len(rows)
    assert {r["id"]: r["filled"] for r in got.collect()} == brute(rows, direction, inclusive)


def test_only_the_busiest_keys_are_cut_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUSIEST", 1)
    rows = [(k, T0 + dt.timedelta(days=17 * i), 100 * k + i, i if i % 3 == 0 else None)
            for k, n in ((1, 40), (2, 20), (3, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int, v int")
    spread = busiest(df, "k")
    cut = df.withColumn("b", time_bucket("t", spread=spread))
    assert {r["k"]: r["n"] for r in cut.groupBy("k").agg(F.count_distinct("b").alias("n")).collect()} == {1: 22, 2: 1, 3: 1}
    for direction in ("forward", "backward"):
        got = fill_from_neighbours(cut, ["k"], ["t"], "b", "v", "filled", direction, False, spread)
        assert {r["id"]: r["filled"] for r in got.collect()} == brute(rows, direction, False)
    totals = {r["id"]: r["total"] for r in running_total(cut, ["k"], ["t"], "b", "id", "total", spread).collect()}
    assert totals == {r[2]: sum(o[2] for o in rows if o[0] == r[0] and o[1] <= r[1]) for r in rows}
