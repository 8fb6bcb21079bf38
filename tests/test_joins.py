from __future__ import annotations

from martlet.operators.joins import broadcast_if_bounded


def plan_text(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_broadcast_only_within_the_proven_bound(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        marked = big.join(broadcast_if_bounded(small, max_bytes=80), "k")
        assert "BroadcastHashJoin" in plan_text(marked, capsys)
        refused = big.join(broadcast_if_bounded(small, max_bytes=79), "k")
        assert "BroadcastHashJoin" not in plan_text(refused, capsys)
        derived = small.groupBy("k").count()
        assert "BroadcastHashJoin" in plan_text(big.join(broadcast_if_bounded(derived, 80, bounded_by=small), "k"),
                                                 capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
