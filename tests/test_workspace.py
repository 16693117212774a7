"""Size-checked broadcasts and tables written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from estate_analytics.workspace import broadcast_if_small, materialize, new_run_dir, shared_dir


def join_plan(spark, small, big):
    joined = big.join(small, "k")
    joined.collect()
    return joined._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(5000).select((F.col("id") % 100).alias("k"), "id")
    small = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        assert "BroadcastHashJoin" in join_plan(spark, broadcast_if_small(small, 50), big)
        beyond = join_plan(spark, broadcast_if_small(small, 49), big)
        assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_materialize_writes_below_the_shared_folder(spark):
    df = spark.range(10).select((F.col("id") * 3).alias("x"))
    written = materialize(df, "probe")
    assert sorted(r.x for r in written.collect()) == [i * 3 for i in range(10)]
    files = written.inputFiles()
    assert files and all(shared_dir(spark).split(":", 1)[-1] in f for f in files)
    assert new_run_dir(spark, "a") != new_run_dir(spark, "a")
