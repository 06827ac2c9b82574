"""Joins with a frequent key against plain joins, and how evenly their rows are dealt. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from picoseq.operators.skew import frequent_keys, spread_join


@pytest.fixture(scope="module")
def rows(spark):
    key = F.expr("case when id % 2 = 0 then 'hot' when id % 50 = 1 then null else 'k' || (id % 3001) end")
    return spark.range(60_000).select(key.alias("key"), F.col("id").alias("read")).cache()


def test_frequent_keys(rows):
    found = frequent_keys(rows, "key")
    assert list(found) == ["hot"] and abs(found["hot"] - 0.5) < 0.01
    assert frequent_keys(rows.limit(0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_a_plain_join(spark, rows, how):
    facts = spark.range(2000).selectExpr("'k' || id key", "id fact").union(spark.sql("select 'hot', explode(array(7, 8))"))
    got, want = spread_join(rows, facts, "key", how), rows.join(facts, "key", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.count() == want.count()


def test_no_task_gets_much_more_than_the_others(spark, rows):
    facts = rows.filter("key is not null").groupBy("key").agg(F.max("read").alias("fact"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(before, ("false", "-1")):
        spark.conf.set(k, v)
    try:
        joined = spread_join(rows, facts, "key").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = sorted(r["count"] for r in joined)
    assert len(sizes) == 8 and sizes[-1] <= 3 * sizes[len(sizes) // 2]
