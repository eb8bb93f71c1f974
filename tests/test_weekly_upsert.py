"""Merging loaded weeks into the weekly purchase table, on a few rows made up for the test."""

import datetime as dt

from foldline.plans.fashion import upsert_week

SCHEMA = "t_dat date, customer_id string, article_id string, price double, sales_channel_id int"


def _table(spark, path):
    return sorted((r["customer_id"], r["article_id"], r["n_units"]) for r in spark.read.parquet(path).collect())


def test_loads_of_one_week_keep_each_other(spark, tmp_path):
    day, path = dt.date(2026, 3, 5), str(tmp_path / "weekly")
    first = spark.createDataFrame([(day, "a", "01", 1.0, 1), (day, "a", "02", 1.0, 1)], SCHEMA)
    second = spark.createDataFrame([(day, "b", "01", 1.0, 2), (day, "a", "02", 1.0, 1), (day, "a", "02", 1.0, 1)], SCHEMA)
    upsert_week(spark, path, first)
    upsert_week(spark, path, second)
    assert _table(spark, path) == [("a", "01", 1), ("a", "02", 2), ("b", "01", 1)]
    upsert_week(spark, path, second)
    assert _table(spark, path) == [("a", "01", 1), ("a", "02", 2), ("b", "01", 1)]


def test_a_later_load_of_another_table_replaces_all_of_it(spark, tmp_path):
    week, other = str(tmp_path / "weekly"), str(tmp_path / "other")
    upsert_week(spark, week, spark.createDataFrame([(dt.date(2026, 3, 5), "a", "01", 1.0, 1)], SCHEMA))
    for x in (1, 2):
        spark.createDataFrame([(x, x)], "k int, v int").write.mode("overwrite").partitionBy("k").parquet(other)
    assert [r["v"] for r in spark.read.parquet(other).collect()] == [2]
