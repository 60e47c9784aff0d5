"""Appends that search only the parts of a table that may hold their keys.  Rows are made up."""

import pytest
from pyspark.sql import functions as F
from tripcraft.sources import key_filters
from tripcraft.sources.key_filters import append_new_keys, parts_to_search


def _bag(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_appends_are_exact_and_skip_parts_without_their_keys(spark, tmp_path):
    path, key = str(tmp_path / "t"), ["a", "b"]
    rows = spark.range(6_000).select(F.col("id").alias("a"), F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("b"), (F.col("id") % 4).alias("month"))
    append_new_keys(rows.where("a < 2000"), path, key, "month")
    new = rows.where("a between 3000 and 3100")
    assert parts_to_search(new, path, "month", key) == []
    assert parts_to_search(new.union(rows.where("a = 6")), path, "month", key) == [2]
    twice = append_new_keys(rows.where("a between 1000 and 3000").union(rows.where("a = 2500")), path, key, "month")
    assert _bag(twice) == _bag(rows.where("a <= 3000").union(rows.where("a = 2500")))
    assert _bag(append_new_keys(rows.where("a <= 3000"), path, key, "month")) == _bag(twice)


@pytest.mark.parametrize("few", [0, 12, 200_000])
def test_parts_with_few_and_many_rows_of_a_batch_give_the_same_table(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(key_filters, "FEW", few)
    path, rows = str(tmp_path / "t"), spark.range(2_000).select(F.nullif("id", F.lit(8)).alias("id"), F.when(F.col("id") < 10, 1).otherwise(2).alias("month"))
    assert key_filters.thin_parts(rows, "month") == {0: ([], [1, 2]), 12: ([1], [2]), 200_000: ([1, 2], [])}[few]
    append_new_keys(rows.where("id between 5 and 1500 or id is null"), path, ["id"], "month")
    assert _bag(append_new_keys(rows.union(rows.where("id in (3, 9, 1800)")), path, ["id"], "month")) == _bag(rows.union(rows.where("id in (3, 1800)")))


def test_a_table_without_filters_gets_them(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(100).select("id", (F.col("id") % 2).alias("month"))
    rows.where("id < 60").write.partitionBy("month").parquet(path)
    assert _bag(append_new_keys(rows, path, ["id"], "month")) == _bag(rows)
