"""Repeated records in a stream are dropped however far apart they arrive.  Rows are made up."""

from pyspark.sql import functions as F

from tripcraft.streaming import streams


def test_repeats_are_dropped_across_restarts_without_state_in_memory(spark, tmp_path):
    rows = spark.range(40).select(F.nullif(F.col("id") % 10, F.lit(3)).alias("n"), F.lit(-0.0).alias("extra"), F.when(F.col("id") % 5 > 0, F.concat(F.lit("f"), F.col("id") % 5)).alias("source_file"))
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in (rows.where("n < 7"), rows, rows.where("n is null")):
        part.coalesce(1).write.mode("append").parquet(landing)
        streams.dedup_raw(streams.raw_stream(spark, landing, rows.schema), sink, checkpoint)
    stored = spark.read.parquet(sink).drop("batch_id")
    assert sorted(map(str, stored.collect())) == sorted(set(map(str, rows.collect())))
    assert not (tmp_path / "checkpoint" / "state").exists()
