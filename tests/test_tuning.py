"""Tests for Spark configuration that scales with input size."""

from tillcast.tuning import ROWS_PER_PARTITION, get_shuffle_conf, tuned


def test_shuffle_partitions_scale_with_row_count(spark, capsys):
    assert get_shuffle_conf(spark, 1000) == {}
    with tuned(spark, get_shuffle_conf(spark, 900 * ROWS_PER_PARTITION)):
        spark.range(9).repartition("id").explain()
    assert ", 900)" in capsys.readouterr().out
