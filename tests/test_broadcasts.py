"""Test which tables a lookup join broadcasts."""

from pyspark.sql import functions as F

from tests.support import configured
from tillcast.operators.skew import estimate_size_bytes, lookup
from tillcast.sources.folders import materialize


def test_small_file_with_high_row_count_is_not_broadcast(spark, capsys):
    days_df = spark.range(200_000).selectExpr("id div 50 AS store", "id % 50 AS day")
    lookup_df = materialize(days_df.withColumn("kind", F.lit("promo")))
    left_df = spark.range(100).selectExpr("id", "id AS store", "id AS day")
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": 2 * estimate_size_bytes(lookup_df)},
    ):
        joined_df = lookup(left_df, lookup_df, ["store", "day"], ["id"])
        joined_df.explain()
        kinds = {row.id: row.kind for row in joined_df.collect()}
    assert "Broadcast" not in capsys.readouterr().out
    assert kinds == {row_id: "promo" if row_id < 50 else None for row_id in range(100)}
