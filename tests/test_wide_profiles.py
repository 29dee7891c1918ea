"""Tests for column profiling of wide tables."""

from tillcast.operators.profile import fault_counts
from tillcast.sources.folders import materialize
from tillcast.tuning import WIDE_ROW_CODEGEN_CONF, tuned


def test_wide_table_profile_covers_all_columns_with_vectorized_scans(spark, capsys):
    column_exprs = [f"if(id < {i}, NULL, double(id)) AS c{i}" for i in range(45)]
    wide_df = materialize(spark.range(50).selectExpr(*column_exprs))
    with tuned(spark, WIDE_ROW_CODEGEN_CONF):
        profile_df = fault_counts(wide_df)
        profile_df.explain()
        actual = {row.column_name: tuple(row[1:]) for row in profile_df.collect()}
    assert "Batched: false" not in capsys.readouterr().out
    assert actual == {f"c{i}": (50, i, 0) for i in range(45)}
