"""Test that published reports exactly match the output of their jobs."""

import pytest

from tests.support import assert_same_rows, frame
from tillcast.plans.reports import (
    exploration_report,
    publish_reports,
    verification_report,
)


def test_rerun_overwrites_report_even_with_empty_result(spark, tmp_path):
    for rows in ([(1,), (2,)], []):
        report_df = frame(spark, "n INT", rows)
        row_counts_df = publish_reports(
            spark, {"numbers": report_df.distinct}, tmp_path
        )
        assert dict(row_counts_df.collect()) == {"numbers": len(rows)}
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/numbers/current").collect(), rows
        )
