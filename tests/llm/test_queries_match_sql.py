import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.llm import plain_sql, queries


@pytest.mark.parametrize(
    "query, statement, verdict",
    [
        (queries.near_duplicate_groups, plain_sql.NEAR_DUPLICATE_GROUPS, "kept"),
        (queries.benchmark_overlap, plain_sql.BENCHMARK_OVERLAP, "contaminated"),
        (queries.infilling_examples, plain_sql.INFILLING_EXAMPLES, "form"),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap", "infilling_examples"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement, verdict):
    expected_dtypes, expected_rows = run_sql(sample_dir, statement)
    result_df = query(spark, sample_dir)
    rows = result_df.collect()
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
    assert {row[verdict] for row in rows} in ({False, True}, {"plain", "psm", "spm"})
