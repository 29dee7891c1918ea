"""Tests for store master data imputation on a few synthetic stores."""

import math
import shutil

from tests.support import assert_same_rows, frame, write_tables
from tillcast.features.competitors import impute_competitors
from tillcast.plans.loading import load_store_files
from tillcast.plans.stores import complete_store_master
from tillcast.sources.tables import SCHEMAS

CAMPAIGN = (1, None, 2013, 'Jan, "Apr",Jul')


def make_store_rows(*competitors):
    return [
        (n, "A", None, *competitor, *CAMPAIGN)
        for n, competitor in enumerate(competitors)
    ]


def test_imputes_only_invalid_values_with_medians_and_export_reloads(
    spark, tmp_path, any_limits
):
    input_rows = make_store_rows(
        (0.0, 12, 2010),
        (100.0, 1, 2011),
        (300.0, 3, 1905),
        (900.0, 6, 2016),
        (-1.0, 0, 2014),
        (math.nan, 5, None),
        (math.inf, 13, 10_000),
    )
    expected = make_store_rows(
        *[row[3:6] for row in input_rows[:4]], (200.0, 12, 2014), (200.0, 5, 2010)
    )
    expected.append((6, "A", None, 200.0, 12, 2010, *CAMPAIGN))
    data_dir = write_tables(tmp_path / "data", {"stores": input_rows})
    imputed_df = complete_store_master(spark, data_dir, output=str(tmp_path / "out"))
    assert_same_rows(
        imputed_df.collect(), [(*row, row[0] > 3, row[0] > 3) for row in expected]
    )
    reimputed_rows = impute_competitors(imputed_df).collect()
    assert_same_rows(reimputed_rows, [(*row, False, False) for row in expected])

    (tmp_path / "delivered").mkdir()
    for part_file in (tmp_path / "out" / "current").glob("*.csv"):
        shutil.copy(part_file, tmp_path / "delivered" / f"store_{part_file.name}")
    loaded_df = load_store_files(spark, data_dir, files=str(tmp_path / "delivered"))
    assert_same_rows(loaded_df.drop("file_name").collect(), expected)


def test_invalid_values_become_null_when_no_median_exists(spark):
    stores_df = frame(
        spark, SCHEMAS["stores"], make_store_rows((-5.0, 0, 2014), (None, 5, 0))
    )
    expected = make_store_rows((None, None, 2014), (None, 5, None))
    actual = impute_competitors(stores_df).collect()
    assert_same_rows(actual, [(*row, False, False) for row in expected])
