"""Test that Arrow batches of wide numeric rows are limited by row count only."""

import pytest

from tillcast.features import storage

BYTE_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
NONE = str(2**31 - 1)


@pytest.fixture
def limits_during(spark, monkeypatch):
    def spy_on(module, name):
        limits, original = [], getattr(module, name)

        def wrapper(*args):
            limits.append(spark.conf.get(BYTE_LIMIT))
            return original(*args)

        monkeypatch.setattr(module, name, wrapper)
        return limits

    return spy_on


def test_build_disables_byte_limit_while_counting_outliers(
    spark, awkward_dir, tmp_path, limits_during
):
    limits = limits_during(storage, "count_outliers")
    assert not storage.open_matrix(spark, awkward_dir, tmp_path).census().isEmpty()
    assert limits == [NONE] and spark.conf.get(BYTE_LIMIT) != NONE
