"""Test that raw files and staged lines load identically, and that bad lines are quarantined."""

import pytest

from tests import awkward_chain
from tests.support import assert_same_rows, configured
from tillcast.plans import loading
from tillcast.sources.delimited import read_lines
from tillcast.sources.exports import read_published


def write_input_files(directory, files):
    directory.mkdir()
    for name, lines in files.items():
        text = "".join(f"{line}\n" if isinstance(line, str) else "\n" for line in lines)
        (directory / name).write_bytes(text.encode())
    return directory.as_uri()


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}\r" for n in range(300)] for name in ("a b+c%.csv", "d.csv")
    }
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(
            spark, write_input_files(tmp_path / "files", files)
        ).collect()
    assert_same_rows(lines, awkward_chain.to_numbered_rows(files))


@pytest.mark.parametrize(
    ("job", "files"),
    [
        (loading.load_panel_files, awkward_chain.CSV_FILES),
        (loading.load_weather_files, awkward_chain.WEATHER_FILES),
    ],
)
def test_loading_raw_files_matches_loading_staged_lines(
    spark, awkward_dir, tmp_path, job, files
):
    loaded_df = job(
        spark, awkward_dir, tmp_path, files=write_input_files(tmp_path / "files", files)
    )
    assert_same_rows(loaded_df.collect(), job(spark, awkward_dir).collect())


def test_malformed_lines_are_quarantined_with_source_location(
    spark, awkward_dir, tmp_path
):
    loaded_df = loading.load_store_files(spark, awkward_dir, tmp_path)
    assert {row.promo_interval for row in loaded_df.collect()} == {
        "Jan,Apr,Jul,Oct",
        None,
    }
    malformed_df = read_published(spark, tmp_path / "store_files", part="bad_shape")
    source_lines_df = malformed_df.select("file_name", "line_no", "line_text")
    assert_same_rows(
        source_lines_df.collect(), [("store_a.csv", 4, "Jan,Apr,2,10,1,a")]
    )


def test_strict_audit_raises_on_first_invalid_file(spark, awkward_dir):
    with pytest.raises(
        loading.InvalidInputFileError, match="train_a.csv has 21 bad lines"
    ):
        loading.panel_file_audit(spark, awkward_dir, strict=True)
