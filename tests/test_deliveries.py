"""Test the checks on delivered files in a landing directory. All file contents are synthetic."""

import gzip

import pytest

from feederlake import jobs
from feederlake.definitions import get_sql_definition
from feederlake.session import temporary_settings
from feederlake.sources.archive import ARCHIVE, restore_deliveries
from feederlake.sources.datasets import read_dataset
from feederlake.sources.delimited import split_contents
from tests.support import assert_matches_sql, assert_rows, write_landing_file

FOLDER = "utility2/circuits"


@pytest.fixture(scope="module")
def odd_landing(spark, odd_dir, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    restore_deliveries(read_dataset(spark, odd_dir, ARCHIVE), landing_dir)
    return landing_dir


@pytest.mark.parametrize(
    "name",
    [
        "bronze_header_drift",
        "bronze_infer_extra_types",
        "bronze_rescued_cells",
        "resent_files",
    ],
)
def test_landing_dir_results_match_archive_results(spark, odd_dir, odd_landing, name):
    non_empty_files_cte = (
        "WITH landing_files AS (FROM landing_files WHERE content <> '')"
    )
    sql = f"{non_empty_files_cte} FROM ({get_sql_definition(name)})"
    assert_matches_sql(getattr(jobs, name)(spark, odd_landing), odd_dir, sql)


def test_landing_files_are_reported_by_name_regardless_of_partitioning(spark, tmp_path):
    text = "feeder_max_hc,master_cdf\n" + "1,C1\nn/a,C2\n2\n" * 1000
    write_landing_file(tmp_path, f"{FOLDER}/june.csv", text)
    write_landing_file(tmp_path, f"{FOLDER}/again/june.csv", text, at="2026-06-02")
    write_landing_file(tmp_path, "stray.csv", text)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        drift_df = jobs.bronze_header_drift(spark, str(tmp_path), with_names=True)
        rescued_df = jobs.bronze_rescued_cells(spark, str(tmp_path), with_names=True)
    assert_rows(
        drift_df.select(
            "feed", "file_name", "reordered", "record_count", "short_records"
        ),
        [("circuits", "june.csv", True, 3000, 1000)] * 2,
    )
    assert_rows(
        rescued_df.select("file_name", "raw_text", "cell_count"),
        [("june.csv", "n/a", 1000)] * 2,
    )
    resent_df = jobs.resent_files(spark, str(tmp_path), with_names=True)
    assert_rows(
        resent_df.select("original_file_name", "same_day"), [("june.csv", False)]
    )


@pytest.mark.parametrize("piece_length", [1, 7, 1000])
def test_archived_file_is_split_only_on_line_boundaries(spark, piece_length):
    lines = [f"{n},{'x' * n}" for n in range(20)]
    content = "\ufeff\r\n A ,b\r\n" + "\r\n \n".join(lines)
    files_df = spark.createDataFrame([(1, content)], "file_id bigint, content string")
    chunks = split_contents(files_df, piece_length).collect()
    assert all(chunk.header == ["a", "b"] for chunk in chunks)
    assert sorted(line for chunk in chunks for line in chunk.lines) == sorted(lines)


def test_checks_tolerate_misnamed_and_truncated_gzip_files(spark, tmp_path):
    text = "master_cdf\nC1\n"
    write_landing_file(tmp_path, f"{FOLDER}/plain.csv.gz", text)
    (tmp_path / FOLDER / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / FOLDER / "cut.csv.gz").write_bytes(gzip.compress(text.encode())[:-9])
    assert jobs.resent_files(spark, str(tmp_path)).count() == 1
    drift_df = jobs.bronze_header_drift(spark, str(tmp_path), with_names=True)
    expected = [("plain.csv.gz", 1), ("packed.csv.gz", 1)]
    assert_rows(drift_df.select("file_name", "record_count"), expected)
