"""Tests for bronze file ingestion. All file contents, including corrupt files, are synthetic."""

import bz2
import gzip
import json

import pyarrow as pa
import pytest

from feederlake.options import ModelOptions
from feederlake.plans.replay import bronze_ingest_all_feeds, load_files_by_suffix
from feederlake.quality.deliveries import bronze_infer_extra_types
from feederlake.session import temporary_settings
from feederlake.sources.archive import restore_deliveries
from feederlake.sources.datasets import read_dataset
from feederlake.sources.extracts import read_extract, read_extracts
from feederlake.sources.feeds import read_bundled_declaration, parse_declaration
from feederlake.storage.catalog import Catalog
from feederlake.storage.files import BATCH_BYTES_SETTING
from feederlake.streaming.ingest import ingest
from tests.support import (
    assert_rows,
    day,
    write_landing_file,
    fail_next_commit,
    moment,
    write_tables,
)

FOLDER = "utility2/install_der"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


def load(catalog, landing):
    ingest(catalog, str(landing))
    return catalog.bronze(catalog.feed(FOLDER)).read()


def archive_row(file_name, content, **extra_fields):
    return dict(
        utility="utility2",
        feed="install_der",
        file_name=file_name,
        content=content,
        **extra_fields,
    )


def test_matches_columns_by_name_regardless_of_header_format_and_quoting(
    catalog, landing
):
    files = {
        "plain.csv": "der_id,der_type,der_nameplate_rating\n01,PV,1.5\n",
        "moved.txt": '﻿"DER_NAMEPLATE_RATING", Der_Id ,der_type\r\n 2 , b ,"x, ""y"""\r\n',
        "ragged": '\n  \nder_id,der_type,der_id\nshort\n\nlong,Wind,second,surplus\n,""\nlast,a\rb',
        "header only.csv": "der_id\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        write_landing_file(landing, f"{FOLDER}/{name}", text)
    assert_rows(
        load(catalog, landing).select("der_id", "der_type", "der_nameplate_rating"),
        [
            ("01", "PV", 1.5),
            (" b ", 'x, "y"', 2.0),
            ("short", None, None),
            ("long", "Wind", None),
            (None, None, None),
            ("last", "a\rb", None),
        ],
    )


def test_parses_one_record_per_line_with_unbalanced_quotes_and_large_fields(
    catalog, landing
):
    large_value = 'a,"b' * 50_000
    lines = [
        'a,"open',
        'b,x"y',
        'c,"' + large_value.replace('"', '""') + '"',
        "der_id,der_type",
    ]
    write_landing_file(
        landing, f"{FOLDER}/a.csv", "\n".join(["der_id,der_type", *lines])
    )
    type_by_id = dict(load(catalog, landing).select("der_id", "der_type").collect())
    assert sorted(type_by_id) == ["a", "b", "c", "der_id"]
    assert type_by_id["c"] == large_value


def test_rows_include_source_metadata_and_rescued_cells(catalog, landing):
    text = 'der_id,der_nameplate_rating,interconnection_cost\na,"1,240.5", \nb,2,3\n'
    write_landing_file(landing, f"{FOLDER}/June 100%+.csv", text, at="2026-06-01 23:30")
    columns = [
        "utility_id",
        "data_type",
        "source_file",
        "ingestion_timestamp",
        "ingestion_date",
    ]
    metadata = (
        "2",
        "install_der",
        "June 100%+.csv",
        moment("2026-06-01 23:30"),
        day("2026-06-01"),
    )
    assert_rows(
        load(catalog, landing).select(*columns, "record_id", "rescued_cells"),
        [(*metadata, 1, '{"der_nameplate_rating":"1,240.5"}'), (*metadata, 2, None)],
    )


def test_preserves_header_and_line_order_across_input_splits(spark, catalog, landing):
    ids = [f"id{n}" for n in range(2000)]
    write_landing_file(
        landing,
        f"{FOLDER}/big.csv",
        "der_type,der_id\n" + "".join(f"PV,{i}\n" for i in ids),
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        bronze_df = load(catalog, landing)
    assert len(bronze_df.inputFiles()) > 1
    assert [row.der_id for row in bronze_df.orderBy("record_id").collect()] == ids


def test_coalesces_small_files_and_preserves_line_numbers(catalog, landing):
    for n in range(40):
        write_landing_file(landing, f"{FOLDER}/{n}.csv", f"der_id\n{n}a\n{n}b\n")
    bronze_df = load(catalog, landing)
    assert len(bronze_df.inputFiles()) == 1
    assert_rows(
        bronze_df.select("source_file", "record_id", "der_id"),
        [
            (f"{n}.csv", line, f"{n}{suffix}")
            for n in range(40)
            for line, suffix in enumerate("ab", 1)
        ],
    )


def test_loads_compressed_files(catalog, landing):
    (landing / FOLDER).mkdir(parents=True)
    (landing / FOLDER / "a.csv.gz").write_bytes(gzip.compress(b"der_id\nzipped\n"))
    assert_rows(load(catalog, landing).select("der_id"), [("zipped",)])


def test_loads_files_with_wrong_extension_and_skips_corrupt_files(
    catalog, landing, caplog
):
    contents = {
        "good.csv": b"der_id\ngood\n",
        "plain.csv.gz": "\N{BYTE ORDER MARK}der_id,extra\r\n\r\nplain,1\r\n".encode(),
        "other.GZ": bz2.compress(b"der_id\nbzip"),
        "fast.zst": pa.compress(b"der_id\nzstd", "zstd", asbytes=True),
        "cut.csv.gz": gzip.compress(b"der_id\n" + b"half\n" * 9999)[:-9],
    }
    (landing / FOLDER).mkdir(parents=True)
    for name, content in contents.items():
        (landing / FOLDER / name).write_bytes(content)
    for _ in range(2):
        assert_rows(
            load(catalog, landing).select("der_id"),
            zip(["good", "plain", "bzip", "zstd"]),
        )
    (corrupt_file,) = catalog.unreadable_files(catalog.feed(FOLDER)).read().collect()
    assert (
        corrupt_file.file_path.endswith("cut.csv.gz")
        and caplog.text.count("cut.csv.gz") == 1
    )


def test_header_names_are_not_interpreted_as_sql(catalog, landing):
    names = ["fee_${year}", "${a}", "${spark.master}", "it's \\u0041", "delivered_on"]
    write_landing_file(
        landing,
        f"{FOLDER}/a.csv",
        ",".join(names) + ",delivered_file_id\n1,2,3,4,5,6\n",
    )
    load(catalog, landing)
    write_landing_file(landing, f"{FOLDER}/b.csv", "${a}\nmany\n")
    first, second = load(catalog, landing).orderBy("source_file").collect()
    assert [first[name] for name in [*names, "delivered_delivered_file_id"]] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert second.rescued_cells == '{"${a}":"many"}'


@pytest.mark.parametrize("batch_bytes", ["1", "1000000"])
def test_rescues_extra_columns_of_wide_file_without_affecting_other_files(
    spark, catalog, landing, batch_bytes
):
    extra_columns = {f"c{n}": str(n) for n in range(2001)}
    wide_csv = (
        f"der_id,{','.join(extra_columns)}\nwide,{','.join(extra_columns.values())}\n"
    )
    write_landing_file(
        landing, f"{FOLDER}/a.csv", "der_id,meters\nbefore,1\n", at="2026-06-01"
    )
    write_landing_file(landing, f"{FOLDER}/b.csv", wide_csv, at="2026-06-02")
    write_landing_file(
        landing, f"{FOLDER}/c.csv", "der_id,meters\nafter,1.5\n", at="2026-06-03"
    )
    with temporary_settings(spark, {BATCH_BYTES_SETTING: batch_bytes}):
        rows = load(catalog, landing).orderBy("source_file").collect()
    assert [(r.der_id, r.meters) for r in rows] == [
        ("before", 1.0),
        ("wide", None),
        ("after", 1.5),
    ]
    assert [json.loads(row.rescued_cells or "{}") for row in rows] == [
        {},
        extra_columns,
        {},
    ]


def test_finds_header_after_blank_input_splits(spark, catalog, landing):
    ids = [f"id{n}" for n in range(900)]
    write_landing_file(
        landing, f"{FOLDER}/a.csv", "\n" * 4000 + "\n".join(["der_id", *ids])
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        bronze_df = load(catalog, landing)
    assert [row.der_id for row in bronze_df.orderBy("record_id").collect()] == ids


def test_schema_evolution_adds_columns_without_overwriting_metadata(
    spark, tmp_path, landing
):
    options = ModelOptions(infer_column_types=False)
    catalog = Catalog(spark, str(tmp_path / "catalog"), options=options)
    write_landing_file(landing, f"{FOLDER}/a.csv", "der_id\nold\n")
    load(catalog, landing)
    write_landing_file(
        landing,
        f"{FOLDER}/b.csv",
        "der_id,Meter No.,utility_id,,a`b\nnew,007,9,lost,x\n",
    )
    columns = ["der_id", "`meter no.`", "utility_id", "delivered_utility_id", "`a``b`"]
    assert_rows(
        load(catalog, landing).select(*columns),
        [("old", None, "2", None, None), ("new", "007", "2", "9", "x")],
    )


def test_inferred_types_apply_to_later_loads(spark, tmp_path, catalog, landing):
    sample = archive_row("a.csv", "der_id,meter_count,der_type\n1,3,4\n")
    data_dir = write_tables(tmp_path / "data", landing_files=[sample])
    bronze_infer_extra_types(spark, data_dir, catalog.root.path)
    write_landing_file(
        landing, f"{FOLDER}/b.csv", "der_type,meter_count\n5, 6\n7,many\n"
    )
    assert_rows(
        load(catalog, landing).select("der_type", "meter_count", "rescued_cells"),
        [("5", 6, None), ("7", None, '{"meter_count":"many"}')],
    )


@pytest.mark.parametrize("after_publishing", [True, False])
def test_files_load_exactly_once_across_a_crash(
    spark, catalog, landing, after_publishing
):
    write_landing_file(landing, f"{FOLDER}/a.csv", "der_id\na\na\n")
    load(catalog, landing)
    write_landing_file(landing, f"{FOLDER}/a.csv", "der_id\nnever read again\n")
    write_landing_file(landing, f"{FOLDER}/copy.csv", "der_id\na\na\n")
    write_landing_file(landing, f"{FOLDER}/ancient.csv", "der_id\nb\n", at="2001-01-01")
    fail_next_commit(catalog.bronze(catalog.feed(FOLDER)), after_publishing)
    with temporary_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with pytest.raises(Exception, match="crash"):
            load(catalog, landing)
        load(catalog, landing)
    assert_rows(load(catalog, landing).select("der_id"), [("a",)] * 4 + [("b",)])


def test_folders_without_a_schema_are_skipped_with_a_warning(catalog, landing, caplog):
    write_landing_file(landing, "utility9/circuits/a.csv", "x\n1\n")
    assert load(catalog, landing).isEmpty()
    assert "utility9/circuits" in caplog.text


def test_raises_if_landing_folder_is_missing(catalog, landing):
    with pytest.raises(FileNotFoundError):
        ingest(catalog, str(landing))


def test_restore_preserves_delivery_metadata_for_unsafe_file_names(
    spark, tmp_path, catalog, landing
):
    names = [
        "_hidden.csv",
        "../up.csv",
        "a~b: [*]+é%20.gz",
        "я" * 125 + "_.csv",
        "@/@" + "." * 250,
    ]
    files = [
        archive_row(name, "der_id\nx\n", file_id=n - 1, at="2026-03-08 02:30:00.000007")
        for n, name in enumerate(names)
    ]
    path_traversal_row = {
        **archive_row("a.csv", "x"),
        "utility": "..",
        "feed": "outside",
        "file_id": 9,
    }
    data_dir = write_tables(
        tmp_path / "data", landing_files=[*files, path_traversal_row]
    )
    for _ in range(2):
        restore_deliveries(read_dataset(spark, data_dir, "landing_files"), str(landing))
    assert not (tmp_path / "outside").exists()
    assert_rows(
        load(catalog, landing).select("source_file", "file_id", "ingestion_timestamp"),
        [(file["file_name"], file["file_id"], moment(file["at"])) for file in files],
    )


def test_restores_single_file_archive_in_parallel(spark, tmp_path, landing):
    files = [archive_row(f"{n}.csv", "der_id,${a},${b}\nx,1,2\n") for n in range(40)]
    data_dir = write_tables(tmp_path, landing_files=files)
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    restore_deliveries(read_dataset(spark, data_dir, "landing_files"), str(landing))
    write_stage_id = max(
        tracker.getJobInfo(
            max(set(tracker.getJobIdsForGroup()) - prior_job_ids)
        ).stageIds
    )
    assert (
        tracker.getStageInfo(write_stage_id).numTasks
        == spark.sparkContext.defaultParallelism
    )
    assert_rows(
        bronze_ingest_all_feeds(spark, data_dir).select("rows_loaded"), [(1,)] * 40
    )


def test_loads_extracts_by_suffix_and_reports_invalid_files(spark, landing):
    valid_files = {
        "a.CSV": "SIZE,id\n 1 ,a\n,b",
        "b.Json": '[\n{"id": "", "size": null, "other": 1},\n{"ID": "wrong case"}\n]',
        "none.json": "[]",
    }
    invalid_files = {
        "notes.txt": "id\nx",
        "a.csv.bak": "id\nx",
        "cut.json": '[{"id": "x"}, {"id": "y',
        "object.json": '{"id": "x"}',
        "mixed.json": '[{"id": "x"}, null]',
        "trailing.json": '[{"id": "x"}] and more',
        "imitation.json": '[{"id": "x"}],[]] junk',
        "quotes.json": "[{'id': 'x'}]",
    }
    for name, text in {**valid_files, **invalid_files}.items():
        write_landing_file(landing, name, text)
    extracts = read_extracts(spark, str(landing), ["id", "size"])
    assert_rows(
        extracts.rows.select("file_format", "id", "size"),
        [
            ("csv", "a", " 1 "),
            ("csv", "b", None),
            ("json", "", None),
            ("json", None, None),
        ],
    )
    errors = dict(extracts.refused.select("source_file", "error").collect())
    assert errors.keys() == invalid_files.keys()
    assert all(name in error for name, error in errors.items())


def test_logs_invalid_archived_extracts_including_empty_files(spark, tmp_path, caplog):
    contents = {
        "good.csv": "location\nx",
        "none.csv": "",
        "a.txt": "x",
        "b.txt": "",
        "c.json": "",
    }
    feed_fields = {"utility": "shared", "feed": "installations"}
    files = [
        archive_row(name, content) | feed_fields for name, content in contents.items()
    ]
    loaded_df = load_files_by_suffix(spark, write_tables(tmp_path, landing_files=files))
    assert_rows(loaded_df.select("location"), [("x",)])
    assert [name for name in contents if name in caplog.text] == [
        "a.txt",
        "b.txt",
        "c.json",
    ]


def test_logs_all_rejected_files_without_truncation(spark, tmp_path, caplog):
    feed_fields = {"utility": "shared", "feed": "installations"}
    files = [archive_row(f"note{n}.txt", "x") | feed_fields for n in range(120)]
    load_files_by_suffix(spark, write_tables(tmp_path, landing_files=files))
    assert all(file["file_name"] in caplog.text for file in files)
    assert "120 files in all" in caplog.text and "bronze/refused_files" in caplog.text


def test_read_extract_returns_strings_and_rejects_unsupported_formats(spark, landing):
    write_landing_file(landing, "a.json", '[{"id": "a",\n"size": 1}]')
    write_landing_file(landing, "a.csv", "id,size\na,1\n")
    for name in ("a.json", "a.csv"):
        assert_rows(read_extract(spark, str(landing / name)), [("a", "1")])
    with pytest.raises(ValueError, match="a.xml"):
        read_extract(spark, str(landing / "a.xml"))


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('nominal_kv = "double"', 'nominal_kv = "float"', "unknown type"),
        ('voltage_kv = "nominal_kv"', 'voltage_kv = "kv"', "undeclared column kv"),
        ('voltage_kv = "nominal_kv"', 'volts = "nominal_kv"', "no field volts"),
        (
            'voltage_kv = "nominal_kv"',
            "voltage_kv = { mean = [] }",
            "Cannot understand",
        ),
        (
            '= "nominal_kv"',
            '= { column = "nominal_kv", divide_by = 0 }',
            "Cannot understand",
        ),
        ('circuit_id = "feeder_code"', "", "circuit_id is not mapped"),
        ("feeds.circuits", "feeds.meters", "must be one of"),
        ('label = "Utility 3"', "", "label"),
    ],
)
def test_rejects_invalid_declarations(right, wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_declaration(read_bundled_declaration("utility3").replace(right, wrong))
