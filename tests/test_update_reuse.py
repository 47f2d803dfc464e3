"""Test that updates and repairs avoid redundant computation, using synthetic input files."""

from unittest.mock import Mock

import pytest

from feederlake.plans import metrics, silver, steps, withdrawals
from feederlake.plans.grid import StoredGrid
from feederlake.plans.update import run_update
from feederlake.storage.catalog import Catalog
from feederlake.storage.files import Folder
from feederlake.storage.tables import KeyedTable
from feederlake.streaming.ingest import ingest
from tests.support import NAN, assert_rows, write_landing_file

CIRCUITS_HEADER = "master_cdf,feeder_max_hc\n"
SECTIONS_HEADER = "nyhcpv_csv_nfeeder,nyhcpv_csv_nsection,nyhcpv_csv_fmaxhc\n"
PROJECTS_HEADER = "der_id,der_interconnection_location,der_nameplate_rating\n"
PLANS_HEADER = "interconnection_queue_request_id,der_interconnection_location,der_nameplate_rating\n"
COUNT_COLUMNS = ["circuit_id", "installed_der_count", "planned_der_count"]


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(Folder(spark, f"{tmp_path}/table"), ["key"], followed=["circuit"])


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, at int, circuit string"
    )


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that wraps a function in a spy to record subsequent calls."""

    def install_spy(target, name):
        monkeypatch.setattr(target, name, Mock(wraps=getattr(target, name)))
        return getattr(target, name)

    return install_spy


def withdraw_file(catalog, file_name):
    file_ids_df = StoredGrid(catalog).gather(
        catalog.feeds,
        lambda _, df: df.filter(df.source_file == file_name).select("file_id"),
    )
    withdrawals.withdraw_files(catalog, file_ids_df)


def test_withdrawal_reaggregates_only_dates_with_changed_sections(
    catalog, landing, watch
):
    write_landing_file(
        landing,
        "utility1/circuits/may.csv",
        SECTIONS_HEADER + "F,s,1\nG,s,\n",
        at="2026-05-01",
    )
    write_landing_file(
        landing,
        "utility1/circuits/june.csv",
        SECTIONS_HEADER + "F,s,2\nF,s,2\nF,,2\nG,s,\n",
    )
    write_landing_file(
        landing,
        "utility1/circuits/bad.csv",
        SECTIONS_HEADER + " F ,t,9\nG,s,9\nH,s,9\n,s,9\n",
    )
    write_landing_file(
        landing, "utility2/circuits/may.csv", CIRCUITS_HEADER + "C,1\n", at="2026-05-01"
    )
    write_landing_file(landing, "utility2/circuits/bad.csv", CIRCUITS_HEADER + "C,9\n")
    ingest(catalog, str(landing))
    steps.refresh_circuits(catalog)

    withdraw_file(catalog, "bad.csv")
    write_landing_file(
        landing,
        "utility1/circuits/july.csv",
        SECTIONS_HEADER + "F,s,3\n",
        at="2026-07-01",
    )
    ingest(catalog, str(landing))
    candidates_spy = watch(silver, "circuit_candidates")
    steps.refresh_circuits(catalog)

    select_exprs = [
        "circuit_id",
        "month(ingestion_date)",
        "max_hosting_capacity_mw",
        "num_segments",
    ]
    expected_valid = [
        ("F", 5, 1.0, 1),
        ("F", 6, 2.0, 1),
        ("F", 7, 3.0, 1),
        ("C", 5, 1.0, 1),
    ]
    assert_rows(catalog.circuits.read().selectExpr(*select_exprs), expected_valid)
    expected_quarantined = [("G", 5, None, 1), ("G", 6, None, 1)]
    assert_rows(
        catalog.circuits_quarantine.read().selectExpr(*select_exprs),
        expected_quarantined,
    )
    (sections_df,) = (
        call.args[1]
        for call in candidates_spy.call_args_list
        if call.args[0].by_section
    )
    assert_rows(
        sections_df.selectExpr("month(ingestion_date)").distinct(), [(6,), (7,)]
    )


def test_repair_recounts_once_and_publishes_new_data(catalog, landing, watch):
    write_landing_file(
        landing,
        "utility2/circuits/a.csv",
        CIRCUITS_HEADER + "A,1\nB,1\nC,1\n",
        at="2026-05-01",
    )
    write_landing_file(
        landing,
        "utility2/planned_der/a.csv",
        PLANS_HEADER + ",A,1\nq,,1\n",
        at="2026-05-01",
    )
    write_landing_file(
        landing, "utility2/planned_der/bad.csv", PLANS_HEADER + ",B,9\n,B,9\nq,B,9\n"
    )
    write_landing_file(
        landing, "utility2/install_der/bad.csv", PROJECTS_HEADER + "q,B,9\n"
    )
    marts = ("circuit", "circuit_der")
    run_update(catalog, str(landing), marts)

    withdraw_file(catalog, "bad.csv")
    write_landing_file(
        landing,
        "utility2/install_der/b.csv",
        PROJECTS_HEADER + "p,C,1\np,C,1\n",
        at="2026-07-01",
    )
    count_spy = watch(steps, "counted_circuits")
    affected_keys_spy = watch(withdrawals, "_affected")
    run_update(catalog, str(landing), marts)

    expected = [("A", None, 1), ("B", None, None), ("C", 1, None)]
    assert_rows(catalog.circuit.read().select(*COUNT_COLUMNS), expected)
    assert_rows(
        catalog.circuit.changes(after=1).select(*COUNT_COLUMNS), [("C", 1, None)]
    )
    projects_df = catalog.circuit_der.read().select("project_id", "circuit_id")
    assert_rows(projects_df, [(None, "A"), ("q", None), ("p", "C")])
    assert (count_spy.call_count, affected_keys_spy.call_count) == (1, 3)


def test_metrics_find_previous_circuits_by_reading_only_changes(
    catalog, landing, watch
):
    circuits_csv = CIRCUITS_HEADER + "".join(
        f"{circuit_id},10\n" for circuit_id in "ABCDE"
    )
    write_landing_file(landing, "utility2/circuits/a.csv", circuits_csv)
    write_landing_file(
        landing,
        "utility2/install_der/a.csv",
        PROJECTS_HEADER + "moves,A,1\nstays,A,2\nfar,E,3\n",
    )
    write_landing_file(
        landing, "utility2/planned_der/a.csv", PLANS_HEADER + "built,C,4\n,D,5\n"
    )
    run_update(catalog, str(landing))

    july_files = {
        "install_der": PROJECTS_HEADER + "moves,B,1\nbuilt,B,4\n" * 2,
        "planned_der": PLANS_HEADER + ",,5\n",
    }
    for feed, text in july_files.items():
        write_landing_file(landing, f"utility2/{feed}/b.csv", text, at="2026-07-01")
    materialize_spy = watch(metrics, "materialize")
    run_update(catalog, str(landing))

    assert_rows(
        catalog.circuit_metrics.changes(after=1).select(
            "circuit_id", "penetration", "headroom_mw"
        ),
        [("A", 0.2, 8.0), ("B", 0.5, 5.0), ("C", 0.0, 10.0), ("D", 0.0, 10.0)],
    )
    input_files = materialize_spy.call_args.args[0].inputFiles()
    assert input_files and all(
        "commit_version=0000000002" in file for file in input_files
    )


def test_affected_groups_match_with_and_without_stored_previous_values(table, frame):
    table.upsert(
        frame(("a", 1, "A"), (None, 1, "N"), ("b", 5, "B"), ("c", 1, None)), ["at"]
    )
    batch = [
        ("a", 2, "passed"),
        ("a", 3, "X"),
        (None, 2, "Y"),
        ("b", 4, "late"),
        ("d", 1, "D"),
    ]
    table.upsert(frame(*batch, *batch), ["at"])
    table.upsert(frame(("a", 4, "Z")), ["at"])
    table_without_followed = KeyedTable(table.folder, table.keys)

    def assert_affected_circuits(after_version, *expected):
        assert {
            row.circuit for row in table.touched(["circuit"], after_version).collect()
        } == {*expected}

    assert_affected_circuits(1, *"AXNYDZ")
    assert_affected_circuits(2, "X", "Z")
    table.compact()
    table.upsert(frame(("c", 2, "C")), ["at"])
    assert_affected_circuits(2, "X", "Z", None, "C")
    table.put(frame(("b", 6, "P")))
    assert_affected_circuits(5, "B", "P")
    table_without_followed.upsert(frame(("d", 2, "Q")), ["at"])
    assert_affected_circuits(6, "D", "Q")
    assert (
        table.read().columns == table.stream().columns[:-1] == ["key", "at", "circuit"]
    )


@pytest.mark.parametrize("keep_oldest", [False, True])
def test_upsert_orders_null_sequence_lowest_and_keeps_existing_row_on_tie(
    table, frame, keep_oldest
):
    sequences = {"up": (None, 1), "down": (1, None), "tie": (1, 1), None: (None, None)}
    for batch_index, label in enumerate(("old", "new")):
        rows = [
            (key, sequence_pair[batch_index], label)
            for key, sequence_pair in sequences.items()
        ]
        table.upsert(frame(*rows * 3), ["at"], keep_oldest=keep_oldest)
    expected_row = ("down", None, "new", 2) if keep_oldest else ("up", 1, "new", 2)
    assert_rows(table.changes(after=1), [expected_row])


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_compares_tracked_columns_without_extra_shuffle(
    spark, tmp_path, watch, capsys, is_large
):
    table = KeyedTable(Folder(spark, f"{tmp_path}/table"), ["key"])
    if is_large:
        table.MIN_BYTES_TO_PRUNE = 0

    def upsert(sequence, values):
        rows = [(key, sequence, value) for key, value in values.items()]
        batch_df = spark.createDataFrame(rows * 3, "key string, at int, value double")
        table.upsert(batch_df, ["at"], tracked=["value"])

    unchanged_values = {"nan": NAN, "null": None, None: 1.0}
    upsert(
        1,
        {
            **unchanged_values,
            "zero": 0.0,
            "back": 1.0,
            "stays": 1.0,
            "emptied": 1.0,
            "filled": None,
        },
    )
    upsert(2, {"back": 2.0, "stays": 2.0})
    put_spy = watch(table, "put")
    changed_values = {"back": 1.0, "emptied": None, "filled": NAN, "new": None}
    upsert(3, {**unchanged_values, "zero": -0.0, "stays": 2.0, **changed_values})

    assert_rows(table.changes(after=2).select("key", "value"), changed_values.items())
    put_spy.call_args.args[0].select("*").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_upsert_compares_only_latest_row_per_key_and_limits_shuffled_rows(
    table, frame, watch, capsys
):
    table.upsert(frame(("a", 0, "same")), ["at"])
    put_spy = watch(table, "put")
    older_rows = [("a", sequence, "other") for sequence in range(1, 50)]
    table.upsert(frame(*older_rows, ("a", 50, "same")), ["at"], tracked=["circuit"])
    assert table.changes(after=1).isEmpty()
    put_spy.call_args.args[0].explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_recount_aggregates_projects_before_joining_circuits(
    catalog, landing, watch, capsys
):
    write_landing_file(
        landing, "utility2/circuits/a.csv", CIRCUITS_HEADER + "A,1\nB,1\nC,1\n"
    )
    write_landing_file(
        landing,
        "utility2/install_der/a.csv",
        PROJECTS_HEADER + "p,A,1\nq,B,1\nr,C,1\ns,,1\n",
    )
    run_update(catalog, str(landing), ("circuit",))
    write_landing_file(
        landing,
        "utility2/install_der/b.csv",
        PROJECTS_HEADER + "p,B,1\n" * 2,
        at="2026-07-01",
    )
    write_landing_file(
        landing,
        "utility2/planned_der/b.csv",
        PLANS_HEADER + ",B,1\nt,,1\nu,unknown,1\n",
    )
    count_spy = watch(steps, "counted_circuits")
    run_update(catalog, str(landing), ("circuit",))

    assert_rows(
        catalog.circuit.changes(after=1).select(*COUNT_COLUMNS),
        [("A", None, None), ("B", 2, 1)],
    )
    for projects_df in count_spy.call_args.args[2:]:
        projects_df.explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "Exchange hashpartitioning" not in plan
