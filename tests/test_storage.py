import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from feederlake.session import temporary_settings
from feederlake.storage.catalog import Catalog
from feederlake.storage.files import Folder
from feederlake.storage.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from feederlake.storage.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    overwrite_routed_tables,
)
from feederlake.streaming.flow import run_available_now, upsert_stream
from tests.support import assert_rows, fail_next_commit

ROW_SCHEMA = "key string, sequence int, value string"


@pytest.fixture
def root(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ROW_SCHEMA)


def test_missing_table_raises_and_new_table_is_empty(root):
    tables = (
        AppendTable(root / "a"),
        SnapshotTable(root / "s"),
        KeyedTable(root / "k", ["x"]),
    )
    for table in tables:
        with pytest.raises(FileNotFoundError):
            table.read()
        table.create({"x": "int"})
        assert table.read().dtypes == [("x", "int")]
        assert table.read().isEmpty()


def test_replayed_append_is_skipped(root, frame):
    table = AppendTable(root)
    for progress in ({"a": 0}, {"a": 0}, {"a": 1}, {"b": 0}, {"a": 1}):
        table.append(frame(("k", 1, str(progress))), progress)
    assert table.read().count() == 3


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, root, frame
):
    table = AppendTable(root)
    table.append(frame(("k", 1, "x")))
    table.append(spark.createDataFrame([(2.5, "m")], "extra double, key string"))
    assert_rows(table.read(), [("k", 1, "x", None), ("m", None, None, 2.5)])
    with pytest.raises(TypeError, match="extra"):
        table.append(spark.createDataFrame([("text",)], "extra string"))


def test_readers_are_isolated_from_uncommitted_and_later_writes(root, frame):
    table = SnapshotTable(root)
    first_snapshot_df = table.replace(frame(("k", 1, "first")))
    fail_next_commit(table, after_publishing=False)
    with pytest.raises(RuntimeError):
        table.replace(frame(("k", 2, "lost")))
    assert_rows(table.read(), [("k", 1, "first")])
    assert_rows(table.replace(frame(("k", 3, "second"))), [("k", 3, "second")])
    assert_rows(first_snapshot_df, [("k", 1, "first")])


def test_routing_overwrites_all_targets_including_those_without_rows(root, frame):
    targets = {name: SnapshotTable(root / name) for name in ("x", "y")}
    overwrite_routed_tables(frame(("a", 1, "x"), ("b", 2, "y")), "value", targets)
    overwrite_routed_tables(frame(("c", 3, "x")), "value", targets)
    assert_rows(targets["x"].read(), [("c", 3)])
    assert targets["y"].read().isEmpty()


@pytest.mark.parametrize("prune_from", [KeyedTable.MIN_BYTES_TO_PRUNE, 0])
def test_upsert_commits_only_inserts_and_updates(root, frame, prune_from):
    table = KeyedTable(root, ["key"])
    table.MIN_BYTES_TO_PRUNE = prune_from
    table.upsert(
        frame(("a", 2, "kept"), ("b", 1, "old"), (None, 1, "old")), ["sequence"]
    )
    changed_rows = [("b", 2, None), (None, 2, "new"), ("c", 1, "new")]
    table.upsert(
        frame(("a", 1, "late"), ("a", 2, "kept"), *changed_rows, *changed_rows),
        ["sequence"],
    )
    assert_rows(table.read(), [("a", 2, "kept"), *changed_rows])
    assert_rows(table.changes(after=1), [(*row, 2) for row in changed_rows])
    assert table.read(version=1).count() == 3


@pytest.mark.parametrize("keep_oldest", [False, True])
def test_out_of_order_upserts_match_single_batch_across_compactions(
    root, frame, keep_oldest
):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, *"abcdefghij"]), n, f"v{n}")
        for n in rng.sample(range(70), 70)
    ]
    table = KeyedTable(root, ["key"])
    table.MAX_COMMITS_TO_COMPACT = 4
    for start in range(0, len(rows), 10):
        table.upsert(
            frame(*rows[start : start + 10], rows[0]), ["sequence"], None, keep_oldest
        )
    assert "compacted" in table.head().properties
    sorted_rows = sorted(rows, key=lambda row: row[1], reverse=keep_oldest)
    assert_rows(table.read(), {row[0]: row for row in sorted_rows}.values())


def test_large_commit_triggers_compaction_and_small_commit_does_not(spark, root):
    table = KeyedTable(root, ["id"])
    for num_rows, is_compact in ((10, True), (10, False), (300_000, True), (10, False)):
        table.put(
            spark.range(num_rows).selectExpr("id", "sha2(string(id), 256) AS value")
        )
        assert table.is_compact() == is_compact
    assert table.read().count() == 300_000


@pytest.mark.parametrize("path", ["s3a://made-up/grid", "gs://made-up/grid"])
def test_catalog_rejects_filesystems_without_atomic_renames(spark, path):
    with pytest.raises(ValueError, match="atomic renames"):
        Catalog(spark, path)


def test_stream_settings_are_isolated_from_caller_session(spark, root, frame):
    source = AppendTable(root)
    conf_key = "spark.sql.shuffle.partitions"
    observed = []
    source.append(frame(("a", 1, "x")))

    def record_settings(batch_df, _):
        observed.append(
            (batch_df.sparkSession.conf.get(conf_key), spark.conf.get(conf_key))
        )

    run_available_now(
        source.stream(),
        source.checkpoint("look"),
        record_settings,
        settings={conf_key: "3"},
    )
    assert observed == [("3", "8")]


def test_change_feed_skips_compactions_and_recovers_from_crash(root, frame):
    source = KeyedTable(root / "source", ["key"])
    sink = AppendTable(root / "log")
    source.put(frame(("a", 1, "x")))
    run_available_now(source.stream(), sink.checkpoint("copy"), sink.append)
    source.compact()
    source.put(frame(("a", 2, "y")))
    fail_next_commit(sink)
    with pytest.raises(Exception, match="crash"):
        run_available_now(source.stream(), sink.checkpoint("copy"), sink.append)
    run_available_now(source.stream(), sink.checkpoint("copy"), sink.append)
    assert_rows(sink.read(), [("a", 1, "x"), ("a", 2, "y")])


def test_stream_runs_in_caller_session_and_preserves_its_settings(spark, root, frame):
    source, observed = AppendTable(root), []
    source.append(frame(("a", 1, "x")))
    conf_key = "spark.sql.files.openCostInBytes"

    def record_session_state(batch_df, _):
        observed.append(
            (len(spark.streams.active), batch_df.sparkSession.conf.get(conf_key))
        )

    with temporary_settings(spark, {conf_key: "7m"}):
        original_conf = spark.conf.getAll
        run_available_now(
            source.stream(), source.checkpoint("look"), record_session_state
        )
        assert spark.conf.getAll == original_conf
    assert observed == [(1, "7m")]


def test_new_checkpoint_is_not_treated_as_replay(root, frame):
    source = AppendTable(root / "source")
    target = KeyedTable(root / "target", ["key"])
    for flow_name, row in (("first", ("a", 1, "x")), ("second", ("b", 1, "y"))):
        source.append(frame(row))
        upsert_stream(source.stream(), target, ["sequence"], flow_name)
    assert_rows(target.read(), [("a", 1, "x"), ("b", 1, "y")])


def test_tables_remain_usable_after_deleting_obsolete_folders(root, frame):
    snapshot_table = SnapshotTable(root / "snapshot")
    keyed_table = KeyedTable(root / "keyed", ["key"])

    def refresh(sequence):
        snapshot_table.replace(frame((f"k{sequence}", sequence, "x")))
        upsert_stream(snapshot_table.stream(), keyed_table, ["sequence"], "copy")

    for sequence in range(3):
        refresh(sequence)
        keyed_table.compact()
    fail_next_commit(snapshot_table, after_publishing=False)
    with pytest.raises(RuntimeError):
        refresh(9)
    for table, expected_count in ((snapshot_table, 3), (keyed_table, 1)):
        assert len(table.obsolete_folders()) == expected_count
        for folder in table.obsolete_folders():
            shutil.rmtree(folder.path)
        assert not table.obsolete_folders()
    refresh(3)
    assert_rows(
        keyed_table.read(), [(f"k{sequence}", sequence, "x") for sequence in range(4)]
    )


def test_existing_folder_is_never_overwritten(root):
    (root / "a").create_with("f", "one")
    with pytest.raises(FileExistsError):
        (root / "a").create_with("f", "two")
    assert (root / "a").read_text("f") == "one"


def test_materialize_writes_to_shared_scratch_directory(spark, frame):
    scratch_dir = Path(
        new_scratch_path(spark, "probe").path.removeprefix("file:")
    ).parent
    materialized_df = materialize(frame(("a", 1, "x")), "copy")
    assert_rows(materialized_df, [("a", 1, "x")])
    assert all(str(scratch_dir) in path for path in materialized_df.inputFiles())


def test_scratch_path_on_cluster_requires_shared_checkpoint_directory():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs://a/b"}, sparkContext=mock_context
    )
    assert new_scratch_path(configured_session, "x").path.startswith("hdfs://a/b/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=mock_context), "x")
