"""Tests for atomic table writes and for resolving the scratch directory from the session config."""

import random
import re
from types import SimpleNamespace

import pytest

from subtally.operators.frames import create_small_df
from subtally.sources import tables
from subtally.sources.paths import StoragePath
from subtally.sources.plain_tables import PlainTable
from subtally.sources.scratch import materialize, new_scratch_path
from subtally.sources.tables import Table
from tests.support import physical_plan, collect_sorted, settings, stopped_before_commit


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key int, value int")


def session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, applicationId="application", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_table_is_replaced(spark, table):
    snapshot_df = table.replace(make_key_value_df(spark, (1, 1)), {"run": 1}).read()
    table.replace(make_key_value_df(spark, (2, 2)))
    reopened = Table(spark, table.location)
    assert (
        collect_sorted(snapshot_df),
        collect_sorted(reopened.read()),
        reopened.notes(),
    ) == ([(1, 1)], [(2, 2)], {})


def test_interrupted_write_leaves_data_and_metadata_unchanged(spark, table):
    table.replace(make_key_value_df(spark, (1, 1)), {"batch": 1})
    with stopped_before_commit(table):
        table.append(make_key_value_df(spark, (2, 2)), {"batch": 2})
    assert (collect_sorted(table.read()), table.notes()) == ([(1, 1)], {"batch": 1})
    assert len(table.unreferenced_folders()) == 1


def test_upsert_replaces_all_rows_per_key_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    rng, values_by_key = random.Random(3), {key: [0] for key in range(2_000)}
    table.replace(
        make_key_value_df(spark, *((key, 0) for key in values_by_key)).coalesce(1)
    )
    base_files = set(table.read().inputFiles())
    for step in range(1, 7):
        updates = {
            key: [step] * rng.randint(1, 3) for key in rng.sample(range(-4, 4), 4)
        }
        table.upsert(
            make_key_value_df(
                spark, *((key, v) for key in updates for v in updates[key])
            ).coalesce(1),
            "key",
        )
        values_by_key |= updates
        expected = sorted(
            (key, value) for key in values_by_key for value in values_by_key[key]
        )
        assert collect_sorted(Table(spark, table.location).read()) == expected
    keys_df = create_small_df(spark, [(0,), (0,), (1,), (1_500,), (9_999,)], "key int")
    assert collect_sorted(table.read_keys(keys_df)) == [
        row for row in expected if row[0] in (0, 1, 1_500)
    ]
    assert base_files < set(
        table.read().inputFiles()
    ), "small changes must not rewrite the large first part"
    assert len(table.read().inputFiles()) <= 3


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_upsert_ignores_lower_precedence_rows(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table.replace(make_key_value_df(spark, (1, 5), (2, 5), (3, 5), (4, 5)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        for _ in range(3):
            table.upsert(
                make_key_value_df(spark, (1, 9), (2, 1), (3, None), (5, None)),
                "key",
                precedence={"value": "highest"},
            )
            assert collect_sorted(Table(spark, table.location).read()) == [
                (1, 9),
                (2, 5),
                (3, 5),
                (4, 5),
                (5, None),
            ]


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, table, large_data_plans
):
    table.replace(make_key_value_df(spark, *((key, 0) for key in range(2_000)))).upsert(
        make_key_value_df(spark, (7, 1)), "key"
    )
    unchanged_plan, merge_plan = re.split(r"\n   \+- ", physical_plan(table.read()))
    assert "LeftAnti" in unchanged_plan and not re.search(
        r"\bExchange ", unchanged_plan.partition("FileScan")[0]
    )
    assert "LeftSemi" in merge_plan.partition("Exchange hashpartitioning(key")[2]
    assert collect_sorted(table.read()) == [
        (key, int(key == 7)) for key in range(2_000)
    ]


def test_read_keys_prunes_buckets(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    monkeypatch.setattr(tables, "BUCKET_BYTES", 1_000)
    for value in range(3):
        table.upsert(
            make_key_value_df(spark, *((key, value) for key in range(500))).coalesce(1),
            "key",
        )
    table.upsert(make_key_value_df(spark, (7, 9)), "key")
    result_df = Table(spark, table.location).read_keys(
        create_small_df(spark, [(7,), (8,), (999,)], "key int")
    )
    assert re.search(r"PartitionFilters: \[_bucket#\d+ IN \(", physical_plan(result_df))
    assert collect_sorted(result_df) == [(7, 9), (8, 2)]
    assert collect_sorted(table.read()) == [
        (key, 9 if key == 7 else 2) for key in range(500)
    ]


@pytest.mark.parametrize(("renames", "survivor"), [(0, 1), (1, 1), (2, 2)])
def test_plain_table_stays_consistent_when_replace_is_interrupted(
    spark, tmp_path, monkeypatch, renames, survivor
):
    table = PlainTable(spark, str(tmp_path / "table")).replace(
        make_key_value_df(spark, (1, 1)), {"run": 1}
    )
    original_move = StoragePath.move_to
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patched, pytest.raises(StopIteration):
        patched.setattr(
            StoragePath,
            "move_to",
            lambda *paths: (next(allowed_renames), original_move(*paths)),
        )
        table.replace(make_key_value_df(spark, (2, 2)), {"run": 2})
    assert (collect_sorted(table.read()), table.notes()) == (
        [(survivor, survivor)],
        {"run": survivor},
    )

    table.replace(make_key_value_df(spark, (3, 3)))
    assert collect_sorted(spark.read.parquet(table.location)) == [(3, 3)]
    assert collect_sorted(table.read(version=1)) == [(1, 1)]


def test_plain_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        PlainTable(spark, str(tmp_path / "table")).replace(make_key_value_df(spark))
    assert (tmp_path / "table" / "notes.txt").exists()


def test_append_preserves_all_rows_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table.create(make_key_value_df(spark).schema)
    assert collect_sorted(table.read()) == []
    for _ in range(5):
        table.append(make_key_value_df(spark, (1, 1)))
    assert collect_sorted(table.read()) == [(1, 1)] * 5


def test_write_rejects_schema_or_merge_key_mismatch(spark, table):
    table.replace(make_key_value_df(spark, (1, 1))).upsert(
        make_key_value_df(spark, (1, 2)), "key"
    )
    with pytest.raises(ValueError, match="holds"):
        table.upsert(create_small_df(spark, [(1, "x")], "key int, value string"), "key")
    with pytest.raises(ValueError, match="merged on key"):
        table.append(make_key_value_df(spark, (1, 3)))


def test_commit_does_not_overwrite_existing_commit(spark, table):
    table.replace(make_key_value_df(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        Table(spark, table.location).create(make_key_value_df(spark).schema)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session_without_checkpoint_dir(master), "work")


def test_local_mode_uses_unique_temp_scratch_paths():
    session = session_without_checkpoint_dir("local[2]")
    first_path = new_scratch_path(session, "work")
    second_path = new_scratch_path(session, "work")
    assert first_path != second_path and second_path.startswith(
        session.sparkContext.folder
    )
