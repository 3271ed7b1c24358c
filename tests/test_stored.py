"""Tests for batch-updated append and upsert tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from daybook import runtime
from daybook.sources import storage, stored
from daybook.sources.stored import AppendTable, UpsertTable
from daybook.sources.tables import create_local_df
from daybook.streaming.batches import Period
from tests.support import setting

SCHEMA_DDL = "id int, version int, value string"


def rows(spark, *values):
    """Build a DataFrame from (id, version, value) tuples; a null value marks the id as deleted."""
    return create_local_df(spark, values, SCHEMA_DDL).selectExpr(
        "*", "value IS NULL AS removed"
    )


def content(df):
    return sorted((row.id, row.value) for row in df.collect())


def get_input_partition_dirs(df):
    return {"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()}


def open_bucketed_table(spark, folder):
    """Write a table with 32 buckets, then reopen it without the bucket setting, as a later run would."""
    with setting(spark, stored.BUCKETS_CONF_KEY, "32"):
        initial_df = spark.range(200_000).selectExpr(
            "int(id) AS id", "0 AS version", "string(id) AS value"
        )
        UpsertTable(spark, folder, SCHEMA_DDL, ["id"]).write(initial_df, 0)
    return UpsertTable(spark, folder, SCHEMA_DDL, ["id"])


def test_replayed_batch_is_skipped(spark, folder):
    table = AppendTable(spark, folder, SCHEMA_DDL)
    assert content(table.read()) == []
    for batch_id, value in ((0, "a"), (0, "again"), (1, "b")):
        table.write(rows(spark, (1, 0, value)), batch_id)
    assert content(table.read()) == [(1, "a"), (1, "b")]
    assert content(table.read(before=1)) == [(1, "a")]


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, folder):
    table = AppendTable(spark, folder, SCHEMA_DDL)
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(1).selectExpr(
                "1 AS id", "1 AS version", "string(raise_error('lost')) AS value"
            ),
            0,
        )
    rows(spark, (9, 0, "written but never marked")).write.mode("append").parquet(
        f"{folder}/batch-0"
    )
    assert table.batches() == [] and content(table.read()) == []
    table.write(rows(spark, (1, 0, "a")), 0)
    assert content(table.read()) == [(1, "a")]


def test_later_batches_upsert_and_delete_keys(spark, folder):
    table = UpsertTable(spark, folder, SCHEMA_DDL, ["id"])
    table.write(rows(spark, (1, 0, "a"), (2, 0, "b"), (3, 0, "c")), 0)
    affected_keys_df = create_local_df(spark, [(1,), (2,), (4,)], "id int")
    table.replace(
        affected_keys_df,
        create_local_df(spark, [(1, 0, "A"), (4, 0, "D")], SCHEMA_DDL),
        1,
    )
    assert content(table.read()) == [(1, "A"), (3, "c"), (4, "D")]
    lookup_keys_df = create_local_df(spark, [(1,), (2,)], "id int")
    assert content(table.lookup(lookup_keys_df)) == [(1, "A")]
    assert content(table.lookup(lookup_keys_df, before=1)) == [(1, "a"), (2, "b")]


def test_precedence_overrides_arrival_order_and_survives_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_BATCHES", 2)
    table = UpsertTable(spark, folder, SCHEMA_DDL, ["id"], precedence=["version"])
    table.n_buckets = 1
    batches = (
        [(1, 5, None), (2, 2, "new"), (2, 1, "old")],
        [(3, None, "c")],
        [(3, 1, "C")],
        [(1, 4, "stale"), (2, 0, "stale")],
    )
    for batch_id, batch in enumerate(batches):
        table.merge(rows(spark, *batch), batch_id)
        table.compact_if_due()
    assert content(table.read()) == [(2, "new"), (3, "C")]
    assert content(table.read(before=2)) == [(2, "new"), (3, "c")]
    assert get_input_partition_dirs(table.read()) == {
        "snapshot-2/bucket=0",
        "batch-3/bucket=0",
    }


def test_lookup_prunes_buckets_and_pushes_down_key_range(spark, folder, capsys):
    table = open_bucketed_table(spark, folder)
    df = table.lookup(create_local_df(spark, [(7,)], "id int"))
    assert (
        content(df) == [(7, "7")]
        and len(get_input_partition_dirs(df)) == 1
        and len(get_input_partition_dirs(table.read())) == 32
    )
    df.explain("formatted")
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,7)" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("found_by", "n_wanted"), [(["id"], 40_000), (["id", "version"], 600_000)]
)
def test_lookup_broadcasts_only_small_key_sets(
    spark, folder, capsys, found_by, n_wanted
):
    table = UpsertTable(spark, folder, SCHEMA_DDL, ["id", "version"], found_by=found_by)
    table.write(
        rows(
            spark, (1, 0, "first"), (n_wanted, 0, "last"), (n_wanted + 1, 0, "beyond")
        ),
        0,
    )
    for n_keys, expected in (
        (3, [(1, "first")]),
        (n_wanted, [(1, "first"), (n_wanted, "last")]),
    ):
        df = table.lookup(
            spark.range(1).selectExpr(
                f"explode(sequence(1, {n_keys} + id)) AS id", "0 AS version"
            )
        )
        assert content(df) == expected
        df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == (n_keys == 3)


def test_compaction_merges_small_batches_without_rewriting_base_files(spark, folder):
    table = open_bucketed_table(spark, folder)
    base_dirs = get_input_partition_dirs(table.read())
    for batch_id in (1, 2, 3):
        table.write(rows(spark, (7, 0, f"change {batch_id}")), batch_id)
    table.compact()
    (added_dir,) = get_input_partition_dirs(table.read()) - base_dirs
    assert (
        added_dir.startswith("delta-3/")
        and get_input_partition_dirs(table.read()) > base_dirs
    )
    assert table.read().count() == 200_000 and content(
        table.read().filter("id = 7")
    ) == [(7, "change 3")]


def test_time_range_read_prunes_buckets(spark, folder):
    with setting(spark, stored.BUCKETS_CONF_KEY, "365"):
        table = AppendTable(spark, folder, "id bigint, at timestamp_ntz", time="at")
        table.write(
            spark.range(-5, 15).selectExpr(
                "id", "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 DAY * id AS at"
            ),
            0,
        )
    df = Period.of(table.read().filter("id IN (-1, 0)"), "at").rows_of(
        table, before=1, margin_hours=24
    )
    assert (
        sorted(row.id for row in df.collect()) == [-2, -1, 0, 1]
        and len(get_input_partition_dirs(df)) == 4
    )


def test_folders_are_superseded_only_when_not_needed_for_replay(spark, folder):
    table = AppendTable(spark, folder, SCHEMA_DDL)
    for batch_id in range(2):
        table.write(rows(spark, (batch_id, 0, "a")), batch_id)
    table.compact()
    assert table.superseded_folders() == []
    table.write(rows(spark, (2, 0, "a")), 2)
    assert table.superseded_folders() == [
        f"{folder}/batch-0/bucket=0",
        f"{folder}/batch-1/bucket=0",
    ]
    assert content(table.read()) == [(0, "a"), (1, "a"), (2, "a")]


def test_compaction_preserves_concurrently_written_batch(spark, folder, monkeypatch):
    writer, compactor = (AppendTable(spark, folder, SCHEMA_DDL) for _ in range(2))
    for batch_id in range(2):
        writer.write(rows(spark, (batch_id, 0, "a")), batch_id)
    list_names = storage.list_names

    def list_then_write(*args):
        names = list_names(*args)
        monkeypatch.undo()
        writer.write(rows(spark, (2, 0, "meanwhile")), 2)
        return names

    monkeypatch.setattr(storage, "list_names", list_then_write)
    compactor.compact()
    assert content(writer.read()) == [(0, "a"), (1, "a"), (2, "meanwhile")]


def test_list_names_handles_large_directories_and_commas(spark, tmp_path):
    large_dir = tmp_path / "a, b"
    assert (
        storage.list_names(spark, str(large_dir))
        == storage.list_names(spark, str(tmp_path))
        == []
    )
    large_dir.mkdir()
    names = {"x,y", *(f"batch-{batch_id}" for batch_id in range(5000))}
    for name in names:
        (large_dir / name).touch()
    assert set(storage.list_names(spark, str(large_dir))) == names


def test_work_paths_are_unique_and_under_session_checkpoint_dir():
    session = SimpleNamespace(
        conf={runtime.CHECKPOINT_CONF_KEY: "hdfs:///shared/"}, sparkContext=None
    )
    first_path, second_path = (runtime.new_work_path(session, "job") for _ in range(2))
    assert (
        first_path.startswith("hdfs:///shared/daybook/job-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_CONF_KEY):
        runtime.shared_folder(session)
