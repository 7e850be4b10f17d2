"""Tests for source readers, the shared folder and versioned tables."""

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordermill.sources import versioned
from ordermill.sources.bucketing import ByIdRange
from ordermill.sources.folders import SHARED_FOLDER_SETTING, SharedFiles, shared_folder
from ordermill.sources.storage import (
    append_to_table,
    materialize,
    read_stored_table,
    release,
    replace_table,
)
from ordermill.sources.tables import MissingColumnError, read_stream, read_table
from ordermill.sources.versioned import VersionedTable, get_bucket_id
from tests.comparison import assert_rows_equal, get_physical_plan

SCHEMA = "id bigint, note string"


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), SCHEMA, ByIdRange("id", ids_per_range=10)
    )


def with_injected_error(df):
    return df.selectExpr("id", "raise_error('stopped') || note AS note")


def test_read_resolves_columns_by_name_and_raises_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "ratings.parquet")
    spark.sql("SELECT 'spare' AS other, 4 AS rating, 1 AS order_id").write.parquet(path)
    assert read_table(spark, str(tmp_path), "ratings").collect() == [(1, 4)]

    spark.sql("SELECT 1L AS order_id").write.parquet(path, mode="overwrite")
    for reader in (read_table, read_stream):
        with pytest.raises(MissingColumnError, match="columns: rating"):
            reader(spark, str(tmp_path), "ratings")


def test_read_handles_empty_table_directory(spark, tmp_path):
    (tmp_path / "ratings.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "ratings").isEmpty()
    assert read_stream(spark, str(tmp_path), "ratings").columns == [
        "order_id",
        "rating",
    ]


def test_cluster_requires_shared_folder_config():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=cluster_context, conf={})
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
    session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert shared_folder(session) == "hdfs:///shared"


def test_local_mode_uses_temp_shared_folder_without_modifying_context():
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=local_context, conf={})
    assert Path(shared_folder(session)).parent == Path(tempfile.gettempdir())
    assert shared_folder(session) == shared_folder(session)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_release_deletes_only_intermediate_data(spark, notes, tmp_path):
    def files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    stored_df = replace_table(notes((1, "a")), str(tmp_path), "notes")
    first_df = materialize(stored_df)
    second_df = materialize(first_df, instead_of=[first_df, stored_df])
    assert (files_exist(stored_df), files_exist(first_df), files_exist(second_df)) == (
        True,
        False,
        True,
    )
    release(second_df, stored_df)
    assert (files_exist(stored_df), files_exist(second_df)) == (True, False)


def test_append_matches_columns_by_name(spark, notes, tmp_path):
    replace_table(notes((1, "a")), str(tmp_path), "notes")
    reordered_df = spark.sql("SELECT 'b' AS note, 2 AS id")
    assert_rows_equal(
        append_to_table(reordered_df, str(tmp_path), "notes"), [(1, "a"), (2, "b")]
    )


def test_replace_table_is_atomic(spark, notes, tmp_path):
    output_dir = str(tmp_path)
    original_df = replace_table(notes((1, "old")), output_dir, "notes", ["note"])
    with pytest.raises(Exception, match="stopped"):
        replace_table(with_injected_error(notes((2, "lost"))), output_dir, "notes")
    assert read_stored_table(spark, output_dir, "notes").collect() == [(1, "old")]

    replace_table(notes((3, "new")), output_dir, "notes", ["note"])
    assert read_stored_table(spark, output_dir, "notes").collect() == [(3, "new")]
    assert original_df.collect() == [(1, "old")]


def test_upsert_rewrites_only_affected_buckets(stored, notes):
    assert not stored.exists() and stored.read().isEmpty()
    stored.append(notes((1, "a"), (2, "b"), (11, "c")))
    version = stored.upsert(notes((2, "new"), (25, None)), ["id"])
    assert_rows_equal(stored.read(), [(1, "a"), (2, "new"), (11, "c"), (25, None)])
    assert [get_bucket_id(part) for part in version.kept] == [1]
    assert [get_bucket_id(folder) for folder in stored.unused_folders()] == [0]


def test_lookup_prunes_buckets_and_pushes_down_range_filter(stored, notes, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    stored.append(notes(*((n, "x") for n in [*range(40), 10_253])))
    lookup_df = stored.read_around(notes((12, None), (14, None)))
    assert_rows_equal(lookup_df, [(12, "x"), (13, "x"), (14, "x")])
    assert stored.read({1}).count() == 10 and len(lookup_df.inputFiles()) == 1
    assert "GreaterThanOrEqual(id,12), LessThanOrEqual(id,14)" in get_physical_plan(
        lookup_df
    )


def test_read_has_snapshot_isolation(stored, notes):
    stored.append(notes((1, "a")))
    snapshot_df = stored.read()
    stored.overwrite(notes())
    assert snapshot_df.collect() == [(1, "a")]
    assert stored.read().isEmpty()


def test_failed_overwrite_leaves_table_unchanged(stored, notes):
    stored.append(notes((1, "a")))
    with pytest.raises(Exception, match="stopped"):
        stored.overwrite(with_injected_error(notes((2, "b"))))
    assert stored.read().collect() == [(1, "a")]


def test_batch_replay_is_idempotent_and_returns_same_version(stored, notes):
    stored.append_unseen(notes((1, None)), batch_id=0)
    batch_df = notes((1, None), (1, "a"), (1, "a"))
    version = stored.append_unseen(batch_df, batch_id=1)
    assert stored.append_unseen(batch_df, batch_id=1) == version
    assert stored.read(parts=version.added).collect() == [(1, "a")]
    assert stored.read().count() == 2
    with pytest.raises(ValueError, match="checkpoint"):
        stored.append_unseen(batch_df, batch_id=0)


def test_unused_folders_excludes_pending_commit(stored, notes, monkeypatch):
    unused_at_commit = []
    monkeypatch.setattr(
        SharedFiles,
        "publish_text",
        lambda *_: unused_at_commit.append(stored.unused_folders()),
    )
    stored.append(notes((1, "a")))
    assert unused_at_commit == [[]]


def test_repeated_appends_trigger_compaction(stored, notes, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS_PER_BUCKET", 2)
    for batch_id in range(4):
        version = stored.append(notes((batch_id, "x")), batch_id)
    assert len(version.parts) == 2
    assert stored.read(parts=version.added).collect() == [(3, "x")]
    assert_rows_equal(stored.read(), [(n, "x") for n in range(4)])


def test_compaction_can_combine_rows(stored, notes, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS_PER_BUCKET", 2)
    for _ in range(3):
        stored.append(notes((1, "x")), combine=lambda df: df.distinct())
    assert stored.read().count() == 2


def test_reopening_table_with_different_bucketing_raises(
    spark, stored, notes, tmp_path
):
    stored.append(notes((1, "a")))
    with pytest.raises(ValueError, match="divided"):
        VersionedTable(
            spark, str(tmp_path), SCHEMA, ByIdRange("id", ids_per_range=5)
        ).read()


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    files = SharedFiles(spark, str(tmp_path))
    files.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        files.publish_text("commit", "second")
    assert files.read_text("commit") == "first"
