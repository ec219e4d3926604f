"""Tests for how each table type handles repeated writes, failures and externally written files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from feedmill.schemas import BIGINT, STRING, columns
from feedmill.sources import scratch, tables
from feedmill.sources.scratch import create_scratch_folder, scratch_scope
from feedmill.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    SchemaMismatchError,
    SnapshotTable,
    create_view,
    read_table,
    superseded_folders,
)
from feedmill.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.helpers import (
    at,
    row_multiset,
    collect_dicts,
    snapshot_files,
    make_df,
    write_rows,
)

NOTE_SCHEMA = columns(key=BIGINT, revision=BIGINT, note=STRING)


def create_notes_df(spark, *rows):
    return make_df(spark, list(rows), NOTE_SCHEMA)


def create_failing_notes_df(spark):
    note_col = when(col("id") < 7, "new").otherwise(raise_error("lost the disk"))
    return spark.range(8).select("id", col("id") + 9, note_col).toDF(*NOTE_SCHEMA.names)


def create_keyed_table(spark, path) -> KeyedTable:
    return KeyedTable(
        spark, str(path), NOTE_SCHEMA, ["key"], col("revision"), col("key") % 10
    )


@pytest.fixture(params=["append", "snapshot", "daily", "keyed"])
def write(request, spark, tmp_path):
    """Return a function that writes notes to `tmp_path`, parametrized by table type."""
    path = str(tmp_path)
    return {
        "append": AppendTable(spark, path, NOTE_SCHEMA).append,
        "snapshot": SnapshotTable(spark, path, NOTE_SCHEMA).replace,
        "daily": lambda df: DailyTable(spark, path, NOTE_SCHEMA).replace_days(
            df, lit(at(0).date())
        ),
        "keyed": create_keyed_table(spark, path).merge,
    }[request.param]


def test_append_is_idempotent_only_with_load_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), NOTE_SCHEMA).create_if_absent()
    assert table.read().count() == 0
    for load_id in ("first", "first", None, None):
        table.append(create_notes_df(spark, (1, 1, load_id)), load_id)
    assert row_multiset(table.read(), "note") == {("first",): 1, (None,): 2}


def test_append_to_plain_parquet_folder_preserves_existing_rows(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", [(1, 1, "old")], NOTE_SCHEMA)
    AppendTable(spark, str(tmp_path), NOTE_SCHEMA).create_if_absent().append(
        create_notes_df(spark, (2, 1, "new"))
    )
    assert row_multiset(read_table(spark, str(tmp_path), NOTE_SCHEMA), "note") == {
        ("old",): 1,
        ("new",): 1,
    }


def test_rejects_schema_mismatch_in_existing_table_or_new_rows(spark, tmp_path):
    write_rows(tmp_path / "other" / "rows.parquet", [("x",)], columns(key=STRING))
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, str(tmp_path / "other"), NOTE_SCHEMA).create_if_absent()
    with pytest.raises(SchemaMismatchError):
        wrong_type_df = create_notes_df(spark, (1, 1, "a")).withColumn("key", lit("1"))
        AppendTable(spark, str(tmp_path / "new"), NOTE_SCHEMA).append(wrong_type_df)


def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    path = str(tmp_path)
    write(create_notes_df(spark, (1, 1, "old")))
    files_before = snapshot_files(path)
    with pytest.raises(Exception, match="lost the disk"):
        write(create_failing_notes_df(spark))
    assert row_multiset(read_table(spark, path, NOTE_SCHEMA)) == {(1, 1, "old"): 1}
    assert all(file.read_bytes() == content for file, content in files_before.items())


def test_view_returns_current_rows_and_is_readable_as_input(spark, tmp_path, write):
    write(create_notes_df(spark, (1, 1, "old"), (2, 1, "old")))
    write(create_notes_df(spark, (1, 2, "new")))
    create_view(spark, str(tmp_path), "default.notes")
    current_rows = row_multiset(read_table(spark, str(tmp_path), NOTE_SCHEMA))
    assert (
        row_multiset(spark.sql("SELECT key, revision, note FROM notes")) == current_rows
    )
    assert (
        row_multiset(read_table(spark, "catalog://default.notes", NOTE_SCHEMA))
        == current_rows
    )


def test_view_reflects_later_appends(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NOTE_SCHEMA).create_if_absent()
    create_view(spark, table.path, "growing")
    assert spark.table("growing").isEmpty()
    table.append(create_notes_df(spark, (1, 1, "later")))
    assert row_multiset(spark.table("growing")) == {(1, 1, "later"): 1}


def test_reads_plain_parquet_partitioned_by_schema_column(spark, tmp_path):
    create_notes_df(spark, (1, 2, "a")).write.partitionBy("key").parquet(
        f"{tmp_path}/table"
    )
    assert row_multiset(read_table(spark, f"{tmp_path}/table", NOTE_SCHEMA)) == {
        (1, 2, "a"): 1
    }


def test_reads_all_rows_of_plain_parquet_partitioned_by_version_column(spark, tmp_path):
    df = make_df(spark, [("a", 1), ("b", 2)], "note string, version bigint")
    df.write.partitionBy("version").parquet(f"{tmp_path}/table")
    assert row_multiset(
        read_table(spark, f"{tmp_path}/table", df.schema)
    ) == row_multiset(df)
    assert superseded_folders(spark, f"{tmp_path}/table") == []


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTE_SCHEMA)
    table.replace(create_notes_df(spark, (1, 1, "old")))
    old_snapshot_df = table.read()
    table.replace(create_notes_df(spark))
    assert (table.read().count(), old_snapshot_df.count()) == (0, 1)
    assert superseded_folders(spark, table.path) == [f"{tmp_path}/version=0000000001"]


def test_version_that_fails_validation_is_not_committed(spark, tmp_path):
    def fail_validation(written_df, expected_count):
        raise ValueError(f"{written_df.count()} of {expected_count} rows")

    table = SnapshotTable(spark, str(tmp_path), NOTE_SCHEMA)
    table.replace(create_notes_df(spark, (1, 1, "old")))
    with pytest.raises(ValueError, match="2 of 2 rows"):
        table.replace(
            create_notes_df(spark, (1, 2, "new"), (2, 2, "new")), check=fail_validation
        )
    assert row_multiset(table.read(), "note") == {("old",): 1}


def test_merge_keeps_latest_revision_and_rewrites_only_affected_shards(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    table.seed(
        create_notes_df(spark, (1, 5, "a"), (11, 5, "b"), (21, 5, "c"), (2, 5, "d"))
    )
    table.merge(
        create_notes_df(spark, (1, 6, None), (11, 4, "stale"), (3, 1, "e"), (3, 2, "f"))
    )
    table.merge(create_notes_df(spark))
    assert set(row_multiset(table.read())) == {
        (1, 6, None, "updated"),
        (11, 5, "b", "updated"),
        (21, 5, "c", "kept"),
        (2, 5, "d", "kept"),
        (3, 2, "f", "inserted"),
    }
    assert superseded_folders(spark, table.path) == [
        f"{tmp_path}/version=0000000001/shard=1"
    ]
    with pytest.raises(FileExistsError):
        table.seed(create_notes_df(spark))


def test_retention_removes_only_superseded_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    create_keyed_table(spark, tmp_path).merge(
        create_notes_df(spark, (1, 0, "earlier run"))
    )
    table = create_keyed_table(spark, tmp_path)
    table.merge(create_notes_df(spark, (2, 0, "still current")))
    for revision in range(1, 5):
        table.merge(create_notes_df(spark, (1, revision, "newer")))
    versions = sorted(
        int(path.name.split("=")[1]) for path in tmp_path.glob("version=*")
    )
    assert versions == [1, 2, 5, 6]
    assert row_multiset(table.read(), "key", "revision") == Counter([(1, 4), (2, 0)])


def test_scratch_folders_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    outer_dir = Path(create_scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test"))
        assert scoped_dir.is_dir()
    assert (
        outer_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert outer_dir.is_dir() and not scoped_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "is_single_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_open_topic_selects_transport_from_uri(spark, tmp_path):
    assert isinstance(
        open_topic(spark, "kafka://broker.example:9092/tweets"), KafkaTopic
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_message_ids_round_trip_through_kafka_records(spark):
    internal_df = to_kafka_records(
        make_df(spark, [(77, b"{}")], "message_id bigint, payload binary")
    )
    external_df = make_df(spark, [(None,)], "value binary")
    kafka_metadata = {"partition": lit(2), "offset": lit(5), "timestamp": lit(at(0))}
    records_df = internal_df.unionByName(
        external_df, allowMissingColumns=True
    ).withColumns(kafka_metadata)
    received = collect_dicts(from_kafka_records(records_df))
    assert [(row["message_id"], row["payload"]) for row in received] == [
        (77, b"{}"),
        (2 * 2**48 + 5, b""),
    ]
