"""Delete rows from all of a table's data files, including earlier versions."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_set,
    greatest,
    lit,
    size,
    split,
)

from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.sources.catalog import TableName, resolve_table_location
from feedmill.sources.storage import DRAFT_PREFIX, Location, OwnFolder, draft_folder

# Readers ignore both of these table subfolders.
_REPLACEMENTS_DIR = "_replacements"
_SUPERSEDED_DIR = "_superseded"


def remove_rows(
    spark: SparkSession, table: str, key: Column, mark: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Delete the rows selected by `mark` by rewriting the affected folders of `table`.

    `mark` receives the `place` and `key` columns of the stored rows and returns the rows to delete.
    It must select by key alone and never select a null key. The table is scanned once, and only
    the affected folders are read again.

    All replacements are written first, then swapped in one by one. An interrupted call leaves the
    table readable, and the next call completes it. Folder names are preserved, so a named load is
    still treated as committed. Concurrent writes to the table are not supported.

    Old files are deleted if this run wrote them; otherwise they are only hidden from readers.
    Returns the folders holding those files, plus draft folders left by crashed writes, for their
    owner to delete.
    """
    root = resolve_table_location(spark, table)
    if not root.exists():
        raise FileNotFoundError(f"there is no table {table}")
    try:
        _swap_in_replacements(root)
        _write_replacements(root, key, mark)
        _swap_in_replacements(root)
    finally:
        if table_name := TableName.parse(spark, table):
            table_name.refresh()
    stale_folders = root.find(f"{_SUPERSEDED_DIR}/*") + root.find(f"{DRAFT_PREFIX}*")
    return [f"{root.path}/{folder}" for folder in stale_folders]


def _read_stored_rows(root: Location) -> DataFrame | None:
    """Read all files under `root` and add a `place` column. Return None if there are no files.

    `place` is the file's folder relative to `root`, or the file name if it is directly in `root`.
    """

    def create_reader() -> DataFrameReader:
        return root.spark.read.option("recursiveFileLookup", True)

    if (
        create_reader().format("binaryFile").load(root.path).select("path").first()
        is None
    ):
        return None
    # Count path segments rather than characters, because a URI has several equivalent forms.
    depth = len([part for part in root.uri().split("/") if part])
    parts = array_remove(split("_metadata.file_path", "/"), "")
    relative_parts = F.slice(
        parts, depth + 1, greatest(size(parts) - depth - 1, lit(1))
    )
    return (
        create_reader()
        .parquet(root.path)
        .withColumn("place", array_join(relative_parts, "/"))
    )


def _write_replacements(
    root: Location, key: Column, mark: Callable[[DataFrame], DataFrame]
) -> None:
    if (rows := _read_stored_rows(root)) is None:
        return
    keyed_rows = rows.withColumn("key", key)
    observation = Observation()
    rows_to_delete = mark(keyed_rows.select("place", "key"))
    rows_to_delete = rows_to_delete.observe(
        observation, collect_set("place").alias("places")
    )
    keys_to_delete = materialize(rows_to_delete.select("key").distinct())
    if not keys_to_delete.row_count:
        return
    affected_paths = observation.get["places"]
    # `place` is derived from the file path, so Spark prunes unaffected files without opening them.
    affected_rows = keyed_rows.filter(col("place").isin(affected_paths))
    retained_rows = lookup_join(affected_rows, keys_to_delete, ["key"], "left_anti")
    with draft_folder(root) as draft:
        encoded_rows = retained_rows.select(*rows.columns).withColumn(
            "place", F.hex("place")
        )
        encoded_rows.write.partitionBy("place").parquet(f"{draft.path}/rows")
        # A path whose rows are all deleted is replaced by an empty folder.
        for path in affected_paths:
            (draft / f"rows/place={path.encode().hex().upper()}").make_folder()
        draft.publish("rows", root / f"{_REPLACEMENTS_DIR}/{uuid.uuid4()}")


def _swap_in_replacements(root: Location) -> None:
    for replacement in root.find(f"{_REPLACEMENTS_DIR}/*/place=*"):
        _, attempt_id, partition_dir = replacement.split("/")
        relative_path = unquote(
            bytes.fromhex(partition_dir.removeprefix("place=")).decode()
        )
        old_location = root / relative_path
        if owned_folder := _find_owned_folder(root, relative_path):
            owned_folder.remove()
        elif old_location.exists():
            old_location.move_to(
                root / f"{_SUPERSEDED_DIR}/{attempt_id}/{relative_path}"
            )
        # A file directly in the table root is replaced by a `load=` folder.
        target = (
            old_location if "=" in relative_path else root / f"load={relative_path}"
        )
        if owned_attempt := (
            root / f"{_REPLACEMENTS_DIR}/{attempt_id}"
        ).if_written_by_this_run():
            owned_attempt.publish(partition_dir, target)
        else:
            (root / replacement).move_to(target)


def _find_owned_folder(root: Location, place: str) -> OwnFolder | None:
    """Return the folder at `place` if this run published it or its parent load or version."""
    top_level_dir, _, subpath = place.partition("/")
    parent = (root / top_level_dir).if_written_by_this_run()
    return parent.part(subpath) if parent else (root / place).if_written_by_this_run()
