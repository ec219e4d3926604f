"""Parquet tables, one class per write mode: append, overwrite, partition overwrite and upsert.

Spark's built-in overwrite deletes a table before writing, and its append is not idempotent. Here
new rows are staged and then renamed into place, so a failed write leaves the table unchanged.
Like streaming checkpoints, this requires storage with atomic renames.

A table is identified by its path or by its name in the Spark catalog; see `TableName.parse`.
"""

import datetime
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedmill.functions.times import utc_day
from feedmill.schemas import DATE, STRING, columns
from feedmill.sources.catalog import TableName, quoted, resolve_table_location
from feedmill.sources.storage import Location, OwnFolder, draft_folder

logger = logging.getLogger(__name__)

# Marker files for versioned tables (a later `version=` supersedes) and tables with `day=` partitions.
_VERSIONED_MARKER = "_feedmill-versioned"
_DAILY_MARKER = "_feedmill-by-day"

# A long-running upsert job retains this many of its own versions for in-flight readers.
KEPT_VERSIONS = 20

# A merge into at most this many shards lets every task write to each shard, avoiding a shuffle.
SMALL_SHARD_COUNT = 32

# The partition directory Spark uses for rows with a null shard.
_NULL_SHARD_PARTITION = "shard=__HIVE_DEFAULT_PARTITION__"

MAX_FILE_AGE_SETTING = "spark.feedmill.rememberFilesDays"
DEFAULT_MAX_FILE_AGE_DAYS = 36_500


class SchemaMismatchError(ValueError):
    """Raised when a table or its incoming rows do not match the declared schema."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns from a feedmill table, plain Parquet or any catalog table."""
    if table_name := TableName.parse(spark, path):
        return _select_declared_columns(spark.table(table_name.sql), schema)
    data_dirs = _current_folders(Location(spark, path))
    # Only plain Parquet needs partition discovery, as declared columns may be partition columns.
    reader = spark.read.schema(schema).option("recursiveFileLookup", bool(data_dirs))
    return _select_declared_columns(reader.parquet(*(data_dirs or [path])), schema)


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    first: datetime.date,
    last: datetime.date,
) -> DataFrame:
    """Read the UTC days from `first` to `last` inclusive, pruning all other partitions."""
    location = resolve_table_location(spark, path)
    if not location.holds(_DAILY_MARKER):
        raise ValueError(f"{path} is not stored by day")
    [data_dir] = _current_folders(location) or [location.path]
    rows = spark.read.schema(columns(schema, day=DATE)).parquet(data_dir)
    return _select_declared_columns(
        rows.filter(col("day").between(first, last)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_view(spark: SparkSession, path: str, name: str) -> None:
    """Register the table at `path` as the catalog view `name`.

    The view reflects later appends and daily partition overwrites. For snapshot and keyed tables,
    it stays pinned to the current version until it is recreated.
    """
    location = Location(spark, path)
    data_dirs = _current_folders(location)
    pattern = location.uri()
    if data_dirs and data_dirs != [location.path]:
        versions = (
            data_dir.removeprefix(f"{location.path}/") for data_dir in data_dirs
        )
        pattern += "/{" + ",".join(versions) + "}"
    relation = (
        f"parquet.{quoted(pattern)} WITH (recursiveFileLookup = {bool(data_dirs)})"
    )
    view_name = ".".join(map(quoted, name.split(".")))
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {relation}")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files at or under `path`."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that recursively discovers files under a path.

    The reader tracks every file name, so files with old modification times are also read.
    Long-running streams can bound this state with MAX_FILE_AGE_SETTING. Files more than that many
    days older than the newest file are then evicted from the state and skipped.
    """
    days = int(spark.conf.get(MAX_FILE_AGE_SETTING, None) or DEFAULT_MAX_FILE_AGE_DAYS)
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", f"{days}d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `rows` to a new Parquet directory, optionally partitioned by a column."""
    rows.write.parquet(path, partitionBy=partition_by)


def append_to_partitions(
    rows: DataFrame, root: Location, partition_by: str, load: str
) -> list[str]:
    """Append `rows` to `<root>/<column>=<value>/load=<load>` and return the affected partitions.

    Retrying a `load` is idempotent: it adds only the partitions an interrupted attempt missed.
    """
    with draft_folder(root) as staging:
        write_parquet(
            _rebalance_for_write(rows, partition_by),
            f"{staging.path}/rows",
            partition_by,
        )
        partitions = (staging / "rows").find(f"{partition_by}=*")
        for partition in partitions:
            if not (target := root / f"{partition}/load={load}").exists():
                staging.publish(f"rows/{partition}", target)
    return partitions


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self._name = TableName.parse(spark, path)
        self.location = resolve_table_location(spark, path)
        self.path = self.location.path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not self.location.exists():
            return empty_dataframe(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        conformed = _select_declared_columns(rows, self.schema)
        self._require_schema(conformed.schema, "the new rows have")
        return conformed

    def _require_schema(self, actual: StructType, error_context: str) -> None:
        def get_column_types(schema: StructType) -> dict[str, str]:
            return {
                field.name: field.dataType.simpleString() for field in schema.fields
            }

        if get_column_types(actual) != get_column_types(self.schema):
            raise SchemaMismatchError(
                f"{self.path} is declared as {self.schema.simpleString()}, "
                f"but {error_context} {actual.simpleString()}"
            )

    def _mark(self, marker: str) -> None:
        if not self.location.holds(marker):
            (self.location / marker).write_text("")

    def _show_in_catalog(self, data_location: Location) -> None:
        if self._name:
            self._name.show(data_location, self.location, self.schema)


class AppendTable(_Table):
    """An append-only table. Each append writes one `load=<name>` subdirectory.

    If created with `day_of`, a timestamp column name, the table partitions each load by UTC day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._day_of = day_of

    def stored_schema(self) -> StructType | None:
        """Return the schema of the table's data files, or None if there are none."""
        if not self.location.holds("[^_.]*"):
            return None
        return (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(self.path)
            .schema
        )

    def create_if_absent(self) -> "AppendTable":
        """Create an empty table with the declared schema, or validate the existing schema."""
        if (existing_schema := self.stored_schema()) is not None:
            self._require_schema(existing_schema, "it holds")
        else:
            target = self.location / f"load=schema-{uuid.uuid4()}"
            if self._day_of and not self.location.holds(_DAILY_MARKER):
                (self.location / _DAILY_MARKER).write_text(self._day_of)
            with draft_folder(self.location) as staging:
                write_parquet(
                    empty_dataframe(self.spark, self.schema), f"{staging.path}/rows"
                )
                staging.publish(
                    "rows", target / "day=1970-01-01" if self._day_of else target
                )
        self._show_in_catalog(self.location)
        return self

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append `rows` atomically. Repeating a named `load` is a no-op."""
        target = self.location / f"load={load or uuid.uuid4()}"
        if target.exists():
            return
        rows, partition_columns = self._conform(rows), []
        if self.location.holds(_DAILY_MARKER):
            day = utc_day((self.location / _DAILY_MARKER).read_text())
            rows = _rebalance_for_write(rows.withColumn("day", day), "day")
            partition_columns = ["day"]
        observation = Observation()
        observed_rows = rows.observe(observation, count("*").alias("rows"))
        with draft_folder(self.location) as staging:
            observed_rows.write.parquet(
                f"{staging.path}/rows", partitionBy=partition_columns
            )
            # Skip empty loads: most micro-batches have no dead letters and would leave empty files.
            if row_count := observation.get["rows"]:
                staging.publish("rows", target)
                self._show_in_catalog(self.location)
                logger.info("appended %d rows as %s", row_count, target.path)


class _OverwriteTable(_Table):
    """Base class for overwritten tables. The schema must match any existing catalog entry."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        if self._name and spark.catalog.tableExists(self._name.sql):
            self._require_schema(spark.table(self._name.sql).schema, "the catalog has")


class DailyTable(_OverwriteTable):
    """A table partitioned by UTC day (`day=<date>`), refreshed by dynamic partition overwrite."""

    def replace_days(self, rows: DataFrame, day: Column) -> None:
        """Overwrite the day partitions present in `rows`, leaving all others unchanged."""
        partitioned = _rebalance_for_write(
            self._conform(rows).withColumn("day", day), "day"
        )
        writer = partitioned.write.partitionBy("day").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)
        self._mark(_DAILY_MARKER)
        self._show_in_catalog(self.location)
        logger.info("replaced days of %s", self.path)


class SnapshotTable(_OverwriteTable):
    """A table that is overwritten in full. The highest `version=<n>` is the current snapshot."""

    def replace(
        self,
        rows: DataFrame,
        day: Column | None = None,
        check: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        """Publish `rows` as a new snapshot, optionally partitioned by `day`.

        `check` receives the staged rows and the expected row count, and can raise to abort.
        """
        target = _next_version(self.location)
        rows, partition_by = self._conform(rows), None
        if day is not None:
            rows = _rebalance_for_write(rows.withColumn("day", day), "day")
            partition_by = "day"
        # Count rows after the last shuffle so that task retries are not double-counted.
        observation = Observation()
        with draft_folder(self.location) as staging:
            staged_path = f"{staging.path}/rows"
            write_parquet(
                rows.observe(observation, count("*").alias("rows")),
                staged_path,
                partition_by,
            )
            if check is not None:
                check(
                    read_table(self.spark, staged_path, self.schema),
                    observation.get["rows"],
                )
            self._mark(_VERSIONED_MARKER)
            staging.publish("rows", target)
        if day is not None:
            self._mark(_DAILY_MARKER)
        self._show_in_catalog(target)
        logger.info("replaced all rows by %s", target.path)


class KeyedTable(_Table):
    """A table with one row per key, maintained by upserts.

    Each key keeps the row with the highest `precedence` regardless of arrival order, so merges can
    be safely retried or reordered. Rows are partitioned by `shard`, a low-cardinality integer
    function of the key. A merge rewrites only the affected shards, as `version=<n>/shard=<s>`, and
    readers use the latest version of each shard.

    An extra `outcome` column records the result of the last merge that included the key: 'inserted'
    for a new key and 'updated' for an existing one. Seeded rows never matched by a merge are 'kept'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        precedence: Column,
        shard: Column,
    ):
        if TableName.parse(spark, path):
            raise ValueError(f"a keyed table needs a folder, not the name {path}")
        super().__init__(spark, path, columns(schema, outcome=STRING))
        self._key = list(key)
        self._values = [quoted(name) for name in schema.names if name not in key]
        self._precedence = precedence
        self._shard = shard
        self._own_versions: list[OwnFolder] = []

    def seed(
        self,
        rows: DataFrame,
        dedup_agg: Column | None = None,
        keyless: AppendTable | None = None,
    ) -> None:
        """Run the initial load of a new table in a single pass over `rows`.

        `dedup_agg` overrides deduplication by precedence: it aggregates each key's rows into a
        struct of the value columns. If `keyless` is given, rows with a null shard go there instead.
        """
        if self.location.holds("version=*"):
            raise FileExistsError(f"{self.path} already holds a table")
        deduped = self._winners(
            rows, lit("kept"), dedup_agg, spare_keyless=keyless is not None
        )
        self._write(
            _rebalance_for_write(deduped, "shard"),
            _next_version(self.location),
            keyless,
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert `updates`, which may contain multiple rows per key."""
        target = _next_version(self.location)
        rows = self._conform(updates.withColumn("outcome", lit(None).cast(STRING)))
        affected_shards = None
        if shard_dirs := _current_shards(self.location):
            affected_shards = [
                f"shard={row[0]}"
                for row in rows.select(self._shard).distinct().collect()
            ]
            if not affected_shards:
                return
            if data_dirs := [
                shard_dirs[name] for name in affected_shards if name in shard_dirs
            ]:
                reader = self.spark.read.schema(self.schema).option(
                    "recursiveFileLookup", True
                )
                rows = reader.parquet(*data_dirs).unionByName(rows)
        outcome = (
            when(count("outcome") == 0, "inserted")
            .when(count("*") > 1, "updated")
            .otherwise(F.max("outcome"))
        )
        deduped = self._winners(rows, outcome)
        skip_rebalance = (
            affected_shards is not None and len(affected_shards) <= SMALL_SHARD_COUNT
        )
        self._write(
            deduped if skip_rebalance else _rebalance_for_write(deduped, "shard"),
            target,
        )
        self._remove_own_superseded_versions()

    def _winners(
        self,
        rows: DataFrame,
        outcome: Column,
        dedup_agg: Column | None = None,
        spare_keyless: bool = False,
    ) -> DataFrame:
        if dedup_agg is None:
            dedup_agg = max_by(struct(*self._values), self._precedence)
        aggregations = dedup_agg.alias("winner"), outcome.alias("outcome")
        if spare_keyless:
            deduped = self._reduce_all_but_keyless(rows, aggregations)
        else:
            deduped = (
                rows.groupBy(*self._key).agg(*aggregations).select("*", "winner.*")
            )
        return self._conform(deduped).withColumn("shard", self._shard)

    def _reduce_all_but_keyless(
        self, rows: DataFrame, aggregations: Sequence[Column]
    ) -> DataFrame:
        """Deduplicate by key, passing rows with a null shard through unchanged.

        Null-shard rows are grouped by their values and partition ID, then exploded back to their
        original count. This spreads them across all tasks and is deterministic across retries.
        """
        is_keyless = self._shard.isNull()
        value_columns = [name for name in rows.columns if name not in self._key]
        repeat_count = when(is_keyless, count("*")).otherwise(1).cast("int")
        return (
            rows.withColumn(
                "spared", when(is_keyless, struct(spark_partition_id(), *value_columns))
            )
            .withColumns({name: when(~is_keyless, col(name)) for name in value_columns})
            .groupBy(*self._key, "spared")
            .agg(*aggregations, repeat_count.alias("copies"))
            .select("*", "winner.*", explode(array_repeat(lit(True), "copies")))
            .withColumns(
                {name: coalesce(f"spared.{name}", name) for name in value_columns}
            )
        )

    def _write(
        self,
        sharded_rows: DataFrame,
        target: Location,
        keyless: AppendTable | None = None,
    ) -> None:
        with draft_folder(self.location) as staging:
            sharded_rows.write.partitionBy("shard").parquet(f"{staging.path}/rows")
            if has_keyless := keyless is not None and staging.holds(
                f"rows/{_NULL_SHARD_PARTITION}"
            ):
                (staging / f"rows/{_NULL_SHARD_PARTITION}").move_to(staging / "keyless")
            self._mark(_VERSIONED_MARKER)
            self._own_versions.append(staging.publish("rows", target))
            if has_keyless:
                keyless.append(
                    read_table(self.spark, f"{staging.path}/keyless", self.schema)
                )
        logger.info("wrote the changed shards as %s", target.path)

    def _remove_own_superseded_versions(self) -> None:
        """Delete this run's versions that none of the last `KEPT_VERSIONS` snapshots references."""
        if len(self._own_versions) <= KEPT_VERSIONS:
            return
        oldest_retained = self._own_versions[-KEPT_VERSIONS].path.rsplit("/", 1)[1]
        shard_dirs = _current_shards(self.location, up_to=oldest_retained)
        referenced_versions = {
            shard_dir.rsplit("/", 1)[0] for shard_dir in shard_dirs.values()
        }
        for version in self._own_versions[:-KEPT_VERSIONS]:
            if version.path not in referenced_versions:
                version.remove()
                self._own_versions.remove(version)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories a snapshot or keyed table no longer uses, for retention cleanup."""
    location = resolve_table_location(spark, path)
    if not location.holds(_VERSIONED_MARKER):
        return []
    if current_dirs := set(_current_shards(location).values()):
        shard_dirs = (
            f"{location.path}/{name}" for name in location.find("version=*/shard=*")
        )
        return [shard_dir for shard_dir in shard_dirs if shard_dir not in current_dirs]
    return [f"{location.path}/{name}" for name in location.find("version=*")[:-1]]


def _next_version(table: Location) -> Location:
    versions = table.find("version=*")
    version_number = int(versions[-1].removeprefix("version=")) + 1 if versions else 1
    return table / f"version={version_number:010d}"


def _current_folders(table: Location) -> list[str]:
    """List the current data directories of an append, snapshot or keyed table; empty otherwise."""
    if table.holds("load=*"):
        return [table.path]
    if table.holds(_VERSIONED_MARKER) and (versions := table.find("version=*")):
        return list(_current_shards(table).values()) or [f"{table.path}/{versions[-1]}"]
    return []


def _current_shards(table: Location, up_to: str | None = None) -> dict[str, str]:
    """Map each shard to the directory of its latest version, optionally as of version `up_to`."""
    version_shard_pairs = (name.split("/") for name in table.find("version=*/shard=*"))
    return {
        shard: f"{table.path}/{version}/{shard}"
        for version, shard in version_shard_pairs
        if up_to is None or version <= up_to
    }


def _rebalance_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Coalesce small partitions to avoid small files, and split skewed ones across tasks."""
    return rows.hint("rebalance", partition_by)


def _select_declared_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*map(quoted, schema.names))
