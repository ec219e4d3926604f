"""Support for tables addressed by Spark catalog name instead of by path."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedmill.sources.storage import Location

CATALOG_PREFIX = "catalog://"

_TABLE_NAME_PATTERN = re.compile(r"(?:([\w.-]+):)?(\w+)\.(?!parquet\Z)(\w+)", re.ASCII)

# Table property that stores the root folder containing all of a table's loads or versions.
_FOLDER_PROPERTY = "feedmill.folder"
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup = true"


@dataclass(frozen=True)
class TableName:
    """A multipart table identifier."""

    spark: SparkSession
    parts: tuple[str, ...]

    @classmethod
    def parse(cls, spark: SparkSession, address: str) -> "TableName | None":
        """Parse `DATASET.TABLE`, `PROJECT:DATASET.TABLE` or `catalog://NAME`, else return None.

        A project maps to the catalog of the same name. If the session has no such catalog, its
        datasets map to namespaces named `PROJECT__DATASET` in the current catalog.
        """
        if address.startswith(CATALOG_PREFIX):
            return cls(spark, tuple(address.removeprefix(CATALOG_PREFIX).split(".")))
        if not (match := _TABLE_NAME_PATTERN.fullmatch(address)):
            return None
        project, dataset, table = match.groups()
        if project is None:
            return cls(spark, (dataset, table))
        if project == "spark_catalog" or spark.conf.get(
            f"spark.sql.catalog.{project}", None
        ):
            return cls(spark, (project, dataset, table))
        return cls(spark, (f"{re.sub('[.-]', '_', project)}__{dataset}", table))

    @property
    def sql(self) -> str:
        return ".".join(map(quoted, self.parts))

    def folder(self) -> str:
        """Return the table's root folder, creating its dataset if it does not exist.

        Tables created outside feedmill are writable only if they are unpartitioned Parquet.
        """
        if self.spark.catalog.tableExists(self.sql):
            return self._recorded_folder() or self._plain_parquet_folder()
        dataset = ".".join(
            map(quoted, self.parts[:-1] or [self.spark.catalog.currentDatabase()])
        )
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {dataset}")
        root = dict(self.spark.sql(f"DESCRIBE NAMESPACE {dataset}").collect())[
            "Location"
        ]
        return f"{root}/{self.parts[-1].lower()}"

    def show(self, data_dir: Location, root: Location, schema: StructType) -> None:
        """Register the table if needed and point it at the Parquet files under `data_dir`."""
        properties = (
            f"TBLPROPERTIES ({_FOLDER_PROPERTY} = {sql_string_literal(root.uri())})"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql} ({schema.toDDL()}) USING parquet "
            f"OPTIONS ({_RECURSIVE_LOOKUP_OPTION}) LOCATION {sql_string_literal(data_dir.uri())} {properties}"
        )
        alter_prefix = f"ALTER TABLE {self.sql} SET"
        if not self._recorded_folder():
            self.spark.sql(
                f"{alter_prefix} SERDEPROPERTIES ({_RECURSIVE_LOOKUP_OPTION})"
            )
            self.spark.sql(f"{alter_prefix} {properties}")
        if data_dir.path != root.path:
            self.spark.sql(
                f"{alter_prefix} LOCATION {sql_string_literal(data_dir.uri())}"
            )
        self.refresh()

    def refresh(self) -> None:
        """Invalidate the session's cached file listing for the table."""
        self.spark.catalog.refreshTable(self.sql)

    def _recorded_folder(self) -> str | None:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.sql}").collect()
        return dict(properties).get(_FOLDER_PROPERTY)

    def _plain_parquet_folder(self) -> str:
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.sql} AS JSON").first()[0]
        )
        partition_or_bucket_cols = details.get("partition_columns") or details.get(
            "bucket_columns"
        )
        if details.get("provider", "").lower() != "parquet" or partition_or_bucket_cols:
            raise ValueError(
                f"{self.sql} exists and is not an unpartitioned Parquet table"
            )
        return details["location"]


def resolve_table_location(spark: SparkSession, address: str) -> Location:
    """Resolve a table path or catalog name to the table's root folder."""
    table_name = TableName.parse(spark, address)
    return Location(spark, table_name.folder() if table_name else address)


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
